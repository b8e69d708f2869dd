"""Edge cases of the column functions and small operators, on rows built here.

All inputs below are made up for these tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from carwash.functions import hashing, presets, rules
from carwash.functions import text as T
from carwash.operators import clean, match

FFFD = presets.REPLACEMENT_CHAR
NBSP = presets.NBSP


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_split_head_tail(spark):
    df = one_col(spark, ["ACME ROAD KING", "ACME", None])
    head, tail = T.split_head_tail("v")
    assert values(df, head) == ["ACME", "ACME", None]
    assert values(df, tail) == ["ROAD KING", None, None]


def test_repairs(spark):
    df = one_col(spark, [f"tr{FFFD}s longue", "coupã©"])
    assert values(df, T.repair_replacement_char("v"))[0] == "tres longue"
    assert values(df, T.replace_chain("v", presets.EMISSION_ENCODING_REPAIRS))[1] == "coupe"


def test_signed_amounts(spark):
    df = one_col(spark, [f"-6{NBSP}000€ 1", "+8 753€", "-", "12,50€", None, "0€"])
    assert values(df, T.parse_signed_amount("v")) == [-6000.0, 8753.0, None, 1250.0, None, 0.0]


def test_grouped_amounts(spark):
    df = one_col(spark, [f"1{NBSP}319{NBSP}€", "12.5 €", "1 319 €", None])
    assert values(df, T.parse_grouped_amount("v")) == [1319.0, 12.5, None, None]


def test_shorten_model_names(spark):
    cases = {
        "a3 sportback 40": "a3",
        "508 1.6t gt": "508",
        f"Zed{NBSP}one (136ch) gt": "Zed one",
        "model 3 long": "model 3 long",
        "hybrid x": "",
        "xc60 t8 twin": "xc60 t8",
        "v60 2.0 t6": "v60",
        "c 300 e": "c 300 e",
        "  spaced   out  150kw": "spaced out",
    }
    df = one_col(spark, [*cases, None])
    assert values(df, T.shorten_model_name("v")) == [*cases.values(), None]


def test_range_flags(spark):
    df = one_col(spark, [543, 544, 74185, 74186, None], "int")
    assert values(df, rules.range_flag("v", 544, 74185)) == [False, True, True, False, False]
    assert values(df, rules.range_flag("v", 544, 74185, inside=False)) == [True, False, False, True, False]


def test_rule_sets(spark):
    rows = [
        ("courte", 5, 99, 19999, "citadine economique", "citadine", "citadine economique"),
        ("courte", 5, 100, 20000, "citadine standard", "citadine", "citadine standard"),
        ("courte", 5, 100, 19999, "autre", "citadine", None),
        ("moyenne", 5, 120, 24999, "familiale", "compacte", "familiale"),
        ("moyenne", 5, 120, 25000, "familiale", "citadine", "familiale"),
        ("moyenne", 5, 200, 40000, "sportive", "berline", "sportive"),
        ("moyenne", 5, 150, 50000, "luxe", "berline", "luxe"),
        ("longue", 5, 150, 29999, "familiale", "break", "familiale"),
        ("longue", 5, 150, None, "autre", "break", None),
        ("tres longue", 5, 300, 60000, "suv/crossover", "SUV", "luxe"),
        ("tres longue", 7, 150, 34999, "autre", "monospace", None),
    ]
    df = spark.createDataFrame(rows, "l string, s int, p int, e int, a string, b string, c string")
    cols = rules.vehicle_columns(F.col("l"), F.col("s"), F.col("e"), F.col("p"))
    got = df.select(
        rules.label_by_rules(rules.CATALOGUE_RULES, rules.CATALOGUE_DEFAULT, cols),
        rules.label_by_rules(rules.CLIENT_RULES, rules.CLIENT_DEFAULT, cols),
        rules.label_by_rules(rules.REVERSED_CATALOGUE_RULES, None, cols),
    ).collect()
    assert [tuple(r) for r in got] == [(r[4], r[5], r[6]) for r in rows]


def test_age_sentinels_then_median(spark):
    df = one_col(spark, [-1, 0, None, 17, 30, 40, 50], "int").withColumn("v", clean.sentinels_to_null("v", presets.AGE_SENTINELS))
    assert values(clean.impute_median(df, ["v"]), "v") == [30.0, 30.0, 30.0, 17.0, 30.0, 40.0, 50.0]


def test_status_canonical_and_unknown(spark):
    df = one_col(spark, ["seule", "divorcee", "?", " ", None, f"Mari{FFFD}(e) "])
    out = df.select(clean.canonical_family_status("v").alias("v")).where(clean.known_family_status("v"))
    assert values(out, "v") == ["celibataire", "divorce(e)", "marie(e)"]


def test_sex_canonical_and_unknown(spark):
    df = one_col(spark, ["Femme", f"F{FFFD}minin", "Homme", "H", "M", "?", " ", "N/D", None, "x?"])
    out = df.select(clean.canonical_sex("v").alias("v")).where(clean.known_sex("v"))
    assert values(out, "v") == ["F", "F", "M", "M", "M"]


def test_children_rule(spark):
    df = spark.createDataFrame([("celibataire", -1), ("en couple", None), ("veuf", -1), ("marie(e)", 3)], "s string, k int")
    filled = clean.impute_by_rule("k", "s", presets.CHILDREN_BY_STATUS, presets.CHILDREN_SENTINELS)
    assert values(df, filled) == [0, 2, -1, 3]


def test_uniform_hash_matches_python(spark):
    import hashlib

    keys = ["AB-123-CD", "ZZ-999-ZZ", ""]
    got = values(one_col(spark, keys), hashing.uniform_hash("v", 42))
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == want


def test_fuzzy_correction_ties_and_misses(spark):
    spellings = one_col(spark, ["acmx", "acme", "zzzz", f"ac{FFFD}e"]).withColumnRenamed("v", "spelling")
    vocab = one_col(spark, ["acma", "acme"]).withColumnRenamed("v", "entry")
    got = {r.spelling: (r.corrected, r.distance) for r in match.correct_spellings(spellings, vocab).collect()}
    assert got == {"acmx": ("acma", 1), "acme": ("acme", 0), "zzzz": ("zzzz", 4), f"ac{FFFD}e": ("acme", 1)}


def test_fuzzy_correction_empty_vocabulary(spark):
    spellings = one_col(spark, ["acme"]).withColumnRenamed("v", "spelling")
    vocab = spark.createDataFrame([], "entry string")
    assert [tuple(r) for r in match.correct_spellings(spellings, vocab).collect()] == [("acme", "acme", None)]


def test_first_per_key_orders_nulls_first(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", None, "z"), ("k", 1, "a"), ("j", 5, None)], "key string, o int, x string")
    got = sorted(tuple(r) for r in clean.first_per_key(df, ["key"], ["o"]).collect())
    assert got == [("j", 5, None), ("k", None, "z")]


def test_keyed_ingest_keeps_latest(spark):
    from carwash.sources import tables

    df = spark.createDataFrame([("k", 1, 10), ("k", 2, 20)], "key string, ord int, value int")
    assert [tuple(r) for r in tables.keep_latest_per_key(df, ["key"], "ord").collect()] == [("k", 2, 20)]


def test_rows_at_extremes_counts_ties_and_both(spark):
    df = one_col(spark, [1, 5, 5, None], "int")
    got = sorted(tuple(r) for r in match.rows_at_extremes(df, "v").collect())
    assert got == [(1, "min"), (5, "max"), (5, "max")]
    single = one_col(spark, [7], "int")
    assert sorted(tuple(r) for r in match.rows_at_extremes(single, "v").collect()) == [(7, "max"), (7, "min")]


def test_text_to_boolean(spark):
    df = one_col(spark, ["True", " false ", "yes", "0", "maybe", None])
    assert values(df, T.text_to_boolean("v")) == [True, False, True, False, None, None]


def test_correction_against_a_large_vocabulary(spark):
    entries = spark.range(120_000).select(F.concat(F.lit("brand"), F.lpad(F.col("id").cast("string"), 8, "0"), F.lit("x")).alias("entry"))
    spellings = one_col(spark, ["brand00000007", "brand00119999x", "brand0011999x", "", None]).withColumnRenamed("v", "spelling")
    got = {r.spelling: (r.corrected, r.distance) for r in match.correct_spellings(spellings, entries).collect()}
    assert got == {
        "brand00000007": ("brand00000007x", 1), "brand00119999x": ("brand00119999x", 0), "brand0011999x": ("brand00011999x", 1), "": ("", 14), None: (None, None),
    }
