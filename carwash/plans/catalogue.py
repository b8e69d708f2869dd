"""Vehicle catalogue jobs, including the flagship enrichment with emission measures.

The enrichment cleans the catalogue, corrects brand spellings against the emission brands,
labels each offer with the catalogue rule set, groups offers, and attaches per-brand emission
means (or global fallbacks for brands without ratings).

Plan shape: the brand correction works on distinct spellings only, the catalogue is grouped
before any join, and the per-brand measures join many-to-one onto the grouped rows. The global
fallbacks are one-row aggregates used as scalar subqueries. No step fans rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash import session
from carwash.functions import presets, rules
from carwash.functions import text as T
from carwash.operators import clean, match, profile
from carwash.plans import emissions
from carwash.plans import sqlparts as S
from carwash.sources import tables

CATALOGUE_COLUMNS = ("marque", "nom", "puissance", "longueur", "nbplaces", "nbportes", "couleur", "occasion", "prix")
GROUP_KEYS = ("marque", "modele", "longueur", "couleur", "nbplaces", "nbportes", "categorie")


def offers(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows without the leaked header line (and without rows lacking a brand)."""
    return clean.drop_header_rows(catalogue, "marque")


def brand_corrections(catalogue: DataFrame, parsed_ratings: DataFrame, with_distance: bool = False) -> DataFrame:
    """``(spelling, corrected, distance)`` per distinct catalogue brand spelling."""
    spellings = offers(catalogue).select(T.lower_trim("marque").alias("spelling"))
    return match.correct_spellings(spellings, parsed_ratings.select(F.col("marque").alias("entry")), with_distance=with_distance)


def catalogue_category(length, power, seats, price, rule_set=rules.CATALOGUE_RULES, default=rules.CATALOGUE_DEFAULT):
    return rules.label_by_rules(rule_set, default, rules.vehicle_columns(length, seats, price, power))


def enrich(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """The curated catalogue: one row per offer group with emission measures and a category."""
    parsed = emissions.parse_ratings(emissions.keyed_ratings(ratings))
    mapping = brand_corrections(catalogue, parsed)
    length = T.repair_replacement_char("longueur")
    cleaned = (
        offers(catalogue)
        .withColumn("spelling", T.lower_trim("marque"))
        .join(mapping, "spelling", "left")
        .select(
            F.col("corrected").alias("marque"),
            T.replace_chain(T.lower_trim("nom"), presets.CATALOGUE_MODEL_REWRITES).alias("modele"),
            length.alias("longueur"),
            "couleur",
            "nbplaces",
            "nbportes",
            catalogue_category(length, F.col("puissance"), F.col("nbplaces"), F.col("prix")).alias("categorie"),
            "puissance",
        )
    )
    grouped = cleaned.groupBy(*GROUP_KEYS).agg(F.round(F.avg("puissance"), 0).alias("puissance"))
    per_brand = emissions.brand_means(parsed).drop("n_ratings")
    fallback = emissions.global_means(emissions.with_short_model(parsed))
    measures = [
        F.coalesce(F.col(m), F.round(fallback.select(m).scalar(), 0)).alias(m) for m in emissions.MEASURES
    ]
    return grouped.join(per_brand, "marque", "left").select(*GROUP_KEYS, *measures, "puissance")


# Jobs ------------------------------------------------------------------------------------------


def enrich_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated ``catalogue`` table (replacing it) and return it."""
    out = enrich(tables.read_input(spark, data_dir, "car_catalogue"), tables.read_input(spark, data_dir, "emission_ratings"))
    db = session.ensure_database(spark)
    return tables.managed_table_sink(out, f"{db}.catalogue")


def _category_sql(length: str, power: str, seats: str, price: str, rule_set, default) -> str:
    cols = {"length": length, "power": power, "seats": seats, "price": price}
    branches = []
    for r in rule_set:
        tests = []
        if r.lengths is not None:
            tests.append(f"{length} IN {S.sql_list(r.lengths)}")
        tests += [f"{cols[name]} {op} {value}" for name, op, value in r.tests]
        branches.append(f"WHEN {' AND '.join(tests)} THEN {S.sql_str(r.label)}")
    return f"CASE {' '.join(branches)} ELSE {S.sql_str(default) if default is not None else 'NULL'} END"


_CAT_LENGTH = f"replace(c.longueur, {S.FFFD}, 'e')"

ENRICH_CATALOGUE_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')}, {S.SHORTENED_EMISSIONS},
per_word AS (
  SELECT {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in emissions.MEASURES)}
  FROM shortened GROUP BY split_part(modele_court, ' ', 1)
), global_means AS (
  SELECT {", ".join(f"{S.round_half_up(f'avg({m})', 2)} AS {m}" for m in emissions.MEASURES)} FROM per_word
), brand AS (
  SELECT marque, {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in emissions.MEASURES)}
  FROM parsed GROUP BY marque
), {S.brand_correction('car_catalogue', "lower(trim(marque, ' '))", "marque IS NOT NULL AND marque <> 'marque'")},
offers AS (
  SELECT k.corrected AS marque,
    replace(lower(trim(c.nom, ' ')), 'copper', 'cooper') AS modele,
    {_CAT_LENGTH} AS longueur, c.couleur, c.nbplaces, c.nbportes,
    {_category_sql(_CAT_LENGTH, 'c.puissance', 'c.nbplaces', 'c.prix', rules.CATALOGUE_RULES, rules.CATALOGUE_DEFAULT)} AS categorie,
    c.puissance
  FROM car_catalogue c JOIN corrected k ON lower(trim(c.marque, ' ')) = k.spelling
  WHERE c.marque IS NOT NULL AND c.marque <> 'marque'
), grouped AS (
  SELECT marque, modele, longueur, couleur, nbplaces, nbportes, categorie, {S.round_half_up('avg(puissance)', 0)} AS puissance
  FROM offers GROUP BY ALL
)
SELECT g.marque, g.modele, g.longueur, g.couleur, g.nbplaces, g.nbportes, g.categorie,
  {", ".join(f"coalesce(b.{m}, {S.round_half_up(f'(SELECT {m} FROM global_means)', 0)}) AS {m}" for m in emissions.MEASURES)},
  g.puissance
FROM grouped g LEFT JOIN brand b ON g.marque = b.marque"""


def correct_catalogue_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest emission brand (within one edit) of each distinct catalogue brand spelling."""
    parsed = emissions.landed_parsed(spark, data_dir)
    return brand_corrections(tables.read_input(spark, data_dir, "car_catalogue"), parsed, with_distance=True)


CORRECT_CATALOGUE_BRANDS_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')},
{S.brand_correction('car_catalogue', "lower(trim(marque, ' '))", "marque IS NOT NULL AND marque <> 'marque'")}
SELECT spelling, corrected, distance FROM corrected"""


def duplicate_catalogue_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers listed more than once, comparing all columns after cleaning brand, model and length."""
    catalogue = tables.read_input(spark, data_dir, "car_catalogue")
    mapping = brand_corrections(catalogue, emissions.landed_parsed(spark, data_dir))
    cleaned = offers(catalogue).withColumn("spelling", T.lower_trim("marque")).join(mapping, "spelling", "left")
    return match.repeated_combinations(
        cleaned.select(
            F.col("corrected").alias("marque"), T.lower_trim("nom").alias("modele"), "puissance",
            T.repair_replacement_char("longueur").alias("longueur"), "nbplaces", "nbportes", "couleur", "occasion", "prix",
        )
    )


DUPLICATE_CATALOGUE_OFFERS_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')},
{S.brand_correction('car_catalogue', "lower(trim(marque, ' '))", "marque IS NOT NULL AND marque <> 'marque'")}
SELECT k.corrected AS marque, lower(trim(c.nom, ' ')) AS modele, c.puissance, {_CAT_LENGTH} AS longueur,
  c.nbplaces, c.nbportes, c.couleur, c.occasion, c.prix, count(*) AS n_rows
FROM car_catalogue c JOIN corrected k ON lower(trim(c.marque, ' ')) = k.spelling
WHERE c.marque <> 'marque' GROUP BY ALL HAVING count(*) > 1"""


def label_catalogue_rules_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue offers labelled with the catalogue rules read backwards, null when none matches."""
    df = offers(tables.read_input(spark, data_dir, "car_catalogue"))
    cat = catalogue_category(
        T.repair_replacement_char("longueur"), F.col("puissance"), F.col("nbplaces"), F.col("prix"),
        rules.REVERSED_CATALOGUE_RULES, rules.REVERSED_CATALOGUE_DEFAULT,
    )
    return df.select("marque", "nom", "puissance", "longueur", "nbplaces", "prix", cat.alias("categorie"))


_C_LENGTH = f"replace(longueur, {S.FFFD}, 'e')"
LABEL_CATALOGUE_RULES_C_SQL = f"""SELECT marque, nom, puissance, longueur, nbplaces, prix,
  {_category_sql(_C_LENGTH, 'puissance', 'nbplaces', 'prix', rules.REVERSED_CATALOGUE_RULES, None)} AS categorie
FROM car_catalogue WHERE marque IS NOT NULL AND marque <> 'marque'"""


def reconcile_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand row counts of catalogue and ratings side by side (spellings not corrected)."""
    cat = offers(tables.read_input(spark, data_dir, "car_catalogue")).select(T.lower_trim("marque").alias("brand"))
    em = emissions.parse_emission_ratings(spark, data_dir).select(F.col("marque").alias("brand"))
    return match.reconcile_keys(cat, em, "brand", "n_catalogue", "n_emissions")


RECONCILE_BRANDS_SQL = f"""WITH {S.parsed_emissions('emission_ratings')},
c AS (SELECT lower(trim(marque, ' ')) AS brand, count(*) AS n FROM car_catalogue
      WHERE marque IS NOT NULL AND marque <> 'marque' GROUP BY 1),
e AS (SELECT marque AS brand, count(*) AS n FROM parsed GROUP BY 1)
SELECT coalesce(c.brand, e.brand) AS brand, coalesce(c.n, 0) AS n_catalogue, coalesce(e.n, 0) AS n_emissions,
  coalesce(c.n, 0) > 0 AND coalesce(e.n, 0) > 0 AS in_both
FROM c FULL OUTER JOIN e ON c.brand = e.brand"""


def reconcile_model_first_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue and rating counts re-summed under each model's first word, words on both sides."""
    cat = offers(tables.read_input(spark, data_dir, "car_catalogue")).select(T.first_word(T.lower_trim("nom")).alias("word"))
    em = emissions.shorten_model_names(spark, data_dir).select(T.first_word("modele_court").alias("word"))
    valid = F.col("word").isNotNull() & (F.col("word") != "")
    c = match.count_by(cat.where(valid), "word", "n_catalogue")
    e = match.count_by(em.where(valid), "word", "n_emissions")
    return c.join(e, "word", "inner")


RECONCILE_MODEL_FIRST_WORDS_SQL = f"""WITH {S.parsed_emissions('emission_ratings')}, {S.SHORTENED_EMISSIONS},
c AS (SELECT split_part(lower(trim(nom, ' ')), ' ', 1) AS word, count(*) AS n FROM car_catalogue
      WHERE marque IS NOT NULL AND marque <> 'marque' GROUP BY 1),
e AS (SELECT split_part(modele_court, ' ', 1) AS word, count(*) AS n FROM shortened GROUP BY 1)
SELECT c.word, c.n AS n_catalogue, e.n AS n_emissions FROM c JOIN e ON c.word = e.word
WHERE c.word IS NOT NULL AND c.word <> ''"""


def catalogue_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw brand values with their row counts, sorted by code point, null first."""
    df = tables.read_input(spark, data_dir, "car_catalogue")
    return df.groupBy("marque").agg(F.count(F.lit(1)).alias("n_rows")).orderBy(F.col("marque").asc_nulls_first())


CATALOGUE_BRAND_SPELLINGS_SQL = """SELECT marque, count(*) AS n_rows FROM car_catalogue GROUP BY marque
ORDER BY marque NULLS FIRST"""


def distinct_counts_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per catalogue column, null counted as a value."""
    return profile.distinct_counts(tables.read_input(spark, data_dir, "car_catalogue"), CATALOGUE_COLUMNS)


DISTINCT_COUNTS_WITH_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0) AS n_distinct FROM car_catalogue"
    for c in CATALOGUE_COLUMNS
)


def catalogue_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each column's allowed set or range, as stored, header row included."""
    return profile.domain_audit(
        tables.read_input(spark, data_dir, "car_catalogue"), presets.CATALOGUE_SETS, presets.CATALOGUE_RANGES
    )


CATALOGUE_DOMAIN_AUDIT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {S.sql_list(v)}) AS n_outside, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM car_catalogue"
        for c, v in presets.CATALOGUE_SETS.items()
    ]
    + [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS n_outside, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM car_catalogue"
        for c, (lo, hi) in presets.CATALOGUE_RANGES.items()
    ]
)


def filter_vehicle_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers that are (priced from 20000 with under 150 hp, or second-hand), not black or white,
    with a known seat count. Unknown comparisons do not keep a row."""
    df = tables.read_input(spark, data_dir, "car_catalogue")
    cond = (
        (((F.col("prix") >= 20000) & (F.col("puissance") < 150)) | F.col("occasion"))
        & ~F.col("couleur").isin("noir", "blanc")
        & F.col("nbplaces").isNotNull()
    )
    return df.where(cond).select("marque", "nom", "puissance", "couleur", "occasion", "nbplaces", "prix")


FILTER_VEHICLE_OFFERS_SQL = """SELECT marque, nom, puissance, couleur, occasion, nbplaces, prix FROM car_catalogue
WHERE ((prix >= 20000 AND puissance < 150) OR occasion) AND couleur NOT IN ('noir', 'blanc') AND nbplaces IS NOT NULL"""


def replicate_catalogue(spark: SparkSession, data_dir: str, copies: int = 61) -> DataFrame:
    """Every catalogue row ``copies`` times, all columns unchanged, with its copy number.

    The copies come from one scan (``explode(sequence(1, n))``) rather than n scans unioned.
    """
    df = tables.read_input(spark, data_dir, "car_catalogue")
    return df.select(F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"), *df.columns)


REPLICATE_CATALOGUE_SQL = """SELECT g.copy::INTEGER AS copy, c.* FROM car_catalogue c, range(1, 62) g(copy)"""


def catalogue_model_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emission measures per catalogue model: offers are matched to rated base models of the same
    (corrected) brand by the model's first word.

    One row per (brand, first word of the model) of the catalogue: offer count, matching rating
    count (0 when none), whether a match exists, and the matched ratings' rounded means. Both
    sides are counted per key first, so the join is on (brand, word) aggregates only.
    """
    parsed = emissions.landed_parsed(spark, data_dir)
    cat = tables.read_input(spark, data_dir, "car_catalogue")
    keyed = offers(cat).withColumn("spelling", T.lower_trim("marque")).join(brand_corrections(cat, parsed), "spelling", "left")
    per_model = keyed.groupBy(F.col("corrected").alias("marque"), T.first_word(T.lower_trim("nom")).alias("word")).agg(
        F.count(F.lit(1)).alias("n_offers")
    )
    rated = emissions.with_short_model(parsed).groupBy("marque", T.first_word("modele_court").alias("word")).agg(
        F.count(F.lit(1)).alias("n_ratings"), *[F.round(F.avg(m), 0).alias(m) for m in emissions.MEASURES]
    )
    joined = per_model.join(rated, ["marque", "word"], "left")
    return joined.select(
        "marque", "word", "n_offers",
        F.coalesce(F.col("n_ratings"), F.lit(0)).alias("n_ratings"),
        F.col("n_ratings").isNotNull().alias("matched"),
        *emissions.MEASURES,
    )


CATALOGUE_MODEL_EMISSIONS_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')}, {S.SHORTENED_EMISSIONS},
{S.brand_correction('car_catalogue', "lower(trim(marque, ' '))", "marque IS NOT NULL AND marque <> 'marque'")},
per_model AS (
  SELECT k.corrected AS marque, split_part(lower(trim(c.nom, ' ')), ' ', 1) AS word, count(*) AS n_offers
  FROM car_catalogue c JOIN corrected k ON lower(trim(c.marque, ' ')) = k.spelling
  WHERE c.marque IS NOT NULL AND c.marque <> 'marque' GROUP BY 1, 2
), rated AS (
  SELECT marque, split_part(modele_court, ' ', 1) AS word, count(*) AS n_ratings,
    {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in emissions.MEASURES)}
  FROM shortened GROUP BY 1, 2
)
SELECT p.marque, p.word, p.n_offers, coalesce(r.n_ratings, 0) AS n_ratings, r.n_ratings IS NOT NULL AS matched,
  {", ".join(f"r.{m}" for m in emissions.MEASURES)}
FROM per_model p LEFT JOIN rated r ON p.marque = r.marque AND p.word = r.word"""
