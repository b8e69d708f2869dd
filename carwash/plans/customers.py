"""Customer-file jobs: canonicalisation, imputation, deduplication, profiling and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carwash.functions import hashing, presets, rules
from carwash.functions import text as T
from carwash.operators import clean, profile, segments
from carwash.plans import sqlparts as S
from carwash.sources import tables

BUYER_COLUMNS = ("age", "sexe", "taux", "situationfamiliale", "nbenfantacharge", "deuxiemevoiture", "immatriculation")
DEDUPE_ORDER = ("age", "sexe", "taux", "situationfamiliale", "nbenfantacharge", "deuxiemevoiture")


def buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_input(spark, data_dir, "buyers")


def with_plates(df: DataFrame) -> DataFrame:
    """Customer rows that carry a plate (drops the leaked header line too)."""
    return clean.drop_header_rows(df, "immatriculation")


def canonical_status(df: DataFrame) -> DataFrame:
    """Canonical family status; rows whose status is unknown are dropped."""
    out = df.withColumn("situationfamiliale", clean.canonical_family_status("situationfamiliale"))
    return out.where(clean.known_family_status("situationfamiliale"))


def canonical_sex(df: DataFrame) -> DataFrame:
    """Sex rewritten to F or M; rows whose sex is unknown are dropped."""
    out = df.withColumn("sexe", clean.canonical_sex("sexe"))
    return out.where(clean.known_sex("sexe"))


def one_per_plate(df: DataFrame) -> DataFrame:
    """One row per normalised plate, the first under a fixed total order of the attributes."""
    keyed = df.withColumn("immatriculation", T.upper_trim("immatriculation"))
    first = clean.first_per_key(keyed, ["immatriculation"], DEDUPE_ORDER)
    return first.select("immatriculation", *DEDUPE_ORDER)


def normalized_for_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_status(canonical_sex(with_plates(buyers(spark, data_dir))))


# SQL pieces -------------------------------------------------------------------------------------

_WITH_PLATES = "SELECT * FROM buyers WHERE immatriculation IS NOT NULL AND immatriculation <> 'immatriculation'"
_STATUS_EXPR = S.nested_replace(
    f"replace(lower(trim(situationfamiliale, ' ')), {S.FFFD}, 'e')", presets.FAMILY_STATUS_SYNONYMS
)
_STATUS_KNOWN = "situationfamiliale IS NOT NULL AND trim(situationfamiliale, ' ') NOT IN ('', '?', 'n/d')"
SEX_CANONICAL_SQL = S.nested_replace("sexe", presets.SEX_SYNONYMS)
SEX_KNOWN_SQL = "sexe IS NOT NULL AND trim(sexe, ' ') <> '' AND trim(sexe, ' ') <> 'N/D' AND NOT contains(sexe, '?')"
_NORM_STATUS = f"SELECT * REPLACE ({_STATUS_EXPR} AS situationfamiliale) FROM ({_WITH_PLATES})"
_NORM_SEX = f"SELECT * REPLACE ({SEX_CANONICAL_SQL} AS sexe) FROM ({_WITH_PLATES})"
DEDUPE_SQL_TEMPLATE = """SELECT upper(trim(immatriculation, ' ')) AS immatriculation, age, sexe, taux, situationfamiliale, nbenfantacharge, deuxiemevoiture
FROM ({src})
QUALIFY row_number() OVER (PARTITION BY upper(trim(immatriculation, ' '))
  ORDER BY age NULLS FIRST, sexe NULLS FIRST, taux NULLS FIRST, situationfamiliale NULLS FIRST,
           nbenfantacharge NULLS FIRST, deuxiemevoiture NULLS FIRST) = 1"""
DEDUPED_BUYERS_SQL_PART = DEDUPE_SQL_TEMPLATE.format(src=_WITH_PLATES)
_U = "(('0x' || substr(md5('42:' || {k}), 1, 8))::UBIGINT / 4294967296.0)"


# Jobs ------------------------------------------------------------------------------------------


def normalize_family_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a canonical, known family status."""
    return canonical_status(with_plates(buyers(spark, data_dir)))


NORMALIZE_FAMILY_STATUS_SQL = f"SELECT * FROM ({_NORM_STATUS}) WHERE {_STATUS_KNOWN}"


def normalize_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with sex F or M."""
    return canonical_sex(with_plates(buyers(spark, data_dir)))


NORMALIZE_SEX_SQL = f"SELECT * FROM ({_NORM_SEX}) WHERE {SEX_KNOWN_SQL}"


def impute_age_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder ages nulled, then missing ages filled with the approximate median age."""
    df = with_plates(buyers(spark, data_dir)).withColumn("age", clean.sentinels_to_null("age", presets.AGE_SENTINELS))
    return clean.impute_median(df, ["age"]).select("age", "immatriculation")


def impute_children_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or -1 children counts filled from the family status."""
    df = normalize_family_status(spark, data_dir)
    filled = clean.impute_by_rule("nbenfantacharge", "situationfamiliale", presets.CHILDREN_BY_STATUS, presets.CHILDREN_SENTINELS)
    return df.select("situationfamiliale", filled.alias("nbenfantacharge"), "immatriculation")


IMPUTE_CHILDREN_RULE_SQL = f"""SELECT situationfamiliale,
  CASE WHEN nbenfantacharge IS NULL OR nbenfantacharge = -1 THEN
    CASE situationfamiliale WHEN 'celibataire' THEN 0 WHEN 'marie(e)' THEN 2 WHEN 'divorce(e)' THEN 2
      WHEN 'en couple' THEN 2 ELSE nbenfantacharge END
  ELSE nbenfantacharge END AS nbenfantacharge, immatriculation
FROM ({NORMALIZE_FAMILY_STATUS_SQL})"""


def impute_second_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing second-car flags drawn true with probability 0.13 from a hash of the plate."""
    df = with_plates(buyers(spark, data_dir))
    filled = clean.impute_bernoulli("deuxiemevoiture", T.upper_trim("immatriculation"), presets.SECOND_CAR_RATE)
    return df.select("immatriculation", filled.alias("deuxiemevoiture"))


IMPUTE_SECOND_CAR_SQL = f"""SELECT immatriculation,
  coalesce(deuxiemevoiture, {_U.format(k="upper(trim(immatriculation, ' '))")} < 0.13) AS deuxiemevoiture
FROM ({_WITH_PLATES})"""


def dedupe_buyers_by_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer row per normalised plate."""
    return one_per_plate(with_plates(buyers(spark, data_dir)))


DEDUPE_BUYERS_BY_PLATE_SQL = DEDUPED_BUYERS_SQL_PART


def dedupe_identical_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer rows (a file appended twice collapses)."""
    return clean.dedupe_rows(buyers(spark, data_dir))


DEDUPE_IDENTICAL_BUYERS_SQL = "SELECT DISTINCT * FROM buyers"


def encode_flags_as_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean customer flags as 0/1 integers (null second-car flag stays null)."""
    df = buyers(spark, data_dir)
    rate_ok = rules.range_flag("taux", *presets.RATE_RANGE).cast("int")
    return df.select("immatriculation", F.col("deuxiemevoiture").cast("int").alias("deuxiemevoiture"), rate_ok.alias("rate_ok"))


ENCODE_FLAGS_AS_INTEGERS_SQL = """SELECT immatriculation, CAST(deuxiemevoiture AS INTEGER) AS deuxiemevoiture,
  CASE WHEN taux BETWEEN 544 AND 74185 THEN 1 ELSE 0 END AS rate_ok FROM buyers"""


def buyer_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts of every customer column."""
    return profile.null_profile(buyers(spark, data_dir))


BUYER_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count({c}) AS n_filled FROM buyers"
    for c in BUYER_COLUMNS
)


def buyer_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows holding at least one null."""
    return profile.rows_with_nulls(buyers(spark, data_dir))


BUYER_ROWS_WITH_NULLS_SQL = "SELECT * FROM buyers WHERE " + " OR ".join(f"{c} IS NULL" for c in BUYER_COLUMNS)


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw value of sex and family status, with their percentage of all rows."""
    counts = profile.value_counts_long(buyers(spark, data_dir), ["sexe", "situationfamiliale"])
    return profile.with_share(counts, "n_rows", "pct", 100.0, within=["column_name"])


RAW_VALUE_COUNTS_SQL = """SELECT column_name, value, n_rows, 100.0 * n_rows / (SELECT count(*) FROM buyers) AS pct FROM (
  SELECT 'sexe' AS column_name, sexe AS value, count(*) AS n_rows FROM buyers GROUP BY sexe
  UNION ALL
  SELECT 'situationfamiliale', situationfamiliale, count(*) FROM buyers GROUP BY situationfamiliale)"""


def sex_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per canonical sex and their percentage."""
    counts = normalize_sex(spark, data_dir).groupBy("sexe").agg(F.count(F.lit(1)).alias("n_rows"))
    return profile.with_share(counts, "n_rows", "pct", 100.0)


SEX_SHARE_SQL = f"""SELECT sexe, count(*) AS n_rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ({NORMALIZE_SEX_SQL}) GROUP BY sexe"""


def flag_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each customer's and prospect's rate is inside or outside the valid range."""
    lo, hi = presets.RATE_RANGE
    b = buyers(spark, data_dir).select(F.lit("buyers").alias("source"), F.col("taux").cast("double").alias("taux"))
    p = tables.read_input(spark, data_dir, "prospects").select(F.lit("prospects").alias("source"), F.col("taux").cast("double").alias("taux"))
    both = b.union(p)
    return both.select(
        "source", "taux", rules.range_flag("taux", lo, hi).alias("inside"), rules.range_flag("taux", lo, hi, inside=False).alias("outside")
    )


FLAG_RATE_RANGE_SQL = """SELECT source, taux, coalesce(taux BETWEEN 544 AND 74185, false) AS inside,
  coalesce(taux < 544 OR taux > 74185, false) AS outside
FROM (SELECT 'buyers' AS source, CAST(taux AS DOUBLE) AS taux FROM buyers
      UNION ALL SELECT 'prospects', CAST(taux AS DOUBLE) FROM prospects)"""


def stack_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and prospects in one table, aligned by column name and tagged with their origin."""
    b = buyers(spark, data_dir).withColumn("taux", F.col("taux").cast("double"))
    p = tables.read_input(spark, data_dir, "prospects").withColumn("taux", F.col("taux").cast("double"))
    stacked = b.withColumn("origin", F.lit("buyers")).unionByName(p.withColumn("origin", F.lit("prospects")), allowMissingColumns=True)
    return stacked.select("origin", *BUYER_COLUMNS)


STACK_PEOPLE_SQL = """SELECT 'buyers' AS origin, age, sexe, CAST(taux AS DOUBLE) AS taux, situationfamiliale, nbenfantacharge,
  deuxiemevoiture, immatriculation FROM buyers
UNION ALL
SELECT 'prospects', age, sexe, CAST(taux AS DOUBLE), situationfamiliale, nbenfantacharge, deuxiemevoiture, NULL FROM prospects"""


def find_bad_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values carrying U+FFFD or a double-decoded accent, per source column, with row counts."""
    markers = [presets.REPLACEMENT_CHAR, "ã©"]
    sources = [
        ("buyers", buyers(spark, data_dir), ["sexe", "situationfamiliale", "immatriculation"]),
        ("car_catalogue", tables.read_input(spark, data_dir, "car_catalogue"), ["marque", "nom", "longueur", "couleur"]),
    ]
    parts = []
    for name, df, cols in sources:
        suspect = None
        for c in cols:
            hit = F.coalesce(T.contains_any(c, markers), F.lit(False))
            suspect = hit if suspect is None else (suspect | hit)
        long = df.where(suspect).select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_p")
        ).select("_p.*")
        hits = long.where(T.contains_any("value", markers))
        parts.append(hits.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source"), "column_name", "value", "n_rows"))
    return parts[0].unionByName(parts[1])


FIND_BAD_ENCODING_SQL = " UNION ALL ".join(
    f"SELECT '{src}' AS source, '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM {src} "
    f"WHERE contains({c}, {S.FFFD}) OR contains({c}, 'ã©') GROUP BY {c}"
    for src, cols in (("buyers", ("sexe", "situationfamiliale", "immatriculation")), ("car_catalogue", ("marque", "nom", "longueur", "couleur")))
    for c in cols
)


def split_train_test(spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (0.8, 0.2)) -> DataFrame:
    """Reproducible split of deduplicated customers by a hash of the plate and seed 42."""
    df = dedupe_buyers_by_plate(spark, data_dir)
    return df.select("immatriculation", split_label(hashing.uniform_hash("immatriculation", presets.SPLIT_SEED), weights).alias("split"))


def split_label(u, weights: tuple[float, ...] = (0.8, 0.2)):
    """'train'/'test' for two weights, 'train'/'valid'/'test' for three, by cumulative share."""
    names = ("train", "test") if len(weights) == 2 else ("train", "valid", "test")
    total = float(sum(weights))
    expr, cum = None, 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        cum += w / total
        expr = F.when(u < cum, F.lit(name)) if expr is None else expr.when(u < cum, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


SPLIT_TRAIN_TEST_SQL = f"""SELECT immatriculation, CASE WHEN {_U.format(k='immatriculation')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ({DEDUPED_BUYERS_SQL_PART})"""


def engineer_buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age bands, a many-children flag, smoothed ratios and a second-car interaction."""
    df = dedupe_buyers_by_plate(spark, data_dir)
    age, taux, kids, car = F.col("age"), F.col("taux"), F.col("nbenfantacharge"), F.col("deuxiemevoiture")
    band = F.when(age < 26, "<26").when(age <= 35, "26-35").when(age <= 50, "36-50").when(age.isNotNull(), ">50")
    return df.select(
        "immatriculation",
        band.alias("age_band"),
        (kids >= 2).alias("many_children"),
        F.try_divide(taux.cast("double"), kids + 1).alias("taux_per_person"),
        F.try_divide(age.cast("double"), taux + 1).alias("age_per_taux"),
        F.when(car, taux.cast("double")).when(~car, F.lit(0.0)).alias("second_car_taux"),
    )


ENGINEER_BUYER_FEATURES_SQL = f"""SELECT immatriculation,
  CASE WHEN age < 26 THEN '<26' WHEN age <= 35 THEN '26-35' WHEN age <= 50 THEN '36-50' WHEN age IS NOT NULL THEN '>50' END AS age_band,
  nbenfantacharge >= 2 AS many_children,
  CAST(taux AS DOUBLE) / nullif(nbenfantacharge + 1, 0) AS taux_per_person,
  CAST(age AS DOUBLE) / nullif(taux + 1, 0) AS age_per_taux,
  CASE WHEN deuxiemevoiture THEN CAST(taux AS DOUBLE) WHEN NOT deuxiemevoiture THEN 0.0 END AS second_car_taux
FROM ({DEDUPED_BUYERS_SQL_PART})"""


def standardize_buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of age, rate and children by mean and sample standard deviation (0 when constant)."""
    cols = ("age", "taux", "nbenfantacharge")
    df = dedupe_buyers_by_plate(spark, data_dir)
    df = df.where(F.col("age").isNotNull() & F.col("taux").isNotNull() & F.col("nbenfantacharge").isNotNull())
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols])
    out = []
    for c in cols:
        m, s = stats.select(f"m_{c}").scalar(), stats.select(f"s_{c}").scalar()
        out.append(F.when(s > 0, (F.col(c) - m) / s).otherwise(F.lit(0.0)).alias(f"{c}_z"))
    return df.select("immatriculation", *out)


STANDARDIZE_BUYER_FEATURES_SQL = f"""WITH d AS (SELECT * FROM ({DEDUPED_BUYERS_SQL_PART})
  WHERE age IS NOT NULL AND taux IS NOT NULL AND nbenfantacharge IS NOT NULL),
s AS (SELECT avg(age) ma, stddev_samp(age) sa, avg(taux) mt, stddev_samp(taux) st, avg(nbenfantacharge) mk, stddev_samp(nbenfantacharge) sk FROM d)
SELECT immatriculation,
  CASE WHEN sa > 0 THEN (age - ma) / sa ELSE 0.0 END AS age_z,
  CASE WHEN st > 0 THEN (taux - mt) / st ELSE 0.0 END AS taux_z,
  CASE WHEN sk > 0 THEN (nbenfantacharge - mk) / sk ELSE 0.0 END AS nbenfantacharge_z
FROM d, s"""


def category_index(df: DataFrame, columns=("sexe", "situationfamiliale")) -> DataFrame:
    """Index of each value by falling frequency, ties by value: ``(column_name, value, n_rows, idx)``."""
    counts = profile.value_counts_long(df, list(columns)).where(F.col("value").isNotNull())
    order = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indices of the canonical sex and family-status values."""
    return category_index(normalized_for_indexing(spark, data_dir))


_NORM_BOTH = f"""SELECT * REPLACE ({_STATUS_EXPR} AS situationfamiliale) FROM (
  SELECT * FROM ({_NORM_SEX}) WHERE {SEX_KNOWN_SQL})"""
NORMALIZED_FOR_INDEXING_SQL = f"SELECT * FROM ({_NORM_BOTH}) WHERE {_STATUS_KNOWN}"
INDEX_CATEGORIES_SQL = f"""WITH n AS ({NORMALIZED_FOR_INDEXING_SQL}),
c AS (SELECT 'sexe' AS column_name, sexe AS value, count(*) AS n_rows FROM n WHERE sexe IS NOT NULL GROUP BY sexe
      UNION ALL SELECT 'situationfamiliale', situationfamiliale, count(*) FROM n WHERE situationfamiliale IS NOT NULL GROUP BY situationfamiliale)
SELECT column_name, value, n_rows, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS idx FROM c"""


def one_hot_family_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed family status as k-1 one-hot slots; the last category is all zeros."""
    df = normalized_for_indexing(spark, data_dir)
    index = category_index(df, ["situationfamiliale"]).select(F.col("value").alias("situationfamiliale"), "idx")
    k = index.select(F.count(F.lit(1))).scalar()
    joined = df.join(index, "situationfamiliale", "left").withColumn("_k", k)
    slots = F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("_k") - 2, F.lit(0))),
        lambda i: F.when(i == F.col("idx"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    slots = F.when(F.col("_k") > 1, slots).otherwise(F.array().cast("array<double>"))
    return joined.select("immatriculation", "idx", slots.alias("slots"))


ONE_HOT_FAMILY_STATUS_SQL = f"""WITH n AS ({NORMALIZED_FOR_INDEXING_SQL}),
c AS (SELECT situationfamiliale, count(*) AS n_rows FROM n GROUP BY situationfamiliale),
i AS (SELECT situationfamiliale, CAST(row_number() OVER (ORDER BY n_rows DESC, situationfamiliale) - 1 AS INTEGER) AS idx FROM c),
k AS (SELECT count(*) AS k FROM c)
SELECT n.immatriculation, i.idx,
  CAST(list_transform(range(0, k.k - 1), lambda j: CASE WHEN j = i.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS slots
FROM n JOIN i USING (situationfamiliale), k"""


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of customers of similar age, financial rate and number of children, numbered by size."""
    places = standardize_buyer_features(spark, data_dir)
    return segments.best_segments(places, ("age_z", "taux_z", "nbenfantacharge_z")).select("immatriculation", "segment", "n_segments")
