"""Vehicle-registration jobs: summaries, duplicates, categories, distributions and validation.

Registrations are the largest input (a document store snapshot). Every job here either streams
rows through narrow expressions or aggregates with map-side partial aggregation first; joins
against other inputs happen on already-reduced sides (distinct plates, one row per plate, or
per-brand counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carwash import session
from carwash.functions import presets, rules
from carwash.functions import text as T
from carwash.operators import dependencies, match, partitioning, profile
from carwash.plans import customers, emissions
from carwash.plans import sqlparts as S
from carwash.sources import tables

NUMERIC_VEHICLE_COLUMNS = ("puissance", "nbplaces", "nbportes", "prix")
PLATE_PATTERN = r"\A[A-Z]{2}-[0-9]{3}-[A-Z]{2}\z"


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_input(spark, data_dir, "registrations")


def plate() -> Column:
    return T.upper_trim("immatriculation")


def brand() -> Column:
    return T.lower_trim("marque")


def length_class() -> Column:
    return T.repair_replacement_char("longueur")


def client_category() -> Column:
    """The client-side category of a registered vehicle (never null)."""
    cols = rules.vehicle_columns(length_class(), F.col("nbplaces"), F.col("prix"))
    return rules.label_by_rules(rules.CLIENT_RULES, rules.CLIENT_DEFAULT, cols)


def latest_per_plate(df: DataFrame) -> DataFrame:
    """The current vehicle of each normalised plate: latest ``ingested_at``, ties by greatest oid.

    ``max(struct(...))`` aggregates partially before the shuffle, so a plate loaded many times
    does not concentrate its rows in one task.
    """
    rest = [c for c in df.columns if c not in ("_id", "ingested_at")]
    keyed = df.where(plate().isNotNull()).withColumn("plate", plate())
    best = F.max(F.struct(F.col("ingested_at"), F.col("_id.oid").alias("oid"), *[F.col(c) for c in rest])).alias("_b")
    out = keyed.groupBy("plate").agg(best)
    return out.select("plate", "_b.oid", *[F.col(f"_b.{c}").alias(c) for c in rest], "_b.ingested_at")


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


_PLATE = "upper(trim(immatriculation, ' '))"
_BRAND = "lower(trim(marque, ' '))"
CLIENT_CATEGORY_CASE = f"""CASE
  WHEN {S.REG_LENGTH} = 'courte' AND nbplaces <= 4 AND prix < 20000 THEN 'citadine'
  WHEN {S.REG_LENGTH} = 'moyenne' AND nbplaces >= 4 AND prix < 25000 THEN 'compacte'
  WHEN {S.REG_LENGTH} IN ('moyenne', 'longue') AND nbplaces >= 5 AND prix >= 30000 THEN 'berline'
  WHEN {S.REG_LENGTH} = 'longue' AND nbplaces >= 5 THEN 'break'
  WHEN {S.REG_LENGTH} IN ('longue', 'tres longue') AND nbplaces >= 5 AND prix >= 35000 THEN 'SUV'
  WHEN {S.REG_LENGTH} IN ('longue', 'tres longue') AND nbplaces >= 6 THEN 'monospace'
  ELSE 'citadine' END"""
_LATEST_SQL = f"""SELECT {_PLATE} AS plate, _id.oid AS oid, * FROM registrations WHERE immatriculation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_PLATE} ORDER BY ingested_at DESC, _id.oid DESC) = 1"""


# Jobs ------------------------------------------------------------------------------------------


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and count, sum, minimum and maximum of prices, in one pass."""
    return registrations(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("prix").alias("n_price"),
        F.sum(F.col("prix").cast("bigint")).alias("sum_price"),
        F.min("prix").alias("min_price"),
        F.max("prix").alias("max_price"),
    )


PRICE_SUMMARY_SQL = """SELECT count(*) AS n_rows, count(prix) AS n_price, CAST(sum(prix) AS BIGINT) AS sum_price,
  min(prix) AS min_price, max(prix) AS max_price FROM registrations"""


def duplicate_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates held by several registrations, with row and distinct-vehicle counts.

    Two-level aggregation: (plate, brand, model) first, then per plate. Both levels combine
    map-side, so a plate with very many rows never meets its rows in one task.
    """
    df = registrations(spark, data_dir).where(plate().isNotNull())
    per_vehicle = df.groupBy(plate().alias("plate"), brand().alias("b"), T.lower_trim("nom").alias("m")).agg(
        F.count(F.lit(1)).alias("c")
    )
    per_plate = per_vehicle.groupBy("plate").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_vehicles")
    )
    return per_plate.where(F.col("n_rows") > 1)


DUPLICATE_PLATES_SQL = f"""SELECT plate, sum(c)::BIGINT AS n_rows, count(*) AS n_vehicles FROM (
  SELECT {_PLATE} AS plate, {_BRAND} AS b, lower(trim(nom, ' ')) AS m, count(*) AS c
  FROM registrations WHERE immatriculation IS NOT NULL GROUP BY ALL)
GROUP BY plate HAVING sum(c) > 1"""


def duplicate_plate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration whose normalised plate is held by two rows or more."""
    df = registrations(spark, data_dir).withColumn("plate", plate())
    return match.duplicate_rows(df, ["plate"]).select("_id", "plate", "immatriculation", "marque", "nom", "prix")


DUPLICATE_PLATE_ROWS_SQL = f"""SELECT _id, {_PLATE} AS plate, immatriculation, marque, nom, prix FROM registrations
WHERE {_PLATE} IN (SELECT {_PLATE} FROM registrations WHERE immatriculation IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All registrations at the highest and at the lowest price."""
    df = registrations(spark, data_dir).select("_id", "prix", "marque", "nom")
    return match.rows_at_extremes(df, "prix").select("extreme", "_id", "prix", "marque", "nom")


PRICE_EXTREMES_SQL = """SELECT 'max' AS extreme, _id, prix, marque, nom FROM registrations WHERE prix = (SELECT max(prix) FROM registrations)
UNION ALL
SELECT 'min', _id, prix, marque, nom FROM registrations WHERE prix = (SELECT min(prix) FROM registrations)"""


def top_priced_registrations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most expensive registrations with their rank (a top-k, not a global sort)."""
    order = [F.col("prix").desc(), F.col("oid").asc()]
    top = (
        registrations(spark, data_dir)
        .where(F.col("prix").isNotNull())
        .select(F.col("_id.oid").alias("oid"), "prix", "marque", "nom")
        .orderBy(*order)
        .limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "oid", "prix", "marque", "nom").orderBy("rank")


TOP_PRICED_REGISTRATIONS_SQL = """SELECT CAST(row_number() OVER (ORDER BY prix DESC, _id.oid) AS INTEGER) AS rank, _id.oid AS oid, prix, marque, nom
FROM registrations WHERE prix IS NOT NULL ORDER BY prix DESC, _id.oid LIMIT 10"""


def median_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per brand (rank error n/100), from a mergeable sketch per brand."""
    return registrations(spark, data_dir).groupBy(brand().alias("brand")).agg(
        F.count("prix").alias("n"), F.percentile_approx("prix", 0.5, 100).alias("median_price")
    )


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per client-side vehicle category."""
    q = F.percentile_approx("prix", [0.25, 0.5, 0.75], 100)
    out = registrations(spark, data_dir).groupBy(client_category().alias("categorie")).agg(F.count("prix").alias("n"), q.alias("q"))
    return out.select("categorie", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def monthly_registrations_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and mean price per UTC month of registration and length class."""
    df = registrations(spark, data_dir).where(F.col("registered_at").isNotNull())
    month = F.trunc(utc_day("registered_at"), "month")
    return df.groupBy(month.alias("month"), length_class().alias("length")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("prix").alias("avg_price")
    )


MONTHLY_REGISTRATIONS_BY_LENGTH_SQL = f"""SELECT CAST(date_trunc('month', registered_at AT TIME ZONE 'UTC') AS DATE) AS month,
  {S.REG_LENGTH} AS length, count(*) AS n_rows, avg(prix) AS avg_price
FROM registrations WHERE registered_at IS NOT NULL GROUP BY ALL"""


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and market share per brand, spellings corrected against the emission brands.

    Rows are counted per raw spelling first; the correction is joined to those counts, one row per
    spelling.
    """
    counts = registrations(spark, data_dir).groupBy(brand().alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    vocab = emissions.landed_parsed(spark, data_dir).select(F.col("marque").alias("entry"))
    corrected = match.with_nearest_entry(counts, vocab, with_distance=False)
    per_brand = corrected.groupBy(F.col("corrected").alias("brand")).agg(F.sum("n").cast("bigint").alias("n_rows"))
    return profile.with_share(per_brand, "n_rows", "share")


BRAND_MARKET_SHARE_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')},
{S.brand_correction('registrations', _BRAND)}
SELECT k.corrected AS brand, count(*) AS n_rows, count(*) / (SELECT count(*) FROM registrations) AS share
FROM registrations r LEFT JOIN corrected k ON {_BRAND} IS NOT DISTINCT FROM k.spelling
GROUP BY k.corrected"""


def approx_distinct_plates_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct plates per brand (HyperLogLog++, about 1% error)."""
    return registrations(spark, data_dir).groupBy(brand().alias("brand")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(plate(), 0.01).alias("n_plates")
    )


def buyer_registration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plates of customers and registrations, how many are shared, and coverage ratios.

    Both plate lists are tagged and unioned, then grouped once by plate (partial aggregation
    first): one shuffle instead of two distinct passes and a join.
    """

    def plates(df: DataFrame, in_buyers: int, in_regs: int) -> DataFrame:
        return df.select(plate().alias("p"), F.lit(in_buyers).alias("b"), F.lit(in_regs).alias("r")).where(
            F.col("p").isNotNull() & (F.col("p") != "IMMATRICULATION")
        )

    both = plates(customers.buyers(spark, data_dir), 1, 0).unionByName(plates(registrations(spark, data_dir), 0, 1))
    per_plate = both.groupBy("p").agg(F.max("b").alias("b"), F.max("r").alias("r"))
    out = per_plate.agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("n_buyer_plates"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("n_registration_plates"),
        F.count_if((F.col("b") == 1) & (F.col("r") == 1)).alias("n_common"),
    )
    return out.select(
        "*",
        F.try_divide(F.col("n_common").cast("double"), F.col("n_buyer_plates")).alias("buyer_coverage"),
        F.try_divide(F.col("n_common").cast("double"), F.col("n_registration_plates")).alias("registration_coverage"),
    )


BUYER_REGISTRATION_COVERAGE_SQL = f"""WITH b AS (SELECT DISTINCT {_PLATE} AS p FROM buyers WHERE {_PLATE} <> 'IMMATRICULATION'),
r AS (SELECT DISTINCT {_PLATE} AS p FROM registrations WHERE {_PLATE} <> 'IMMATRICULATION'),
c AS (SELECT (SELECT count(*) FROM b) AS nb, (SELECT count(*) FROM r) AS nr, (SELECT count(*) FROM b JOIN r USING (p)) AS nc)
SELECT nb AS n_buyer_plates, nr AS n_registration_plates, nc AS n_common,
  nc / nullif(nb, 0) AS buyer_coverage, nc / nullif(nr, 0) AS registration_coverage FROM c"""


def category_mix_by_family_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of vehicle categories within each family status of deduplicated, canonical customers."""
    people = customers.one_per_plate(customers.normalize_family_status(spark, data_dir)).select("immatriculation", "situationfamiliale")
    needed = registrations(spark, data_dir).select("_id", "ingested_at", "immatriculation", "longueur", "nbplaces", "prix")
    vehicles = latest_per_plate(needed).select(F.col("plate").alias("immatriculation"), client_category().alias("categorie"))
    counts = people.join(vehicles, "immatriculation").groupBy("situationfamiliale", "categorie").agg(F.count(F.lit(1)).alias("n_rows"))
    return profile.with_share(counts, "n_rows", "share", within=["situationfamiliale"])


CATEGORY_MIX_BY_FAMILY_STATUS_SQL = f"""WITH p AS ({customers.DEDUPE_SQL_TEMPLATE.format(src=customers.NORMALIZE_FAMILY_STATUS_SQL)}),
v AS (SELECT plate, {CLIENT_CATEGORY_CASE} AS categorie FROM ({_LATEST_SQL}))
SELECT situationfamiliale, categorie, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY situationfamiliale) AS share
FROM p JOIN v ON p.immatriculation = v.plate GROUP BY situationfamiliale, categorie"""


def label_registrations_rules_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client-side category of every registration."""
    return registrations(spark, data_dir).select(F.col("_id.oid").alias("oid"), client_category().alias("categorie"))


LABEL_REGISTRATIONS_RULES_B_SQL = f"SELECT _id.oid AS oid, {CLIENT_CATEGORY_CASE} AS categorie FROM registrations"


def length_class_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations enriched with the rank of their length class from a literal lookup table.

    The lookup has a fixed handful of rows, so broadcasting it is safe at any scale.
    """
    lookup = tables.literal_lookup(spark, presets.LENGTH_RANKS, "length_key string, length_rank int")
    df = registrations(spark, data_dir).withColumn("length_key", length_class())
    joined = df.join(F.broadcast(lookup), "length_key", "left")
    return joined.select(F.col("_id.oid").alias("oid"), "longueur", "length_rank")


LENGTH_CLASS_LOOKUP_SQL = f"""SELECT _id.oid AS oid, longueur, l.length_rank FROM registrations
LEFT JOIN (VALUES ('courte', 1), ('moyenne', 2), ('longue', 3), ('tres longue', 4)) l(length_key, length_rank)
ON {S.REG_LENGTH} = l.length_key"""


def price_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete quartiles, whiskers and outlier counts of prices per length class."""
    df = registrations(spark, data_dir).withColumn("longueur", length_class())
    return profile.discrete_boxplot(df, "prix", "longueur").select(
        "longueur", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


PRICE_BOXPLOT_STATS_SQL = f"""WITH vc AS (SELECT {S.REG_LENGTH} AS longueur, prix, count(*) AS c FROM registrations WHERE prix IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, sum(c) OVER (PARTITION BY longueur ORDER BY prix) AS cc, sum(c) OVER (PARTITION BY longueur) AS n FROM vc),
q AS (SELECT longueur, any_value(n) AS n, min(prix) FILTER (WHERE cc * 4 >= n) AS q1, min(prix) FILTER (WHERE cc * 2 >= n) AS median,
        min(prix) FILTER (WHERE cc * 4 >= 3 * n) AS q3 FROM cum GROUP BY longueur)
SELECT q.longueur, q.n::BIGINT AS n, q.q1, q.median, q.q3,
  min(vc.prix) FILTER (WHERE vc.prix >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(vc.prix) FILTER (WHERE vc.prix <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  coalesce(sum(vc.c) FILTER (WHERE vc.prix < q.q1 - 1.5 * (q.q3 - q.q1) OR vc.prix > q.q3 + 1.5 * (q.q3 - q.q1)), 0)::BIGINT AS n_outliers
FROM q JOIN vc ON q.longueur IS NOT DISTINCT FROM vc.longueur GROUP BY q.longueur, q.n, q.q1, q.median, q.q3"""


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    sx = f"stddev_samp({a}) FILTER (WHERE {both})"
    sy = f"stddev_samp({b}) FILTER (WHERE {both})"
    value = "1.0" if a == b else f"covar_samp({a}, {b}) / ({sx} * {sy})"
    return f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND {sx} > 0 AND {sy} > 0 THEN {value} END"


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of power, seats and doors with the price (pairwise complete)."""
    pairs = [(c, "prix") for c in ("puissance", "nbplaces", "nbportes")]
    out = profile.pairwise_correlations(registrations(spark, data_dir), pairs)
    return out.select(F.col("a").alias("column_name"), "r", "n_pairs")


PRICE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr_sql(c, 'prix')} AS r, count(*) FILTER (WHERE {c} IS NOT NULL AND prix IS NOT NULL) AS n_pairs FROM registrations"
    for c in ("puissance", "nbplaces", "nbportes")
)


def vehicle_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of the numeric vehicle columns, one row per ordered pair.

    Each unordered pair is computed once and mirrored, so r(a, b) equals r(b, a) exactly.
    """
    cols = NUMERIC_VEHICLE_COLUMNS
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    return profile.pairwise_correlations(registrations(spark, data_dir), pairs, mirror=True).select("a", "b", "r")


VEHICLE_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_corr_sql(min(a, b, key=NUMERIC_VEHICLE_COLUMNS.index), max(a, b, key=NUMERIC_VEHICLE_COLUMNS.index))} AS r FROM registrations"
    for a in NUMERIC_VEHICLE_COLUMNS
    for b in NUMERIC_VEHICLE_COLUMNS
)

CLIENT_VEHICLE_COLUMNS = (
    "immatriculation", "marque", "nom", "puissance", "longueur", "nbplaces", "nbportes", "couleur", "occasion", "prix",
    "registered_at", "ingested_at", "age", "sexe", "taux", "situationfamiliale", "nbenfantacharge", "deuxiemevoiture",
)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of registrations joined to deduplicated customers that hold at most one value."""
    regs = registrations(spark, data_dir).drop("_id").withColumn("immatriculation", plate())
    people = customers.dedupe_buyers_by_plate(spark, data_dir)
    # A join repeats values but adds none, so each table's columns are counted on its own matching rows.
    vehicle_side = regs.join(people.select("immatriculation"), "immatriculation", "left_semi")
    customer_side = people.join(regs.select("immatriculation"), "immatriculation", "left_semi")
    vehicle_columns = [c for c in CLIENT_VEHICLE_COLUMNS if c in regs.columns]
    customer_columns = [c for c in CLIENT_VEHICLE_COLUMNS if c not in regs.columns]
    counts = profile.distinct_counts(vehicle_side, vehicle_columns, count_null=False).unionByName(
        profile.distinct_counts(customer_side, customer_columns, count_null=False)
    )
    return counts.withColumn("is_constant", F.col("n_distinct") <= 1)


CONSTANT_COLUMNS_SQL = f"""WITH j AS (SELECT * FROM (SELECT * EXCLUDE (_id) REPLACE ({_PLATE} AS immatriculation) FROM registrations) r
  JOIN ({customers.DEDUPED_BUYERS_SQL_PART}) b USING (immatriculation))
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(DISTINCT {c}) <= 1 AS is_constant FROM j"
    for c in CLIENT_VEHICLE_COLUMNS
)


def rebalance_registrations(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Every registration once, spread round-robin over n partitions, with its partition index."""
    df = partitioning.rebalance(registrations(spark, data_dir).select("_id"), n)
    return partitioning.with_partition_index(df)


def _reasons() -> Column:
    p = plate()
    bad_plate = p.isNull() | ~p.rlike(PLATE_PATTERN)
    bad_price = F.col("prix").isNull() | (F.col("prix") <= 0)
    bad_length = F.coalesce(~length_class().isin(list(presets.LENGTH_CLASSES)), F.lit(True))
    bad_flag = F.coalesce(~T.lower_trim("occasion").isin("true", "false"), F.lit(True))
    return (
        F.when(bad_plate, "plate").when(bad_price, "price").when(bad_length, "length").when(bad_flag, "flag")
    )


def quarantine_invalid_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every registration; accepted rows go to the clean table, rejected rows with their
    reason to the quarantine table.

    The validated rows are written once, partitioned by ``accepted``; the clean and quarantine
    tables are the two partitions, so the input is read a single time.
    """
    db = session.ensure_database(spark)
    path = session.lake_path(spark, "validated", "registrations")
    validated = registrations(spark, data_dir).withColumn("reason", _reasons()).withColumn("accepted", F.col("reason").isNull())
    validated.write.mode("overwrite").partitionBy("accepted").parquet(path)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in validated.drop("accepted").schema.fields)
    for table, flag in (("registrations_clean", "true"), ("registrations_quarantine", "false")):
        spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
        spark.sql(f"CREATE TABLE {db}.{table} ({schema}) USING parquet LOCATION '{path}/accepted={flag}'")
    return spark.read.schema(validated.schema).parquet(path).select(F.col("_id.oid").alias("oid"), F.col("accepted").cast("boolean"), "reason")


QUARANTINE_INVALID_REGISTRATIONS_SQL = f"""SELECT _id.oid AS oid, reason IS NULL AS accepted, reason FROM (
  SELECT _id, CASE
    WHEN {_PLATE} IS NULL OR NOT regexp_full_match({_PLATE}, '[A-Z]{{2}}-[0-9]{{3}}-[A-Z]{{2}}') THEN 'plate'
    WHEN prix IS NULL OR prix <= 0 THEN 'price'
    WHEN {S.REG_LENGTH} IS NULL OR {S.REG_LENGTH} NOT IN ('courte', 'moyenne', 'longue', 'tres longue') THEN 'length'
    WHEN occasion IS NULL OR lower(trim(occasion, ' ')) NOT IN ('true', 'false') THEN 'flag'
  END AS reason FROM registrations)"""


def retype_occasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite registrations to a new table with the second-hand flag as a boolean.

    Known spellings (true/false, 1/0, t/f, y/n, yes/no; any case, trimmed) convert; anything else
    becomes null. The source is only read.
    """
    db = session.ensure_database(spark)
    typed = tables.retype_column(registrations(spark, data_dir), "occasion", T.text_to_boolean("occasion"))
    out = tables.managed_table_sink(typed, f"{db}.registrations_typed")
    return out.select("_id", "immatriculation", "occasion")


RETYPE_OCCASION_SQL = """SELECT _id, immatriculation, CASE
  WHEN lower(trim(occasion, ' ')) IN ('true', '1', 't', 'y', 'yes') THEN true
  WHEN lower(trim(occasion, ' ')) IN ('false', '0', 'f', 'n', 'no') THEN false END AS occasion FROM registrations"""


def build_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vehicle each plate carried from when to when, in successive periods without gaps.

    Documents that say the same (loaded again, or spelt differently) are counted together first, so
    the windows run over a plate's distinct events only. Rows without a plate, brand, model or
    registration time are left out.
    """
    seen = registrations(spark, data_dir).select(
        plate().alias("plate"), "registered_at", brand().alias("marque"), T.lower_trim("nom").alias("modele")
    )
    events = seen.dropna().groupBy(*seen.columns).agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("plate").orderBy("registered_at", "marque", "modele")
    vehicle = F.struct("marque", "modele")
    changed = F.coalesce((vehicle != F.lag(vehicle).over(in_order)).cast("int"), F.lit(1))
    numbered = events.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_order).cast("int"))
    periods = numbered.groupBy("plate", "period", "marque", "modele").agg(
        F.min("registered_at").alias("valid_from"), F.sum("n").alias("n_documents")
    )
    until = F.lead("valid_from").over(Window.partitionBy("plate").orderBy("period"))
    return periods.select("plate", "period", "marque", "modele", "valid_from", until.alias("valid_to"), "n_documents")


BUILD_VEHICLE_HISTORY_SQL = f"""SELECT plate, CAST(period AS INTEGER) AS period, marque, modele, min(registered_at) AS valid_from,
  lead(min(registered_at)) OVER (PARTITION BY plate ORDER BY period) AS valid_to, count(*) AS n_documents
FROM (
  SELECT *, sum(changed) OVER (PARTITION BY plate ORDER BY registered_at, marque, modele ROWS UNBOUNDED PRECEDING) AS period
  FROM (
    SELECT *, CASE WHEN marque = lag(marque) OVER w AND modele = lag(modele) OVER w THEN 0 ELSE 1 END AS changed
    FROM (SELECT {_PLATE} AS plate, {_BRAND} AS marque, lower(trim(nom, ' ')) AS modele, registered_at FROM registrations)
    WHERE plate IS NOT NULL AND marque IS NOT NULL AND modele IS NOT NULL AND registered_at IS NOT NULL
    WINDOW w AS (PARTITION BY plate ORDER BY registered_at, marque, modele)))
GROUP BY plate, period, marque, modele"""


def monthly_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of registration: rows and share of each client-side vehicle category.

    Watches the label distribution the category model learns from.
    """
    df = registrations(spark, data_dir).where(F.col("registered_at").isNotNull())
    counts = df.groupBy(F.trunc(utc_day("registered_at"), "month").alias("month"), client_category().alias("categorie")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return profile.with_share(counts, "n_rows", "share", within=["month"])


MONTHLY_CATEGORY_MIX_SQL = f"""SELECT CAST(date_trunc('month', registered_at AT TIME ZONE 'UTC') AS DATE) AS month,
  {CLIENT_CATEGORY_CASE} AS categorie, count(*) AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', registered_at AT TIME ZONE 'UTC') AS DATE)) AS share
FROM registrations WHERE registered_at IS NOT NULL GROUP BY 1, 2"""


def brand_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand spelling of the catalogue and the registrations with its corrected brand,
    edit distance and row count, to review what the correction changes.

    Rows are counted per source and spelling first; the correction runs on those counts.
    """
    cat = tables.read_input(spark, data_dir, "car_catalogue").where(
        F.col("marque").isNotNull() & (F.col("marque") != "marque")
    )
    sources = [("car_catalogue", cat), ("registrations", registrations(spark, data_dir))]
    counts = None
    for name, df in sources:
        c = df.groupBy(brand().alias("spelling")).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    vocab = emissions.landed_parsed(spark, data_dir).select(F.col("marque").alias("entry"))
    return match.with_nearest_entry(counts, vocab).select("source", "spelling", "corrected", "distance", "n_rows")


BRAND_SPELLING_AUDIT_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')},
all_rows AS (
  SELECT 'car_catalogue' AS source, {_BRAND} AS spelling FROM car_catalogue WHERE marque IS NOT NULL AND marque <> 'marque'
  UNION ALL SELECT 'registrations', {_BRAND} FROM registrations
), {S.brand_correction('all_rows', 'spelling')}
SELECT a.source, a.spelling, k.corrected, k.distance, count(*) AS n_rows
FROM all_rows a LEFT JOIN corrected k ON a.spelling IS NOT DISTINCT FROM k.spelling
GROUP BY a.source, a.spelling, k.corrected, k.distance"""


def find_keys_and_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the registrations identify a row, and which are decided by others."""
    regs = registrations(spark, data_dir)
    clean = {
        "immatriculation": plate(), "marque": brand(), "nom": T.lower_trim("nom"), "longueur": length_class(), "occasion": T.text_to_boolean("occasion"),
    }
    rows = regs.select(F.col("_id.oid").alias("oid"), *[clean.get(c, F.col(c)).alias(c) for c in regs.columns if c != "_id"])
    return dependencies.minimal_dependencies(rows, rows.columns)
