"""Market jobs: what registrations say about catalogue offers, prospects and the fleet's emissions.

Registrations are reduced to counts per raw brand spelling and model before anything is joined to
them. Brand spellings of both tables are corrected against the emission brands in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carwash.functions import text as T
from carwash.operators import asof, match
from carwash.plans import catalogue, emissions, learning, registrations
from carwash.plans import sqlparts as S
from carwash.sources import tables


def with_corrected_brand(df: DataFrame, parsed_ratings: DataFrame) -> DataFrame:
    """Replace ``spelling`` by ``marque``, the nearest emission brand within one edit."""
    vocabulary = parsed_ratings.select(F.col("marque").alias("entry"))
    corrected = match.with_nearest_entry(df, vocabulary, with_distance=False)
    return corrected.withColumn("marque", F.col("corrected")).drop("spelling", "corrected", "distance")


def model_name() -> Column:
    return T.lower_trim("nom")


def catalogue_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.offers(tables.read_input(spark, data_dir, "car_catalogue")).withColumn("spelling", T.lower_trim("marque")).drop("marque")


# Jobs ------------------------------------------------------------------------------------------


def price_offers_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue offer with the median price of registered vehicles of its brand, model and second-hand state.

    The median comes from counts per price, so a model's rows are never gathered.
    """
    parsed = emissions.landed_parsed(spark, data_dir)
    sold = registrations.registrations(spark, data_dir).select(
        T.lower_trim("marque").alias("spelling"), model_name().alias("modele"), T.text_to_boolean("occasion").alias("occasion"), "prix"
    )
    per_price = sold.dropna().groupBy("spelling", "modele", "occasion", "prix").agg(F.count(F.lit(1)).alias("n"))
    vehicle = ["marque", "modele", "occasion"]
    per_price = with_corrected_brand(per_price, parsed).groupBy(*vehicle, "prix").agg(F.sum("n").alias("n"))
    same = Window.partitionBy(*vehicle)
    reached = F.sum("n").over(same.orderBy("prix")) * 2 >= F.sum("n").over(same)
    market = per_price.withColumn("reached", reached).groupBy(*vehicle).agg(
        F.sum("n").alias("n_market"), F.min(F.when(F.col("reached"), F.col("prix"))).alias("median_price")
    )
    offers = catalogue_offers(spark, data_dir).select("spelling", model_name().alias("modele"), "occasion", "prix")
    return with_corrected_brand(offers, parsed).join(market, vehicle, "left").select(
        *vehicle, "prix", F.coalesce("n_market", F.lit(0)).alias("n_market"), "median_price",
        F.try_divide(F.col("prix").cast("double"), F.col("median_price")).alias("price_ratio"),
    )


_BRANDS = f"""{S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')},
all_brands AS (SELECT lower(trim(marque, ' ')) AS b FROM car_catalogue UNION SELECT lower(trim(marque, ' ')) FROM registrations),
{S.brand_correction('all_brands', 'b', 'b IS NOT NULL')}"""

PRICE_OFFERS_AGAINST_MARKET_SQL = f"""WITH {_BRANDS},
sold AS (
  SELECT k.corrected AS marque, lower(trim(r.nom, ' ')) AS modele, prix,
    CASE WHEN lower(trim(occasion, ' ')) IN ('true', '1', 't', 'y', 'yes') THEN true
         WHEN lower(trim(occasion, ' ')) IN ('false', '0', 'f', 'n', 'no') THEN false END AS occasion
  FROM registrations r JOIN corrected k ON lower(trim(r.marque, ' ')) = k.spelling WHERE prix IS NOT NULL
), market AS (SELECT marque, modele, occasion, count(*) AS n, quantile_disc(prix, 0.5) AS median_price FROM sold GROUP BY ALL)
SELECT k.corrected AS marque, lower(trim(c.nom, ' ')) AS modele, c.occasion, c.prix, coalesce(m.n, 0) AS n_market,
  m.median_price, CAST(c.prix AS DOUBLE) / nullif(m.median_price, 0) AS price_ratio
FROM car_catalogue c JOIN corrected k ON lower(trim(c.marque, ' ')) = k.spelling
LEFT JOIN market m ON m.marque = k.corrected AND m.modele = lower(trim(c.nom, ' ')) AND m.occasion = c.occasion
WHERE c.marque <> 'marque'"""


def best_sellers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(category, offers)``: the ``k`` catalogue models of each category that most plates carry."""
    parsed = emissions.landed_parsed(spark, data_dir)
    offered = catalogue_offers(spark, data_dir).where(F.col("nom").isNotNull())
    offered = offered.select("spelling", model_name().alias("modele"), registrations.client_category().alias("category")).distinct()
    offered = with_corrected_brand(offered, parsed).distinct()
    plates = registrations.registrations(spark, data_dir).select(
        T.lower_trim("marque").alias("spelling"), model_name().alias("modele"), registrations.plate().alias("plate")
    )
    # A plate counts once for a model, however its brand was spelt.
    carried = with_corrected_brand(plates.dropna().distinct(), parsed).distinct()
    sold = carried.groupBy("marque", "modele").agg(F.count(F.lit(1)).alias("n_sold"))
    ranked = offered.join(sold, ["marque", "modele"], "left").fillna(0, ["n_sold"])
    best_first = Window.partitionBy("category").orderBy(F.desc("n_sold"), "marque", "modele")
    top = ranked.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k)
    listed = F.array_sort(F.collect_list(F.struct("place", "marque", "modele", "n_sold")))
    offer = F.transform(listed, lambda o: F.struct(o["marque"].alias("marque"), o["modele"].alias("modele"), o["n_sold"].alias("n_sold")))
    return top.groupBy("category").agg(offer.alias("offers"))


BEST_SELLERS_SQL = f"""WITH {_BRANDS},
sold AS (
  SELECT k.corrected AS marque, lower(trim(r.nom, ' ')) AS modele, count(DISTINCT upper(trim(immatriculation, ' '))) AS n
  FROM registrations r JOIN corrected k ON lower(trim(r.marque, ' ')) = k.spelling GROUP BY 1, 2
), offered AS (
  SELECT DISTINCT k.corrected AS marque, lower(trim(c.nom, ' ')) AS modele, {registrations.CLIENT_CATEGORY_CASE} AS category
  FROM car_catalogue c JOIN corrected k ON lower(trim(c.marque, ' ')) = k.spelling WHERE c.marque <> 'marque' AND c.nom IS NOT NULL
), ranked AS (
  SELECT o.*, coalesce(s.n, 0) AS n_sold FROM offered o LEFT JOIN sold s ON o.marque = s.marque AND o.modele = s.modele
  QUALIFY row_number() OVER (PARTITION BY category ORDER BY coalesce(s.n, 0) DESC, o.marque, o.modele) <= 3
)
SELECT category, list({{'marque': marque, 'modele': modele, 'n_sold': n_sold}} ORDER BY n_sold DESC, marque, modele) AS offers
FROM ranked GROUP BY category"""


def recommend_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored prospect with the best-selling catalogue models of the predicted category.

    The list side has one row per category of the rule set, so broadcasting it is safe at any scale.
    """
    scored = learning.score_prospects(spark, data_dir)
    best = F.broadcast(best_sellers(spark, data_dir))
    joined = scored.join(best, F.col("predicted_category") == F.col("category"), "left")
    none = F.array().cast("array<struct<marque: string, modele: string, n_sold: bigint>>")
    return joined.select(*scored.columns, F.coalesce("offers", none).alias("offers"))


def fleet_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean emission measures of the vehicles registered in each UTC month.

    A vehicle takes the means of the ratings of its brand and model word; a measure that these lack
    comes from its brand, or else from the global fallback. Vehicles are counted per month, brand
    spelling and word first, and the ratings are joined to these counts.
    """
    parsed = emissions.landed_parsed(spark, data_dir)
    vehicles = registrations.build_vehicle_history(spark, data_dir).groupBy(
        F.trunc(registrations.utc_day("valid_from"), "month").alias("month"),
        F.col("marque").alias("spelling"), F.nullif(T.first_word("modele"), F.lit("")).alias("word"),
    ).agg(F.count(F.lit(1)).alias("n"))
    rated = emissions.with_short_model(parsed).groupBy("marque", T.first_word("modele_court").alias("word")).agg(
        F.lit(True).alias("is_rated"), *[F.round(F.avg(m), 0).alias(f"model_{m}") for m in emissions.MEASURES]
    )
    per_brand = emissions.brand_means(parsed).drop("n_ratings")
    fallback = emissions.global_means(emissions.with_short_model(parsed))
    joined = with_corrected_brand(vehicles, parsed).join(rated, ["marque", "word"], "left").join(per_brand, "marque", "left")
    known = joined.select(
        "month", "n", "is_rated",
        *[F.coalesce(f"model_{m}", m, F.round(fallback.select(m).scalar(), 0)).alias(m) for m in emissions.MEASURES],
    )
    # A measure without any value at all is null for every vehicle, and so is its mean.
    means = [F.try_divide(F.sum(F.col(m) * F.col("n")), F.sum("n")).alias(m) for m in emissions.MEASURES]
    return known.groupBy("month").agg(
        F.sum("n").alias("n_vehicles"), F.coalesce(F.sum(F.when(F.col("is_rated"), F.col("n"))), F.lit(0)).alias("n_model_rated"), *means
    )


FLEET_EMISSIONS_SQL = f"""WITH {_BRANDS}, {S.SHORTENED_EMISSIONS}, {emissions.GLOBAL_MEANS_CTE},
history AS ({registrations.BUILD_VEHICLE_HISTORY_SQL}),
vehicle AS (
  SELECT CAST(date_trunc('month', valid_from AT TIME ZONE 'UTC') AS DATE) AS month, k.corrected AS marque,
    nullif(split_part(h.modele, ' ', 1), '') AS word
  FROM history h JOIN corrected k ON h.marque = k.spelling
), rated AS (
  SELECT marque, split_part(modele_court, ' ', 1) AS word, {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in emissions.MEASURES)}
  FROM shortened GROUP BY 1, 2
), brand AS (
  SELECT marque, {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in emissions.MEASURES)} FROM parsed GROUP BY 1
)
SELECT v.month, count(*) AS n_vehicles, count(r.word) AS n_model_rated,
  {", ".join(f"avg(coalesce(r.{m}, b.{m}, {S.round_half_up(f'(SELECT {m} FROM global_means)', 0)})) AS {m}" for m in emissions.MEASURES)}
FROM vehicle v LEFT JOIN rated r ON v.marque = r.marque AND v.word = r.word LEFT JOIN brand b ON v.marque = b.marque
GROUP BY v.month"""


def last_earlier_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration with the last earlier price of the same brand, model and second-hand state."""
    sales = registrations.registrations(spark, data_dir).select(
        F.col("_id.oid").alias("oid"), "prix", "registered_at", registrations.brand().alias("marque"), model_name().alias("modele"), T.text_to_boolean("occasion").alias("occasion")
    )
    sale = F.when(F.col("prix").isNotNull(), F.struct("registered_at", "oid", "prix"))
    found = asof.last_earlier(sales, ["marque", "modele", "occasion"], "registered_at", sale, "last")
    return found.select(
        "oid", "prix", F.col("last.registered_at").alias("previous_at"), F.col("last.prix").alias("previous_price"),
        (F.col("prix").cast("bigint") - F.col("last.prix")).alias("price_change"),
    )


_OCCASION = """CASE WHEN lower(trim(occasion, ' ')) IN ('true', '1', 't', 'y', 'yes') THEN true
  WHEN lower(trim(occasion, ' ')) IN ('false', '0', 'f', 'n', 'no') THEN false END"""
LAST_EARLIER_PRICE_SQL = f"""WITH sales AS (
  SELECT _id.oid AS oid, prix, registered_at, lower(trim(marque, ' ')) AS marque, lower(trim(nom, ' ')) AS modele, {_OCCASION} AS occasion FROM registrations)
SELECT s.oid, s.prix, e.registered_at AS previous_at, e.prix AS previous_price, CAST(s.prix AS BIGINT) - e.prix AS price_change
FROM sales s LEFT JOIN sales e ON e.prix IS NOT NULL AND e.marque = s.marque AND e.modele = s.modele AND e.occasion = s.occasion AND e.registered_at < s.registered_at
QUALIFY row_number() OVER (PARTITION BY s.oid ORDER BY e.registered_at DESC NULLS LAST, e.oid DESC) = 1"""
