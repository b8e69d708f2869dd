"""CO2 and energy ratings: landing as a keyed store, parsing, model-name shortening and means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash import session
from carwash.functions import presets
from carwash.functions import text as T
from carwash.operators import clean
from carwash.plans import sqlparts as S
from carwash.sources import tables

MEASURES = ("bonus_malus", "rejets_co2", "cout_energie")


def keyed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings as a primary-key store holds them: one row per ``marque_modele``, highest id wins."""
    return tables.keep_latest_per_key(ratings, ["marque_modele"], "id")


def parse_ratings(ratings: DataFrame) -> DataFrame:
    """Split brand and model, repair and rewrite the model, parse the two euro amounts."""
    head, tail = T.split_head_tail(F.col("marque_modele"))
    modele = T.replace_chain(T.replace_chain(T.lower_trim(tail), presets.EMISSION_ENCODING_REPAIRS), presets.EMISSION_MODEL_REWRITES)
    return ratings.select(
        "id",
        T.lower_trim(head).alias("marque"),
        modele.alias("modele"),
        T.parse_signed_amount("bonus_malus").alias("bonus_malus"),
        F.col("rejets_co2").cast("double").alias("rejets_co2"),
        T.parse_grouped_amount("cout_energie").alias("cout_energie"),
    )


def with_short_model(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("modele_court", T.shorten_model_name("modele"))


def global_means(shortened: DataFrame) -> DataFrame:
    """Fallback measures: the unweighted mean, to 2 places, of per-base-model means rounded to units.

    The base model is the first word of the shortened name. One row.
    """
    per_word = shortened.groupBy(T.first_word("modele_court").alias("w")).agg(
        *[F.round(F.avg(m), 0).alias(m) for m in MEASURES]
    )
    return per_word.agg(*[F.round(F.avg(m), 2).alias(m) for m in MEASURES])


def brand_means(parsed: DataFrame) -> DataFrame:
    """Per emission brand: rating count and each measure's mean rounded to units."""
    return parsed.groupBy("marque").agg(
        F.count(F.lit(1)).alias("n_ratings"), *[F.round(F.avg(m), 0).alias(m) for m in MEASURES]
    )


def landed_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(keyed_ratings(tables.read_input(spark, data_dir, "emission_ratings")))


# Jobs ------------------------------------------------------------------------------------------


def land_emission_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the ratings as the keyed store holds them, into a Parquet table in the catalog."""
    db = session.ensure_database(spark)
    landed = keyed_ratings(tables.read_input(spark, data_dir, "emission_ratings"))
    return tables.parquet_table_sink(landed, f"{db}.emission_ratings", session.lake_path(spark, "landed", "emission_ratings"))


LAND_EMISSION_RATINGS_SQL = f"""WITH {S.LANDED_EMISSIONS}
SELECT id, marque_modele, bonus_malus, rejets_co2, cout_energie FROM landed"""


def parse_emission_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row parsed into brand, model and numeric measures."""
    return parse_ratings(tables.read_input(spark, data_dir, "emission_ratings"))


PARSE_EMISSION_RATINGS_SQL = f"""WITH {S.parsed_emissions('emission_ratings')}
SELECT id, marque, modele, bonus_malus, rejets_co2, cout_energie FROM parsed"""


def shorten_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed model name cut down to its base model."""
    return with_short_model(parse_emission_ratings(spark, data_dir)).select("id", "modele", "modele_court")


SHORTEN_MODEL_NAMES_SQL = f"""WITH {S.parsed_emissions('emission_ratings')}, {S.SHORTENED_EMISSIONS}
SELECT id, modele, modele_court FROM shortened"""


def emission_global_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fallback measures over the keyed ratings."""
    return global_means(with_short_model(landed_parsed(spark, data_dir)))


GLOBAL_MEANS_CTE = f"""per_word AS (
  SELECT {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in MEASURES)}
  FROM shortened GROUP BY split_part(modele_court, ' ', 1)
), global_means AS (
  SELECT {", ".join(f"{S.round_half_up(f'avg({m})', 2)} AS {m}" for m in MEASURES)} FROM per_word
)"""

EMISSION_GLOBAL_MEANS_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')}, {S.SHORTENED_EMISSIONS}, {GLOBAL_MEANS_CTE}
SELECT * FROM global_means"""


def emission_brand_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measures per emission brand over the keyed ratings."""
    return brand_means(landed_parsed(spark, data_dir)).select("marque", "n_ratings", *MEASURES)


EMISSION_BRAND_MEANS_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')}
SELECT marque, count(*) AS n_ratings,
  {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in MEASURES)}
FROM parsed GROUP BY marque"""


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ratings with missing numeric measures set to 0; text columns keep their nulls."""
    return clean.fill_constant(parse_emission_ratings(spark, data_dir), 0.0, MEASURES)


FILL_MISSING_MEASURES_SQL = f"""WITH {S.parsed_emissions('emission_ratings')}
SELECT id, marque, modele, coalesce(bonus_malus, 0.0) AS bonus_malus, coalesce(rejets_co2, 0.0) AS rejets_co2,
  coalesce(cout_energie, 0.0) AS cout_energie FROM parsed"""
