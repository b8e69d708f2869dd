"""The curated client-vehicle table: cleaned customers joined to their current registered vehicle.

Step order matters, because each imputation statistic sees the rows left at that point:

1. keep rows with a plate; normalise plate and status case; repair status encoding;
2. null placeholder ages and fill ages with the approximate median of all those rows;
3. merge status synonyms and drop unknown statuses;
4. fill rates with their own approximate median, then flag the rate range;
5. canonicalise sex and drop unknown sexes;
6. impute children from the status and second cars from a hash of the plate;
7. keep one customer per plate and the current vehicle per plate, join, and label the category.

Medians are scalar subqueries over mergeable quantile sketches; deduplication on both sides is
partial aggregation, so the final join is one-to-one on distinct plates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash import session
from carwash.functions import presets, rules
from carwash.functions import text as T
from carwash.operators import binning, clean
from carwash.plans import customers, registrations
from carwash.sources import tables

CLIENT_ATTRIBUTES = (
    "immatriculation", "age", "sexe", "taux", "situationfamiliale", "nbenfantacharge", "deuxiemevoiture", "taux_eligible",
)
VEHICLE_ATTRIBUTES = ("marque", "modele", "puissance", "longueur", "nbplaces", "nbportes", "couleur", "occasion", "prix")


def clean_clients(buyers: DataFrame) -> DataFrame:
    """Steps 1-6: cleaned, imputed customers (plates may still repeat).

    Both medians come from one aggregate pass: the age median over every row with a plate, the
    rate median over the rows whose status is known (a conditional input, so no second filter
    pass is needed). The two scalar subqueries share that pass.
    """
    df = customers.with_plates(buyers).withColumns(
        {
            "immatriculation": T.upper_trim("immatriculation"),
            "situationfamiliale": T.replace_chain(
                T.repair_replacement_char(T.lower_trim("situationfamiliale")), presets.FAMILY_STATUS_SYNONYMS
            ),
            "age": clean.sentinels_to_null("age", presets.AGE_SENTINELS),
        }
    )
    known = clean.known_family_status("situationfamiliale")
    stats = df.agg(
        F.percentile_approx("age", 0.5, 100).alias("m_age"),
        F.percentile_approx(F.when(known, F.col("taux")), 0.5, 100).alias("m_taux"),
    )
    df = df.withColumn("age", F.coalesce(F.col("age").cast("double"), stats.select("m_age").scalar().cast("double")))
    df = df.where(known)
    df = df.withColumn("taux", F.coalesce(F.col("taux").cast("double"), stats.select("m_taux").scalar().cast("double")))
    df = df.withColumn("taux_eligible", rules.range_flag("taux", *presets.RATE_RANGE))
    df = customers.canonical_sex(df)
    return df.withColumns(
        {
            "nbenfantacharge": clean.impute_by_rule(
                "nbenfantacharge", "situationfamiliale", presets.CHILDREN_BY_STATUS, presets.CHILDREN_SENTINELS
            ),
            "deuxiemevoiture": clean.impute_bernoulli("deuxiemevoiture", F.col("immatriculation"), presets.SECOND_CAR_RATE),
        }
    )


def current_vehicles(regs: DataFrame) -> DataFrame:
    """The current vehicle per plate, with normalised text and a boolean second-hand flag."""
    latest = registrations.latest_per_plate(regs)
    return latest.select(
        F.col("plate").alias("immatriculation"),
        T.lower_trim("marque").alias("marque"),
        T.lower_trim("nom").alias("modele"),
        "puissance",
        registrations.length_class().alias("longueur"),
        "nbplaces",
        "nbportes",
        "couleur",
        T.text_to_boolean("occasion").alias("occasion"),
        "prix",
        registrations.client_category().alias("categorie"),
    )


def client_vehicles(buyers: DataFrame, regs: DataFrame) -> DataFrame:
    """One row per plate held by both a cleaned customer and a registration."""
    people = clean.first_per_key(clean_clients(buyers), ["immatriculation"], customers.DEDUPE_ORDER)
    joined = people.join(current_vehicles(regs), "immatriculation", "inner")
    return joined.select(*CLIENT_ATTRIBUTES, *VEHICLE_ATTRIBUTES, "categorie")


def client_vehicle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_vehicles(customers.buyers(spark, data_dir), registrations.registrations(spark, data_dir))


def build_client_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated ``clients_immatriculations`` table (replacing it) and return it."""
    db = session.ensure_database(spark)
    return tables.managed_table_sink(client_vehicle_rows(spark, data_dir), f"{db}.clients_immatriculations")


def learn_attribute_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four bands each of age and financial rate that tell most about the category of a customer's vehicles."""
    age = clean.sentinels_to_null("age", presets.AGE_SENTINELS)
    people = customers.dedupe_buyers_by_plate(spark, data_dir).select("immatriculation", age.alias("age"), "taux")
    regs = registrations.registrations(spark, data_dir).select(registrations.plate().alias("immatriculation"), registrations.client_category().alias("categorie"))
    return binning.informative_bands(regs.join(people, "immatriculation"), ["age", "taux"], "categorie")
