"""Registration reports for any period, from stored daily summaries.

Each day is summarised once: its row count, a sketch of its plates and a sketch of its prices. Sketches of
several days can be merged without counting a plate twice, so a report for any range of days reads one small
row per day and never the registrations. A sketch has a fixed size, however many rows went into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash import session
from carwash.plans import registrations as R
from carwash.sources import tables

PLATE_BITS = 14  # the distinct count is off by about 0.8% (one standard error)
PRICE_ITEMS = 1000  # the median's rank is off by about 0.3%


def daily_summaries(regs: DataFrame) -> DataFrame:
    """One row per UTC day with a registration: ``(day, n_rows, plates, prices)``; undated rows are left out."""
    dated = regs.where(F.col("registered_at").isNotNull()).select(R.utc_day("registered_at").alias("day"), R.plate().alias("plate"), "prix")
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("plate", PLATE_BITS).alias("plates"),
        F.kll_sketch_agg_bigint(F.col("prix").cast("bigint"), PRICE_ITEMS).alias("prices"),
    )


def report_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows, distinct plates and median price of each period ``(first_day, last_day)``, empty ones included."""
    days = periods.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    held = days.join(summaries, "day")
    found = held.groupBy("first_day", "last_day").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("n_plates"), F.kll_merge_agg_bigint("prices").alias("prices")
    )
    median = F.when(F.kll_sketch_get_n_bigint("prices") > 0, F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)))
    report = periods.join(found, ["first_day", "last_day"], "left")
    zero = F.lit(0).cast("bigint")
    return report.select("first_day", "last_day", F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_plates", zero).alias("n_plates"), median.cast("int").alias("median_price"))


def month_runs(summaries: DataFrame) -> DataFrame:
    """Every run of one or more successive months between the first and the last summarised day."""
    span = summaries.agg(F.trunc(F.min("day"), "month").alias("low"), F.trunc(F.max("day"), "month").alias("high")).where("low IS NOT NULL")
    starts = span.select("high", F.explode(F.expr("sequence(low, high, INTERVAL 1 MONTH)")).alias("first_day"))
    ends = starts.select("first_day", F.explode(F.expr("sequence(first_day, high, INTERVAL 1 MONTH)")).alias("month"))
    return ends.select("first_day", F.last_day("month").alias("last_day"))


def report_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summaries of the registrations and report every run of months from them."""
    db = session.ensure_database(spark)
    stored = tables.managed_table_sink(daily_summaries(R.registrations(spark, data_dir)), f"{db}.daily_registrations")
    return report_periods(stored, month_runs(stored))
