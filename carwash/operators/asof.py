"""Joining each row to the latest earlier event of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_DAYS = 7


def last_earlier(df: DataFrame, keys: Sequence[str], at: str, event: Column, name: str, slice_days: int = SLICE_DAYS) -> DataFrame:
    """Add ``name``: the greatest ``event`` among rows of the same keys with an ``at`` strictly before the row's own.

    ``event`` must be a struct that starts with ``at``, or null where a row is none. Rows with a null in a key or in
    ``at`` get null.

    Time is cut into slices, and a slice of a key is one group, so a key that holds most rows is spread over as
    many tasks as it has slices. What a slice needs from earlier ones is its key's last event before it; that is
    found on one row per slice and carried into the slice as an extra row.
    """
    micros, width = F.unix_micros(at), slice_days * 86_400_000_000
    complete = F.col(at).isNotNull()
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    rows = df.withColumns({"_micros": F.when(complete, micros), "_event": F.when(complete, event)}).withColumn("_slice", F.floor(F.col("_micros") / width))
    last = rows.where(F.col("_event").isNotNull()).groupBy(*keys, "_slice").agg(F.max("_event").alias("_event"))
    slices = rows.where(complete).select(*keys, "_slice").distinct().join(last, [*keys, "_slice"], "left")
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("_event", F.max("_event").over(before)).where(F.col("_event").isNotNull())
    carried = carried.withColumn("_micros", F.col("_slice") * width - 1).withColumn("_carried", F.lit(True))
    both = rows.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    # Rows that match nothing are dealt out by chance instead of forming one group.
    alone = F.when(F.col("_slice").isNull(), F.monotonically_increasing_id())
    earlier = Window.partitionBy(*keys, "_slice", "_alone").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_alone", alone).withColumn(name, F.when(F.col("_slice").isNotNull(), F.max("_event").over(earlier)))
    return found.where(~F.col("_carried")).select(*df.columns, name)
