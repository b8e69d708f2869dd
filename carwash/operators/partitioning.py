"""Partition-count helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over exactly ``n`` partitions, rows unchanged."""
    return df.repartition(n)


def with_partition_index(df: DataFrame, name: str = "partition") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())
