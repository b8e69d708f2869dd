"""Word count over the document store, the cluster's smoke job.

Words are split inside the JVM (``regexp_extract_all``) and counted with a partial aggregation,
so a very frequent word is summed per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.functions import presets
from carwash.functions import text as T
from carwash.sources import tables


def count_words(df: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of every maximal run of non-white-space characters, kept exactly as written.

    Splitting on runs of white space yields an empty token only before leading white space (or
    for an empty text); those are dropped.
    """
    exploded = df.select(F.explode(T.split_words(column)).alias("word")).where(F.col("word") != "")
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(tables.read_input(spark, data_dir, "documents"))


WORD_COUNT_SQL = f"""SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(text, '{presets.NON_SPACE_CLASS}+')) AS word FROM documents)
GROUP BY word"""
