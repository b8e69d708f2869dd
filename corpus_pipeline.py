"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it
kept; what it removes is gone for those after it. All stages but the last return the columns of
their input; the last returns the token ids of every kept document and their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carwash import session
from carwash.llm import packing, quality, simhash, toxicity
from carwash.sources import tables

STAGES = [
    ("quality classifier", quality.keep_good),
    ("toxicity", toxicity.keep_civil),
    ("near duplicates", simhash.keep_one_of_each),
    ("packing", packing.pack_all),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table; each result is written to the shared folder and read back."""
    docs = tables.read_input(spark, data_dir, "documents")
    folder = session.scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
