"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carwash import session


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose crc32 of the key's text leaves ``fold`` when divided by ``folds``.

    The fold depends on the key alone, so it is the same in every run. A null key is in no fold.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def checkpoint(df: DataFrame) -> DataFrame:
    """Write the rows to the cluster's shared checkpoint folder and go on from there."""
    session.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
