"""Reproducible pseudo-random draws that do not depend on partitioning or file order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(key: Column | str, seed: int = 42) -> Column:
    """A draw in [0, 1): the first 8 hex digits of md5('<seed>:<key>') read as an integer / 2^32.

    Equal keys get equal draws on every engine that has md5, so splits and imputations can be
    recomputed anywhere. A null key gives null.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
