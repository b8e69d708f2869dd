"""Cutting numbers into the bands that tell most about a category."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cuts(counts: np.ndarray, bands: int) -> tuple[list[int], float]:
    """Where each band starts among values in rising order, and the mutual information in bits.

    ``counts`` has a row per value and a column per category. No other cut into as many bands has more
    information. Found by dynamic programming over the end of each band. A best cut never separates neighbours that
    hold the same single category, so these are taken together first.
    """
    single = np.where((counts > 0).sum(1) == 1, counts.argmax(1), -1)
    joined = np.concatenate([[False], (single[1:] == single[:-1]) & (single[1:] >= 0)])
    starts = np.flatnonzero(~joined)
    bands = min(bands, len(counts))
    starts = np.sort(np.concatenate([starts, np.flatnonzero(joined)[: max(0, bands - len(starts))]]))
    upto = np.concatenate([np.zeros((1, counts.shape[1])), np.cumsum(counts, 0)[np.append(starts[1:], len(counts)) - 1]])
    upto = np.column_stack([upto, upto.sum(1)]).astype(float)
    n = len(starts)
    best, back = np.full((bands + 1, n + 1), -np.inf), np.zeros((bands + 1, n + 1), int)
    best[0, 0] = 0
    for end in range(1, n + 1):
        x = upto[end] - upto[:end]
        terms = x * np.log2(np.maximum(x, 1))
        information = terms[:, :-1].sum(1) - terms[:, -1]
        total = best[:bands, :end] + information
        back[1:, end] = total.argmax(1)
        best[1:, end] = total.max(1)
    cuts, end = [], n
    for band in range(bands, 0, -1):
        end = back[band, end]
        cuts.append(int(starts[end]))
    whole = upto[-1]
    entropy = whole[-1] * np.log2(whole[-1]) - (whole[:-1] * np.log2(np.maximum(whole[:-1], 1))).sum()
    return cuts[::-1], float(max(0.0, (entropy + best[bands, n]) / whole[-1]))


def informative_bands(df: DataFrame, columns: Sequence[str], category: str, bands: int = 4) -> DataFrame:
    """``(column_name, band, lower, upper, n_rows, gain)`` of each integer column; nulls are left out, in the category too.

    Rows are first counted per value and category, so what a column's task gets depends on how many different
    values it has, not on the rows.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")) for c in columns])).alias("x"), F.col(category).alias("category"))
    counts = long.select("x.*", "category").dropna().groupBy("column_name", "value", "category").agg(F.count(F.lit(1)).alias("n"))

    def banded(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot_table(index="value", columns="category", values="n", fill_value=0, aggfunc="sum")
        cuts, gain = best_cuts(table.to_numpy(), bands)
        ends = [*cuts[1:], len(table)]
        found = [(rows["column_name"].iloc[0], i + 1, table.index[a], table.index[b - 1], int(table.iloc[a:b].to_numpy().sum()), gain) for i, (a, b) in enumerate(zip(cuts, ends))]
        return pd.DataFrame(found, columns=["column_name", "band", "lower", "upper", "n_rows", "gain"])

    return counts.groupBy("column_name").applyInPandas(banded, "column_name string, band int, lower int, upper int, n_rows bigint, gain double")
