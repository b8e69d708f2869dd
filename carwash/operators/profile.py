"""Profiling and data-quality reports, each computed as one aggregate pass where possible.

Reports that would be one job per check in a notebook (null counts, range and domain audits,
distinct counts) are single conditional aggregates, unpivoted to one row per column afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_row(df: DataFrame, entries: Sequence[tuple[str, Sequence[tuple[str, Column]]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry: ``(column_name, fields...)``."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *[expr.alias(field) for field, expr in fields])
        for name, fields in entries
    ]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null and non-null counts of every column, one row per column."""
    cols = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.count(F.col(c)).alias(f"f{i}")]
    one = df.agg(*aggs)
    return unpivot_row(one, [(c, [("n_null", F.col(f"n{i}")), ("n_filled", F.col(f"f{i}"))]) for i, c in enumerate(cols)])


def rows_with_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows having at least one null among the columns, unchanged."""
    cond = F.lit(False)
    for c in columns or df.columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def range_audit(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Counts and percentages of values below and above each inclusive range.

    Nulls count only in the denominator (all rows).
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        aggs += [F.count_if(F.col(c) < lo).alias(f"b{i}"), F.count_if(F.col(c) > hi).alias(f"a{i}")]
    one = df.agg(*aggs)
    n = F.col("_n")

    def pct(x):
        return F.try_divide(F.lit(100.0) * x, n)

    return unpivot_row(
        one,
        [
            (
                c,
                [
                    ("n_rows", n),
                    ("n_below", F.col(f"b{i}")),
                    ("n_above", F.col(f"a{i}")),
                    ("pct_below", pct(F.col(f"b{i}"))),
                    ("pct_above", pct(F.col(f"a{i}"))),
                ],
            )
            for i, c in enumerate(bounds)
        ],
    )


def domain_audit(
    df: DataFrame, sets: Mapping[str, Sequence[str]], ranges: Mapping[str, tuple]
) -> DataFrame:
    """Non-null values outside each column's allowed set or inclusive range, and null counts."""
    aggs, entries = [], []
    checks = [(c, ~F.col(c).isin(list(v))) for c, v in sets.items()]
    checks += [(c, (F.col(c) < lo) | (F.col(c) > hi)) for c, (lo, hi) in ranges.items()]
    for i, (c, outside) in enumerate(checks):
        aggs += [F.count_if(F.col(c).isNotNull() & outside).alias(f"o{i}"), F.count_if(F.col(c).isNull()).alias(f"z{i}")]
        entries.append((c, [("n_outside", F.col(f"o{i}")), ("n_null", F.col(f"z{i}"))]))
    return unpivot_row(df.agg(*aggs), entries)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, count_null: bool = True) -> DataFrame:
    """Exact number of distinct values per column; null counts as one value when ``count_null``."""
    cols = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        d = F.count_distinct(F.col(c))
        if count_null:
            d = d + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))
        aggs.append(d.cast("bigint").alias(f"d{i}"))
    return unpivot_row(df.agg(*aggs), [(c, [("n_distinct", F.col(f"d{i}"))]) for i, c in enumerate(cols)])


def value_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value) over several text columns; null is its own value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    long = df.select(pairs.alias("_p")).select("_p.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def with_share(df: DataFrame, count_col: str, name: str, scale: float = 1.0, within: Sequence[str] = ()) -> DataFrame:
    """Add ``count / total`` (times ``scale``), the total taken over ``within`` groups or the whole.

    Used on already aggregated tables. The total of the whole is a one-row aggregate, so no task
    has to hold all groups.
    """
    total = F.sum(count_col).over(Window.partitionBy(*within)) if within else df.agg(F.sum(count_col)).scalar()
    return df.withColumn(name, F.lit(scale) * F.col(count_col) / total)


def discrete_boxplot(df: DataFrame, value: str, group: str) -> DataFrame:
    """Box-plot statistics per group over non-null values.

    Quartiles are discrete: the smallest value whose cumulative share reaches 1/4, 1/2, 3/4.
    Whiskers are the extreme values within 1.5 IQR of the quartiles; outliers lie beyond.

    The rows are first reduced to ``(group, value, count)``, so every later step handles distinct
    values only, however many rows a group holds.
    """
    vc = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    g = Window.partitionBy(group)
    ordered = g.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vc = vc.withColumn("_cum", F.sum("_c").over(ordered)).withColumn("_n", F.sum("_c").over(g))
    v, cum, n = F.col(value), F.col("_cum"), F.col("_n")
    vc = (
        vc.withColumn("_q1", F.min(F.when(cum * 4 >= n, v)).over(g))
        .withColumn("_q2", F.min(F.when(cum * 2 >= n, v)).over(g))
        .withColumn("_q3", F.min(F.when(cum * 4 >= n * 3, v)).over(g))
    )
    iqr = F.col("_q3") - F.col("_q1")
    lo = F.col("_q1") - F.lit(1.5) * iqr
    hi = F.col("_q3") + F.lit(1.5) * iqr
    return vc.groupBy(group).agg(
        F.first("_n").alias("n"),
        F.first("_q1").alias("q1"),
        F.first("_q2").alias("median"),
        F.first("_q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("_c"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def _pair_stats(x: Column, y: Column, i: int) -> list[Column]:
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    return [
        F.count_if(both).alias(f"n{i}"),
        F.covar_samp(xs, ys).alias(f"c{i}"),
        F.stddev_samp(xs).alias(f"sx{i}"),
        F.stddev_samp(ys).alias(f"sy{i}"),
    ]


def _pearson(i: int, same: bool) -> Column:
    n, c, sx, sy = (F.col(f"{p}{i}") for p in ("n", "c", "sx", "sy"))
    ok = (n >= 2) & (sx > 0) & (sy > 0)
    value = F.lit(1.0) if same else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c / (sx * sy)))
    return F.when(ok, value)


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]], mirror: bool = False) -> DataFrame:
    """Pairwise-complete Pearson correlations as ``(a, b, r, n_pairs)``, one aggregate pass.

    r is null with fewer than two complete pairs or a side of zero variance (never an error).
    With ``mirror``, each pair (a, b) with a != b is also returned as (b, a), from the same
    aggregate, so the matrix is exactly symmetric.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += _pair_stats(F.col(a), F.col(b), i)
    one = df.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        orders = [(a, b), (b, a)] if mirror and a != b else [(a, b)]
        for x, y in orders:
            entries.append(
                F.struct(F.lit(x).alias("a"), F.lit(y).alias("b"), _pearson(i, a == b).alias("r"), F.col(f"n{i}").alias("n_pairs"))
            )
    return one.select(F.explode(F.array(*entries)).alias("_r")).select("_r.*")
