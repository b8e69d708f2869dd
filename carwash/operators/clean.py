"""Cleaning, imputation and deduplication operators.

Imputation statistics (medians) are one-row aggregates attached as scalar subqueries, so they stay
inside the plan: Spark computes them once and never ships the table through Spark's driver.
Deduplication uses aggregation of structs rather than windows, so map-side partial aggregation
shrinks a hot key before the shuffle instead of sorting all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carwash.functions import hashing, presets
from carwash.functions import text as T


def drop_header_rows(df: DataFrame, column: str, header: str | None = None) -> DataFrame:
    """Drop a header line that leaked into the data: rows whose value equals the column name.

    Rows where the column is null are dropped too, as a SQL ``<>`` filter does.
    """
    value = column if header is None else header
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(value)))


def sentinels_to_null(c: Column | str, values: Iterable) -> Column:
    """Placeholder values (such as age -1 or 0) become null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(list(values)), c)


def canonical_family_status(c: Column | str) -> Column:
    """Lower-case, trim, repair U+FFFD to 'e', then merge synonyms (seule/seul, divorcee)."""
    return T.replace_chain(T.repair_replacement_char(T.lower_trim(c)), presets.FAMILY_STATUS_SYNONYMS)


def known_family_status(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.trim(c).isin(list(presets.FAMILY_STATUS_UNKNOWN))


def canonical_sex(c: Column | str) -> Column:
    """Case-sensitive, untrimmed rewrites of the long spellings to F and M."""
    return T.replace_chain(c, presets.SEX_SYNONYMS)


def known_sex(c: Column | str) -> Column:
    """Null, blank, 'N/D' (after trimming) and anything holding '?' are unknown."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return c.isNotNull() & (t != F.lit("")) & (t != F.lit("N/D")) & ~F.contains(c, F.lit("?"))


def approx_median(df: DataFrame, column: str, accuracy: int = 100) -> Column:
    """The approximate median of a column as a scalar subquery (rank error 1/accuracy)."""
    return df.select(F.percentile_approx(F.col(column), 0.5, accuracy)).scalar()


def impute_median(df: DataFrame, columns: Sequence[str], accuracy: int = 100) -> DataFrame:
    """Fill nulls of each column with its own approximate median; the result is double.

    The median is an observed value whose rank lies within n/accuracy of n/2.
    """
    fills = {c: F.coalesce(F.col(c).cast("double"), approx_median(df, c, accuracy).cast("double")) for c in columns}
    return df.withColumns(fills)


def impute_by_rule(
    value: Column | str, by: Column | str, defaults: Mapping[str, int], sentinels: Iterable = (-1,)
) -> Column:
    """A missing or sentinel value takes the default of its group; other groups keep the value."""
    value = F.col(value) if isinstance(value, str) else value
    by = F.col(by) if isinstance(by, str) else by
    missing = value.isNull() | value.isin(list(sentinels))
    fill = None
    for group, default in defaults.items():
        fill = F.when(by == F.lit(group), F.lit(default)) if fill is None else fill.when(by == F.lit(group), F.lit(default))
    return F.when(missing & fill.isNotNull(), fill).otherwise(value)


def impute_bernoulli(value: Column | str, key: Column, p: float, seed: int = presets.SPLIT_SEED) -> Column:
    """A null boolean becomes true with probability ``p``, drawn from a hash of the row's key."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value, hashing.uniform_hash(key, seed) < F.lit(p))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the first under ``order`` ascending, nulls first, then the
    remaining columns as tie-breakers, so the survivor never depends on file order.

    ``min(struct(...))`` is a partial aggregate: duplicates of a hot key collapse before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_first")
    out = df.groupBy(*[F.col(k) for k in keys]).agg(best)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows (nulls equal to nulls)."""
    return df.distinct()


def fill_constant(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls with a constant; a numeric constant leaves text and boolean columns alone."""
    return df.fillna(value, subset=list(subset) if subset is not None else None)


def bool_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """false 0, true 1, null stays null."""
    return df.withColumns({c: F.col(c).cast("int") for c in columns})
