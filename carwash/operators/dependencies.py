"""Keys and functional dependencies of a table.

A set of columns determines another column if no two rows agree in the set but differ in the column; it is a key if no
two rows agree in it at all. Rows with a null in any of the columns are left aside. If a set does either, so does every
larger one, so only minimal sets are of interest.

The search keeps, for every set of columns, what it is known not to determine. Candidates are the smallest sets not
yet ruled out. Spark groups the rows by each candidate: wherever a group differs in a column, all columns
that the group shares don't determine it, which rules out many sets at once. The search ends when every candidate has
withstood all rows. All pairs of a bounded number of rows rule out most sets before the first pass; they decide nothing else.

Rows that agree in a set agree in each of its columns. So the rows are dealt by one column of many values, and every
candidate that holds this column is tested where the rows then lie: one shuffle of the rows serves all of them. Sets of
columns with few values have few groups, which are formed before anything is shuffled.

Values are compared by 64-bit hashes. The driver holds a few numbers per set of columns (2^n for n columns), whatever the number of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_ROWS = 1500
SETS_AT_ONCE = 100
MANY_VALUES = 10_000  # rows are dealt by columns with at least about this many values
KEY = "*"


class RuledOut:
    """For every set of columns (a bit mask), which columns it doesn't determine; the last column stands for being a key."""

    def __init__(self, columns: int):
        self.columns = columns
        self.fails = np.zeros((1 << columns, columns + 1), bool)

    def add(self, shared: np.ndarray, differing: np.ndarray) -> None:
        """Some rows agree in the columns ``shared`` and differ in each of the columns ``differing``."""
        for column in range(self.columns):
            self.fails[shared[(differing >> column & 1) == 1], column] = True
        self.fails[shared, self.columns] = True
        sets = np.arange(1 << self.columns)
        for column in range(self.columns):  # what a set fails to determine, its subsets fail to determine
            smaller = sets[(sets >> column & 1) == 0]
            self.fails[smaller] |= self.fails[smaller | 1 << column]

    def minimal(self) -> list[tuple[int, int]]:
        """``(set, column)`` for the smallest sets not ruled out."""
        sets = np.arange(1 << self.columns)
        found = []
        for column in range(self.columns + 1):
            holds = ~self.fails[:, column]
            if column < self.columns:
                holds = holds & ((sets >> column & 1) == 0)
            least = holds.copy()
            for other in range(self.columns):
                inside = (sets >> other & 1) == 1
                least[inside] &= ~holds[sets[inside] ^ 1 << other]
            found += [(int(s), column) for s in np.flatnonzero(least)]
        return found


def _pairs(rows: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each pair of rows shares and differs in, each combination once."""
    a, b = np.triu_indices(len(rows), 1)
    shared, differing = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for column in range(rows.shape[1]):
        both, same = held[a, column] & held[b, column], rows[a, column] == rows[b, column]
        shared |= (both & same).astype(np.int64) << column
        differing |= (both & ~same).astype(np.int64) << column
    found = np.unique(shared << 32 | differing)
    return found >> 32, found & ((1 << 32) - 1)


def minimal_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(determinant, dependent)`` for every minimal set of columns that determines a column, or ``*`` for a key.

    A set is written as its names in alphabetical order, joined by commas; the empty set determines constant columns.
    """
    names = [f"c{i}" for i in range(len(columns))]
    rows = df.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(n) for c, n in zip(columns, names)]).persist()
    some = rows.orderBy(F.xxhash64(*names)).limit(FIRST_ROWS).collect()
    ruled = RuledOut(len(columns))
    if len(some) > 1:
        held = np.array([[v is not None for v in r] for r in some])
        ruled.add(*_pairs(np.array([[v or 0 for v in r] for r in some]), held))
    values = list(rows.agg(*[F.approx_count_distinct(n) for n in names]).first())
    tested: set[int] = set()
    while todo := sorted({s for s, _ in ruled.minimal()} - tested)[:SETS_AT_ONCE]:
        found = _violations(rows, names, values, todo)
        tested.update(todo)
        if found:
            ruled.add(*(np.array(x, np.int64) for x in zip(*found)))
    rows.unpersist()

    def written(chosen: int) -> str:
        return ",".join(sorted(c for i, c in enumerate(columns) if chosen >> i & 1))

    result = [(written(s), [*columns, KEY][column]) for s, column in ruled.minimal()]
    return df.sparkSession.createDataFrame(result, "determinant string, dependent string")


def _violations(rows: DataFrame, names: Sequence[str], values: Sequence[int], sets: Sequence[int]) -> list[tuple[int, int]]:
    """``(shared, differing)`` masks of the groups that any of the sets leaves with several rows.

    ``values`` tells about how many different values each column has.
    """
    alike: dict[int | None, list[int]] = defaultdict(list)
    for chosen in sets:
        widest = max((i for i in range(len(names)) if chosen >> i & 1), key=lambda i: values[i], default=None)
        alike[None if widest is None or values[widest] < MANY_VALUES else widest].append(chosen)
    found = []
    for column, group in alike.items():
        dealt = rows
        if column is not None:
            dealt = rows.where(F.col(names[column]).isNotNull()).repartition(names[column])
            if len(group) > 1:
                dealt = dealt.persist()
                dealt.count()  # once the rows lie there, no group has to be shuffled
        masks = reduce(DataFrame.unionAll, [_shared_and_differing(dealt, names, chosen) for chosen in group])
        found += [tuple(r) for r in masks.groupBy("shared").agg(F.bit_or("differing")).collect()]
        if dealt is not rows:
            dealt.unpersist()
    return found


def _shared_and_differing(rows: DataFrame, names: Sequence[str], chosen: int) -> DataFrame:
    """What the rows of each group share and differ in, for the groups of several rows that agree in the chosen columns."""
    own = [n for i, n in enumerate(names) if chosen >> i & 1]
    others = [(i, n) for i, n in enumerate(names) if not chosen >> i & 1]
    gaps = reduce(Column.bitwiseOR, [F.when(F.col(n).isNull(), 1 << i).otherwise(0) for i, n in others], F.lit(0))
    facts = [f(n).alias(f"{n}_{f.__name__}") for _, n in others for f in (F.min, F.max)]
    groups = rows.dropna(subset=own) if own else rows
    groups = groups.groupBy(*own).agg(F.count(F.lit(1)).alias("n"), F.bit_or(gaps).alias("gaps"), *facts).where("n > 1")
    shared, differing = F.lit(chosen), F.lit(0)
    for i, n in others:
        low, high = F.col(f"{n}_min"), F.col(f"{n}_max")
        shared = shared + F.when((low == high) & (F.col("gaps").bitwiseAND(1 << i) == 0), 1 << i).otherwise(0)
        differing = differing + F.when(low != high, 1 << i).otherwise(0)
    return groups.select(shared.alias("shared"), differing.alias("differing"))
