"""Key matching: fuzzy correction against a vocabulary, reconciliation, duplicates and extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _shortened(text: Column) -> Column:
    """The text itself and every version of it with one character deleted.

    Two texts within one edit of each other have at least one of these in common.
    """
    without = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(F.left(text, i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.when(text == "", F.array(text)).otherwise(F.array_distinct(F.concat(F.array(text), without)))


def _nearest(pairs: DataFrame) -> DataFrame:
    best = F.min(F.struct(F.levenshtein("spelling", "entry").alias("distance"), "entry")).alias("best")
    return pairs.groupBy("spelling").agg(best).select("spelling", "best.*")


def _grams(text: str, size: int) -> Column:
    """The different runs of ``size`` characters in a text; for runs of two, its ends count as characters."""
    padded = F.concat(F.lit("\x02"), text, F.lit("\x03")) if size == 2 else F.col(text)
    whole = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(padded) - size + 1, F.lit(1))), lambda i: F.substring(padded, i, F.lit(size)))
    return F.array_distinct(whole)


def nearest_distances(spellings: DataFrame, entries: DataFrame) -> DataFrame:
    """``(spelling, distance)``: edits from each spelling to the nearest entry, null without entries.

    No spelling meets every entry. Texts that share no character are as far apart as the longer one is long, so the
    shortest entry gives a first bound. Then entries that share a run of characters are looked up in an index: first runs
    of two, then, only for spellings whose nearest entry might share none of those, single characters. An edit
    removes at most as many different runs as a run is long, so the number of shared runs, like the difference in
    length, tells how near an entry can be at best; only those that may improve on the bound are compared.
    """
    shortest = entries.agg(F.min(F.char_length("entry"))).scalar()
    found = spellings.select("spelling", F.when(shortest.isNotNull(), F.greatest(F.char_length("spelling"), shortest)).alias("distance"))
    for size in (2, 1):
        # Entries that share no run of two are at least this far away.
        open_ = found if size == 2 else found.where(F.col("distance") > F.size(_grams("spelling", 2)) / 2)
        ours = open_.select("spelling", "distance", _grams("spelling", size).alias("own")).select("*", F.explode("own").alias("gram"))
        theirs = entries.select("entry", _grams("entry", size).alias("other")).select("entry", F.size("other").alias("n"), F.explode("other").alias("gram"))
        shared = ours.join(theirs, "gram").groupBy("spelling", "entry", "distance", F.size("own").alias("m"), "n").agg(F.count(F.lit(1)).alias("both"))
        least = F.greatest((F.greatest("m", "n") - F.col("both")) / size, F.abs(F.char_length("spelling") - F.char_length("entry")))
        nearer = shared.where(least < F.col("distance")).groupBy("spelling").agg(F.min(F.levenshtein("spelling", "entry")).alias("nearer"))
        found = found.join(nearer, "spelling", "left").select("spelling", F.least("distance", "nearer").alias("distance"))
    return found


def correct_spellings(
    spellings: DataFrame, vocabulary: DataFrame, spelling_col: str = "spelling", entry_col: str = "entry", with_distance: bool = True
) -> DataFrame:
    """``(spelling, corrected, distance)`` for each distinct spelling: the nearest vocabulary entry
    within one edit, else the spelling itself, and the edits to the nearest entry.

    Ties go to the alphabetically first entry. Entries within one edit are found by a join on
    shortened texts, whatever the vocabulary's size; the distance of the other spellings comes from
    :func:`nearest_distances`. Without ``with_distance`` it is left out, and their distance is null. It
    is also null for a null spelling and for an empty vocabulary.
    """
    distinct = spellings.select(F.col(spelling_col).alias("spelling")).distinct()
    entries = vocabulary.select(F.col(entry_col).alias("entry")).where(F.col("entry").isNotNull()).distinct()
    keyed = distinct.select("spelling", F.explode(_shortened(F.col("spelling"))).alias("key"))
    pairs = keyed.join(entries.select("entry", F.explode(_shortened(F.col("entry"))).alias("key")), "key")
    found = _nearest(pairs.where(F.levenshtein("spelling", "entry") <= 1))
    if with_distance:
        far = distinct.where(F.col("spelling").isNotNull()).join(found, "spelling", "left_anti")
        found = found.unionByName(nearest_distances(far, entries).withColumn("entry", F.lit(None).cast("string")))
    near = F.when(F.col("distance") <= 1, F.col("entry"))
    return distinct.join(found, "spelling", "left").select("spelling", F.coalesce(near, "spelling").alias("corrected"), F.col("distance").cast("int").alias("distance"))


def with_nearest_entry(df: DataFrame, vocabulary: DataFrame, with_distance: bool = True) -> DataFrame:
    """Add ``corrected`` and ``distance`` to rows with a ``spelling``; see :func:`correct_spellings`."""
    return df.join(correct_spellings(df, vocabulary, with_distance=with_distance), "spelling", "left")


def count_by(df: DataFrame, key, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def reconcile_keys(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Per-key row counts of two tables side by side, 0 where absent, and whether both have it.

    Rows of both sides are tagged and grouped once (partial aggregation first), rather than
    counted separately and joined.
    """
    tagged = left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    both = tagged.groupBy(key).agg(F.sum("_l").cast("bigint").alias(left_name), F.sum("_r").cast("bigint").alias(right_name))
    return both.withColumn("in_both", (F.col(left_name) > 0) & (F.col(right_name) > 0))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Keys (non-null) held by more than one row, with their row counts."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def repeated_combinations(df: DataFrame, count_name: str = "n_rows") -> DataFrame:
    """Combinations of all columns held by more than one row, with their row counts; null equals null."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose non-null key repeats, all columns unchanged (a semi-join)."""
    return df.join(duplicate_keys(df, keys).select(*keys), list(keys), "left_semi")


def rows_at_extremes(df: DataFrame, column: str, tag: str = "extreme") -> DataFrame:
    """Rows equal to the column's global maximum ('max') or minimum ('min'), ties included.

    A row equal to both appears twice. The extremes are scalar subqueries; the table is scanned
    once for them and once for the rows.
    """
    stats = df.agg(F.max(column).alias("mx"), F.min(column).alias("mn"))
    mx = stats.select("mx").scalar()
    mn = stats.select("mn").scalar()
    c = F.col(column)
    tags = F.array(F.when(c == mx, F.lit("max")), F.when(c == mn, F.lit("min")))
    return df.where((c == mx) | (c == mn)).withColumn(tag, F.explode(tags)).where(F.col(tag).isNotNull())
