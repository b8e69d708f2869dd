"""Operators on empty and all-null inputs return well-formed results instead of failing.

The inputs are made up for this test.
"""

from __future__ import annotations

from carwash.operators import clean, match, profile

SCHEMA = "g string, a int, b int, s string"


def test_reports_on_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nulls = {r.column_name: (r.n_null, r.n_filled) for r in profile.null_profile(empty).collect()}
    assert nulls == {c: (0, 0) for c in ("g", "a", "b", "s")}
    audit = profile.range_audit(empty, {"a": (1, 2)}).first()
    assert (audit.n_rows, audit.n_below, audit.pct_below) == (0, 0, None)
    assert profile.discrete_boxplot(empty, "a", "g").count() == 0
    corr = profile.pairwise_correlations(empty, [("a", "b")]).first()
    assert (corr.r, corr.n_pairs) == (None, 0)
    assert {r.column_name: r.n_distinct for r in profile.distinct_counts(empty).collect()} == {c: 0 for c in ("g", "a", "b", "s")}


def test_all_null_columns(spark):
    rows = [(None, None, None, None)] * 3
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.column_name: r.n_distinct for r in profile.distinct_counts(df).collect()} == {c: 1 for c in ("g", "a", "b", "s")}
    corr = profile.pairwise_correlations(df, [("a", "b")]).first()
    assert corr.r is None and corr.n_pairs == 0
    filled = clean.impute_median(df, ["a"]).select("a").collect()
    assert [r.a for r in filled] == [None, None, None]
    assert match.rows_at_extremes(df, "a").count() == 0
    assert clean.first_per_key(df, ["g"], ["a"]).count() == 1


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([("x", 1, i, None) for i in range(5)], SCHEMA)
    rows = {(r.a, r.b): r.r for r in profile.pairwise_correlations(df, [("a", "b"), ("b", "b")]).collect()}
    assert rows == {("a", "b"): None, ("b", "b"): 1.0}


def test_correction_of_no_spellings(spark):
    spellings = spark.createDataFrame([], "spelling string")
    vocab = spark.createDataFrame([("acme",)], "entry string")
    assert match.correct_spellings(spellings, vocab).count() == 0
