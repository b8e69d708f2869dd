"""Every job that has expected-result SQL beside it must return the same bag of rows as that SQL.

Jobs are paired with SQL by name: ``<job>_SQL`` next to ``def <job>(spark, data_dir)``.
They run on the odd folder (nulls, repeats, duplicate keys) and at sf0.01.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import carwash.plans
import carwash.sources
from helpers import assert_same_bag

ORDERED = {"catalogue_brand_spellings", "top_priced_registrations"}


def _pairs():
    out = []
    for package in (carwash.plans, carwash.sources):
        for info in pkgutil.iter_modules(package.__path__):
            mod = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, value in vars(mod).items():
                if name.endswith("_SQL") and isinstance(value, str):
                    job = getattr(mod, name[: -len("_SQL")].lower(), None)
                    if callable(job):
                        out.append(pytest.param(job, value, id=f"{info.name}.{job.__name__}"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) > 10


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql, ordered=job.__name__ in ORDERED)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_at_small_scale(spark, small_dir, job, sql):
    assert_same_bag(job(spark, small_dir), small_dir, sql, ordered=job.__name__ in ORDERED)
