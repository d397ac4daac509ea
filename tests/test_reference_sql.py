"""Every job with reference SQL returns the same rows as DuckDB over the same
tables, at two scales and on the folder of odd rows (nulls, repeats)."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import data_tests, lending, quality, reports, warehouse
from ledgerline.plans.reference_sql import reference_queries
from tests.conftest import assert_same_rows, data_root

JOBS = {}
for module in (warehouse, reports, quality, lending, data_tests):
    for name in reference_queries():
        if hasattr(module, name) and callable(getattr(module, name)):
            JOBS.setdefault(name, getattr(module, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert name in JOBS, f"no job named {name}"
    assert_same_rows(JOBS[name](spark, data_dir), data_dir, reference_queries()[name])
