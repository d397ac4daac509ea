"""The data test run agrees with the same tests evaluated one by one in
DuckDB over the reference models."""

from __future__ import annotations

import os
import tempfile

import duckdb

from ledgerline.plans import data_tests, marts
from ledgerline.plans.reference_sql import reference_sql
from tests.conftest import TABLES, data_root


def brute_force(data_dir: str) -> dict:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    models = {m for m, _, _, _ in data_tests.DECLARED_TESTS} | {
        a[0] for _, _, t, a in data_tests.DECLARED_TESTS if t == "relationships"}
    for m in models:
        con.execute(f"CREATE TABLE {m} AS {reference_sql(m)}")
    out = {}
    for model, column, test, arg in data_tests.DECLARED_TESTS:
        if test == "not_null":
            sql = f"SELECT count(*) FROM {model} WHERE {column} IS NULL"
        elif test == "unique":
            sql = (f"SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL "
                   f"GROUP BY {column} HAVING count(*) > 1)")
        elif test == "accepted_values":
            values = ", ".join(repr(v) if not isinstance(v, bool) else str(v).upper() for v in arg)
            sql = (f"SELECT count(DISTINCT {column}) FROM {model} "
                   f"WHERE {column} IS NOT NULL AND {column} NOT IN ({values})")
        else:
            parent, key = arg
            sql = (f"SELECT count(*) FROM {model} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                   f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})")
        out[(model, column, test)] = con.execute(sql).fetchone()[0]
    return out


def test_data_test_run_matches_brute_force(spark):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root(), folder)
        got = {(r.model, r.column_name, r.test): (r.failures, r.passed)
               for r in data_tests.data_test_run(spark, data_dir).collect()}
        want = brute_force(data_dir)
        assert len(got) == len(data_tests.DECLARED_TESTS) == 102
        assert got == {k: (v, v == 0) for k, v in want.items()}


def test_data_test_run_on_stored_marts_agrees(spark):
    data_dir = os.path.join(data_root(), "odd")
    marts_dir = tempfile.mkdtemp(prefix="run-")
    marts.build_marts(spark, data_dir, target_dir=marts_dir).collect()
    stored = {(r.model, r.column_name, r.test): r.failures
              for r in data_tests.data_test_run(spark, data_dir, marts_dir=marts_dir).collect()}
    lazy = {(r.model, r.column_name, r.test): r.failures
            for r in data_tests.data_test_run(spark, data_dir).collect()}
    assert stored == lazy
