"""Single-column checks and empty raw tables, on small made-up rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators import checks, rules
from ledgerline.sources import loading
from ledgerline.sources.declared import TABLES
from ledgerline.sources.tables import read_table
from tests.rows import raw_frame


def test_single_column_checks_ignore_nulls_except_not_null(spark):
    child = raw_frame(spark, "account", [
        {"account_id": 1, "account_number": "A1", "branch_id": 1, "account_status": "ACTIVE"},
        {"account_id": 2, "account_number": "A1", "branch_id": 9, "account_status": "active"},
        {"account_id": 3, "account_number": None, "branch_id": None, "account_status": None},
        {"account_id": 4, "account_number": " A1", "branch_id": 9, "account_status": "active"},
    ])
    parent = raw_frame(spark, "branch", [{"branch_id": 1}, {"branch_id": 1}])
    assert [r.account_id for r in checks.check_not_null(child, "account_number").collect()] == [3]
    assert [(r.account_number, r.rows) for r in checks.check_unique(child, "account_number")
            .collect()] == [("A1", 2)]
    assert [(r.account_status, r.rows) for r in checks.check_values_in(
        child, "account_status", ["ACTIVE", "CLOSED"]).collect()] == [("active", 2)]
    assert sorted(r.account_id for r in checks.check_relationship(
        child, "branch_id", parent, "branch_id").collect()) == [2, 4]


def test_create_raw_tables_makes_empty_typed_tables(spark):
    raw_dir = tempfile.mkdtemp(prefix="run-")
    listed = {r.table_name: r for r in loading.create_raw_tables(spark, raw_dir).collect()}
    assert set(listed) == set(TABLES)
    for name, decl in TABLES.items():
        df = read_table(spark, raw_dir, name)
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema.fields] == list(decl.columns)
        assert listed[name].columns == len(decl.columns)
    landing = tempfile.mkdtemp(prefix="run-")
    raw_frame(spark, "branch", [{"branch_id": 1, "branch_code": "B1", "branch_name": "M"}]
              ).write.parquet(os.path.join(landing, "branch.parquet"))
    loading.load_raw_tables(spark, landing, raw_dir, os.path.join(raw_dir, "_cp"),
                            tables=("branch",)).collect()
    assert [r.branch_id for r in read_table(spark, raw_dir, "branch").collect()] == [1]


def test_enforce_schema_fails_on_a_violating_row(spark):
    import pytest
    from pyspark.errors import PySparkException
    ok = raw_frame(spark, "branch", [{"branch_id": 1, "branch_code": "B1", "branch_name": "M"}])
    assert checks.enforce_schema(ok, "branch").count() == 1
    bad = raw_frame(spark, "branch", [{"branch_id": 1, "branch_code": "B1", "branch_name": "M",
                                       "state_code": "NYC"}])
    with pytest.raises(PySparkException, match="state_code too_long"):
        checks.enforce_schema(bad, "branch").collect()


def test_rows_without_a_parent_value_are_spread(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(400).withColumn("parent", F.when(F.col("id") % 100 == 0, F.col("id")))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        flagged = (rules.with_parent_flag(rows, "parent", spark.range(150).toDF("parent_id"), "known")
                   .withColumn("task", F.spark_partition_id()).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.id: r.known for r in flagged if r.parent is not None} == {
        0: True, 100: True, 200: False, 300: False}
    alone = [r.task for r in flagged if r.parent is None]
    assert len(alone) == 396 and all(r.known is None for r in flagged if r.parent is None)
    assert max(map(alone.count, set(alone))) < 200
