"""Extracts land in parts, with old file times, late or damaged: the loader and
the streams take every row exactly once or none of an extract."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal as D

import pytest

from ledgerline.plans import quality
from ledgerline.sources import loading
from ledgerline.sources.declared import TABLES
from ledgerline.streaming import daily_flows
from tests.conftest import data_root
from tests.rows import raw_frame


def _branches(spark, *ids, **columns):
    return raw_frame(spark, "branch", [
        {"branch_id": i, "branch_code": f"B{i}", "branch_name": "Main"} | columns for i in ids])


def _load(spark, base):
    return loading.load_raw_tables(spark, os.path.join(base, "landing"), os.path.join(base, "raw"),
                                   os.path.join(base, "record"), tables=("branch",)).first()


def _age(folder: str, days: int) -> None:
    then = time.time() - days * 86_400
    for at, _, names in os.walk(folder):
        for name in names:
            os.utime(os.path.join(at, name), (then, then))


def test_extract_in_parts_loads_whole_or_not_at_all(spark):
    base = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(base, "landing", "branch.parquet")
    _branches(spark, 1).write.parquet(landing)
    _branches(spark, 2, branch_name=None).write.mode("append").parquet(landing)
    report = _load(spark, base)
    assert (report.rows_read, report.violations, report.loaded, report.rows_loaded) == \
        (2, 1, False, 0)
    assert not os.path.exists(os.path.join(base, "raw", "branch.parquet"))
    assert _load(spark, base).violations == 1  # still pending


def test_old_files_load_once(spark):
    base = tempfile.mkdtemp(prefix="run-")
    _branches(spark, 1).write.parquet(os.path.join(base, "landing", "branch.parquet"))
    assert _load(spark, base).rows_loaded == 1
    _branches(spark, 2).write.parquet(os.path.join(base, "landing", "branch.parquet.2"))
    _age(os.path.join(base, "landing", "branch.parquet.2"), 10)
    assert _load(spark, base).rows_loaded == 1
    assert _load(spark, base).rows_read == 0
    loaded = loading.read_loaded_table(spark, os.path.join(base, "raw"), "branch")
    assert sorted(r.branch_id for r in loaded.collect()) == [1, 2]


def test_unreadable_extract_is_an_error(spark):
    base = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(base, "landing"))
    with open(os.path.join(base, "landing", "branch.parquet"), "w") as damaged:
        damaged.write("not a table")  # deliberately damaged for this test
    with pytest.raises(Exception):
        _load(spark, base)


def test_absent_audit_columns_are_filled_per_extract(spark):
    base = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(base, "landing")
    _branches(spark, 1).write.parquet(os.path.join(landing, "branch.parquet"))
    (_branches(spark, 2).drop("created_ts", "updated_ts")
     .write.parquet(os.path.join(landing, "branch.parquet.2")))
    assert _load(spark, base).rows_loaded == 2
    times = {r.branch_id: r.created_ts for r in loading.read_loaded_table(
        spark, os.path.join(base, "raw"), "branch").collect()}
    assert times[1] is None and isinstance(times[2], dt.datetime)


def test_daily_flows_count_late_deliveries_once(spark):
    base = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(base, "landing")

    def land(name, *rows):
        (raw_frame(spark, "account_transaction", [
            {"transaction_id": i, "account_id": 1, "transaction_date": dt.date(2026, 7, 1),
             "transaction_type": "ACH", "debit_credit_indicator": "CREDIT", "amount": D("1.00"),
             "signed_amount": D("1.00"), "transaction_status": "POSTED", "created_ts": arrived}
            for i, arrived in rows]).write.parquet(os.path.join(landing, name)))

    def count():
        flows = daily_flows.stream_daily_account_flows(spark, landing, os.path.join(base, "out"))
        return sum(r.transaction_count for r in flows.collect())

    now, long_ago = dt.datetime(2026, 7, 5), dt.datetime(2026, 6, 5)
    land("account_transaction.parquet", (1, now), (2, now), (2, now), (3, None))
    assert count() == 3
    # A first delivery 30 days behind, and copies of rows from the batch before.
    land("account_transaction.parquet.2", (4, long_ago), (1, now), (3, None))
    _age(os.path.join(landing, "account_transaction.parquet.2"), 10)
    assert count() == 4
    assert count() == 4


def test_quarantined_rows_are_stored_apart(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    base = tempfile.mkdtemp(prefix="run-")
    labels = quality.quarantine_invalid_rows(spark, data_dir, target_dir=base)
    held = {(r.table_name, r.record_id) for r in labels.collect() if r.quarantined}
    rows = spark.read.parquet(os.path.join(base, "rows", "account"))
    stored = {("account", r.account_id) for r in rows.where("row_state = 'quarantined'").collect()}
    assert stored == {key for key in held if key[0] == "account"} and stored
    valid = {("account", r.account_id) for r in rows.where("row_state = 'valid'").collect()}
    assert valid and not valid & held


def test_both_parts_are_stored_when_no_row_is_quarantined(spark):
    """Each part has a write of its own, so none needs its rows sorted by part."""
    raw = {name: raw_frame(spark, name, []) for name in TABLES}
    raw["branch"] = raw_frame(spark, "branch", [{"branch_id": 1}, {"branch_id": 2}])
    labels = spark.createDataFrame([], "table_name string, record_id bigint, "
                                       "failed_rules array<string>, quarantined boolean")
    base = tempfile.mkdtemp(prefix="run-")
    assert quality.split_rows(raw, labels, base)["branch"] == (2, 0)
    parts = [spark.read.parquet(os.path.join(base, "rows", "branch", f"row_state={state}"))
             for state in ("valid", "quarantined")]
    assert [part.count() for part in parts] == [2, 0]
    assert parts[0].columns == parts[1].columns
