"""Jobs that store tables: raw loading, mart build, CSV export and the
quality run, checked against brute-force counts and exact round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import duckdb

from ledgerline.operators import rules
from ledgerline.plans import marts, quality
from ledgerline.plans.warehouse import BankWarehouse
from ledgerline.sources import loading
from ledgerline.sources.declared import TABLES
from ledgerline.sources.tables import RawTables
from tests.conftest import data_root
from tests.rows import raw_frame


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_load_rejects_bad_extracts_and_skips_loaded_ones(spark):
    landing, out = scratch(), scratch()
    good = raw_frame(spark, "branch", [
        {"branch_id": 1, "branch_code": "B0001", "branch_name": "Main",
         "postal_code": "01234", "created_ts": None}])
    # An extract with a missing required name and an over-long state code.
    bad = raw_frame(spark, "product", [
        {"product_id": 1, "product_code": "P1", "product_category": "DEPOSIT",
         "product_type": "CHECKING"},
        {"product_id": 2, "product_code": "P2", "product_name": "Two",
         "product_category": "DEPOSIT", "product_type": "X" * 51}])
    good.write.parquet(os.path.join(landing, "branch.parquet"))
    bad.write.parquet(os.path.join(landing, "product.parquet"))
    report = {r.table_name: r for r in loading.load_raw_tables(
        spark, landing, os.path.join(out, "raw"), os.path.join(out, "cp"),
        tables=("branch", "product")).collect()}
    assert (report["branch"].rows_read, report["branch"].violations,
            report["branch"].loaded, report["branch"].rows_loaded) == (1, 0, True, 1)
    assert (report["product"].rows_read, report["product"].violations,
            report["product"].loaded, report["product"].rows_loaded) == (2, 2, False, 0)
    loaded = loading.read_loaded_table(spark, os.path.join(out, "raw"), "branch").collect()
    assert [(r.branch_id, r.postal_code, r.created_ts) for r in loaded] == [(1, "01234", None)]
    assert not os.path.exists(os.path.join(out, "raw", "product.parquet"))
    again = {r.table_name: r.rows_loaded for r in loading.load_raw_tables(
        spark, landing, os.path.join(out, "raw"), os.path.join(out, "cp"),
        tables=("branch", "product")).collect()}
    assert again == {"branch": 0, "product": 0}
    assert loading.read_loaded_table(spark, os.path.join(out, "raw"), "branch").count() == 1


def test_load_fills_absent_audit_columns(spark):
    landing, out = scratch(), scratch()
    rows = raw_frame(spark, "branch", [{"branch_id": 1, "branch_code": "B1", "branch_name": "M"}])
    rows.drop("created_ts", "updated_ts").write.parquet(os.path.join(landing, "branch.parquet"))
    loading.load_raw_tables(spark, landing, os.path.join(out, "raw"), os.path.join(out, "cp"),
                            tables=("branch",)).collect()
    row = loading.read_loaded_table(spark, os.path.join(out, "raw"), "branch").first()
    assert isinstance(row.created_ts, dt.datetime) and isinstance(row.updated_ts, dt.datetime)


def test_load_of_test_tables_matches_schema_violations(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = scratch()
    report = {r.table_name: r for r in loading.load_raw_tables(
        spark, data_dir, os.path.join(out, "raw"), os.path.join(out, "cp")).collect()}
    violating = {r.table_name for r in quality.schema_violations(spark, data_dir).collect()}
    raw = RawTables(spark, data_dir)
    for name in TABLES:
        assert report[name].rows_read == raw[name].count()
        assert report[name].loaded == (name not in violating)


def test_build_marts_stores_every_row(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = scratch()
    counts = {r.mart_name: r.row_count for r in marts.build_marts(
        spark, data_dir, target_dir=out).collect()}
    wh = BankWarehouse(spark, data_dir)
    for name, df in wh.marts().items():
        assert counts[name] == df.count()
        stored = marts.read_mart(spark, out, name, df.columns)
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0
    assert os.path.isdir(os.path.join(out, "fct_account_transaction", "transaction_year=2020"))


def test_csv_export_round_trips(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = scratch()
    written = {r.mart_name: r.rows_written for r in marts.export_mart_csv(
        spark, data_dir, target_dir=out).collect()}
    wh = BankWarehouse(spark, data_dir)
    for name, df in wh.marts().items():
        back = (spark.read.schema(df.schema).option("header", True)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                .csv(os.path.join(out, name)))
        assert written[name] == df.count() == back.count()
        header = open(sorted(p for p in _csv_files(os.path.join(out, name)))[0]).readline()
        assert header.strip().split(",") == df.columns
        # Timestamps are exported to the second.
        truncated = df.select(*[
            df[c].cast("timestamp_ntz") if t.startswith("timestamp") else df[c]
            for c, t in df.dtypes])
        assert back.exceptAll(truncated).count() == 0


def _csv_files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")]


def test_quality_run_counts_match_rule_results(spark):
    data_dir = os.path.join(data_root(), "odd")
    out = scratch()
    summary = {r.table_name: r for r in quality.quality_rules_run(
        spark, data_dir, target_dir=out).collect()}
    labels = spark.read.parquet(os.path.join(out, "quarantine_labels"))
    con = duckdb.connect()
    for name, decl in TABLES.items():
        ids = {r.record_id for r in labels.filter(
            (labels.table_name == name) & labels.quarantined).collect()}
        keys = [r[0] for r in con.execute(
            f"SELECT {decl.key} FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()]
        bad = sum(k in ids for k in keys)
        assert (summary[name].rows_checked, summary[name].quarantined_rows,
                summary[name].valid_rows) == (len(keys), bad, len(keys) - bad)
        rows = os.path.join(out, "rows", name)
        valid = spark.read.parquet(os.path.join(rows, "row_state=valid")).count()
        assert valid == len(keys) - bad
        if bad:
            held = spark.read.parquet(os.path.join(rows, "row_state=quarantined"))
            assert held.count() == bad
            assert all(r.failed_rules for r in held.select("failed_rules").collect())


def test_rules_flag_the_seeded_defects(spark):
    acc = raw_frame(spark, "account", [
        {"account_id": 1, "account_number": "A1", "account_status": "ACTIVE", "product_id": 1,
         "branch_id": 1, "open_date": dt.date(2020, 1, 2), "close_date": dt.date(2020, 1, 1)},
        {"account_id": 2, "account_number": "A1", "account_status": "ACTIVE", "product_id": 1,
         "branch_id": 1, "open_date": dt.date(2020, 1, 1)}])
    product = raw_frame(spark, "product", [{"product_id": 1, "product_category": "DEPOSIT"}])
    branch = raw_frame(spark, "branch", [{"branch_id": 1}])
    rel = raw_frame(spark, "customer_account_relationship", [
        {"relationship_id": 1, "customer_id": 1, "account_id": 2, "active_flag": True,
         "relationship_type": "AUTHORIZED_SIGNER", "relationship_start_date": dt.date(2020, 1, 1)}])
    found = {(r.record_id, r.rule) for r in rules.rules_account(
        acc, product, branch, "2026-07-18").collect()}
    assert {(1, "duplicate_account_number"), (2, "duplicate_account_number"),
            (1, "close_before_open"), (1, "active_with_close_date")} <= found
    owners = {r.record_id for r in rules.accounts_without_owner(acc, rel, "2026-07-18").collect()}
    assert owners == {1, 2}
    pay = raw_frame(spark, "loan_payment", [
        {"loan_payment_id": 1, "loan_id": 9, "total_payment_amount": D("10.00"),
         "principal_amount": D("5.00"), "interest_amount": D("4.99"), "payment_status": "PAID",
         "actual_payment_date": dt.date(2020, 1, 1)}])
    loan = raw_frame(spark, "loan", [{"loan_id": 1}])
    found = {r.rule for r in rules.rules_loan_payment(pay, loan).collect()}
    assert found == {"unknown_loan", "components_not_sum"}


BRANCH_HEADER = ("branch_id,branch_code,branch_name,region_name,address_line_1,city,"
                 "state_code,postal_code,open_date,close_date,branch_status")


def test_csv_extracts_load_typed_and_reject_malformed_rows(spark):
    landing, out = scratch(), scratch()
    # Made-up extracts: the branch file leaves out the audit columns; the
    # product file has one row with a surplus field.
    with open(os.path.join(landing, "branch.csv"), "w") as f:
        f.write(BRANCH_HEADER + "\n")
        f.write('3.0,B0001,"Main, Street",,"",Town,NY,01234,2020-01-01,,ACTIVE\n')
    with open(os.path.join(landing, "product.csv"), "w") as f:
        f.write("product_id,product_code,product_name,product_category,product_type,"
                "interest_bearing_flag,secured_flag,active_flag,effective_date,"
                "expiration_date,created_ts,updated_ts\n")
        f.write("1,P1,One,DEPOSIT,CHECKING,True,false,true,2020-01-01,,,\n")
        f.write("2,P2,Two,DEPOSIT,CHECKING,true,false,true,2020-01-01,,,,EXTRA\n")
    report = {r.table_name: r for r in loading.load_raw_tables(
        spark, landing, os.path.join(out, "raw"), os.path.join(out, "cp"),
        tables=("branch", "product"), fmt="csv").collect()}
    assert (report["branch"].loaded, report["branch"].rows_loaded) == (True, 1)
    assert (report["product"].loaded, report["product"].violations) == (False, 1)
    row = loading.read_loaded_table(spark, os.path.join(out, "raw"), "branch").first()
    assert (row.branch_id, row.branch_name, row.region_name, row.address_line_1,
            row.postal_code) == (3, "Main, Street", None, None, "01234")
    assert row.created_ts is not None


def test_models_read_a_load_folder(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = scratch()
    tables = ("account", "product", "branch", "customer_account_relationship")
    loading.load_raw_tables(spark, data_dir, os.path.join(out, "raw"), os.path.join(out, "cp"),
                            tables=tables).collect()
    loaded = BankWarehouse(spark, os.path.join(out, "raw")).dim_account
    original = BankWarehouse(spark, data_dir).dim_account
    assert loaded.count() == original.count()
    assert loaded.exceptAll(original).count() == 0


def test_csv_round_trip_of_the_test_tables(spark):
    """Raw tables written as CSV extracts load back unchanged (tables with a
    declared-schema violation are rejected whole)."""
    data_dir = os.path.join(data_root(), "odd")
    landing, out = scratch(), scratch()
    raw = RawTables(spark, data_dir)
    for name in TABLES:
        marts.export_csv(raw[name], os.path.join(landing, f"{name}.csv"))
    report = {r.table_name: r for r in loading.load_raw_tables(
        spark, landing, os.path.join(out, "raw"), os.path.join(out, "cp"), fmt="csv",
        timestamp_format="yyyy-MM-dd HH:mm:ss").collect()}
    violating = {r.table_name for r in quality.schema_violations(spark, data_dir).collect()}
    for name in TABLES:
        assert report[name].rows_read == raw[name].count(), name
        assert report[name].loaded == (name not in violating), name
        if report[name].loaded:
            back = loading.read_loaded_table(spark, os.path.join(out, "raw"), name)
            assert back.exceptAll(raw[name]).count() == 0, name
            assert raw[name].exceptAll(back).count() == 0, name


def test_views_expose_models_to_sql(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    wh = BankWarehouse(spark, data_dir)
    names = wh.publish_views()
    assert set(names) == set(BankWarehouse.STAGED + BankWarehouse.INTERMEDIATE)
    via_sql = spark.sql("SELECT * FROM int_loan")
    assert via_sql.columns == wh.int_loan.columns
    assert via_sql.exceptAll(wh.int_loan).count() == 0
    assert spark.sql("SELECT count(*) AS n FROM stg_account_transaction").first().n == \
        RawTables(spark, data_dir).transaction.count()
