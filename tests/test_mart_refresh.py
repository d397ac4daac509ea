"""Refreshed marts equal marts built anew, and untouched years keep their files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from ledgerline.plans import marts
from ledgerline.plans.refresh import incremental_mart_refresh
from ledgerline.plans.warehouse import BankWarehouse
from ledgerline.sources.declared import TABLES
from tests.rows import raw_frame

CREATED = dt.datetime(2026, 1, 1)


def _transaction(number: int, account: int, year: int, amount: int = 10) -> dict:
    return {"transaction_id": number, "account_id": account, "transaction_type": "ACH",
            "transaction_date": dt.date(year, 5, 5), "debit_credit_indicator": "CREDIT",
            "amount": D(amount), "signed_amount": D(amount), "transaction_status": "POSTED"}


def _account(number: int, branch: int, product: int = 1) -> dict:
    return {"account_id": number, "account_number": f"A{number}", "product_id": product,
            "branch_id": branch, "account_status": "ACTIVE", "open_date": dt.date(2020, 1, 1)}


def _payment(number: int, year: int, amount: int = 5) -> dict:
    return {"loan_payment_id": number, "loan_id": 1, "payment_status": "PAID",
            "scheduled_payment_date": dt.date(year, 6, 6), "total_payment_amount": D(amount)}


FIRST = {
    "branch": [{"branch_id": i, "branch_code": f"B{i}", "branch_name": "Main"} for i in (1, 2)],
    "product": [{"product_id": 1, "product_code": "P", "product_name": "P",
                 "product_category": "DEPOSIT", "product_type": "CHECKING"}],
    "bank_customer": [{"customer_id": 1, "customer_number": "C1", "customer_type": "INDIVIDUAL",
                       "primary_branch_id": 1}],
    "customer_account_relationship": [],
    "account": [_account(1, 1), _account(2, 1), _account(3, 2)],
    "account_transaction": [_transaction(1, 1, 2020), _transaction(2, 2, 2021),
                            _transaction(2, 2, 2021), _transaction(3, 3, 2022),
                            _transaction(4, 1, 2023), _transaction(5, 1, 2024)],
    "loan": [{"loan_id": 1, "loan_number": "L1", "customer_id": 1, "product_id": 1, "branch_id": 1,
              "loan_status": "CURRENT", "origination_date": dt.date(2020, 1, 1),
              "maturity_date": dt.date(2030, 1, 1), "original_principal": D(100),
              "current_principal_balance": D(50), "interest_rate": D("0.05"), "term_months": 120}],
    "loan_payment": [_payment(1, 2021), _payment(2, 2022)],
}


def _write(spark, folder, tables) -> str:
    for name, rows in tables.items():
        raw_frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _files(folder) -> dict[str, int]:
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def _refreshed(spark, tmp_path, load: dict):
    """Years written per mart, after comparing all marts with a full build."""
    first, second = _write(spark, tmp_path / "first", FIRST), _write(spark, tmp_path / "second", load)
    target = str(tmp_path / "marts")
    marts.build_marts(spark, first, target_dir=target)
    before = _files(target)
    report = incremental_mart_refresh(spark, first, second, target).collect()
    after = _files(target)
    merged = {name: [r for r in rows if r[TABLES[name].key] not in
                     {x[TABLES[name].key] for x in load.get(name, [])}] + load.get(name, [])
              for name, rows in FIRST.items()}
    wh = BankWarehouse(spark, _write(spark, tmp_path / "merged", merged))
    for name in wh.MARTS:
        want = getattr(wh, name)
        got = spark.read.schema(want.schema).parquet(f"{target}/{name}").select(*want.columns)
        assert want.exceptAll(got).count() == got.exceptAll(want).count() == 0, name
    kept = {path for path, time in before.items() if after.get(path) == time}
    written = {(r.mart_name, r.mart_year) for r in report if r.rewritten_flag}
    for name, year in ((r.mart_name, r.mart_year) for r in report):
        here = [p for p in before if f"/{name}/" in p and (year == 0 or f"year={year}/" in p)]
        assert all((p in kept) != ((name, year) in written) for p in here), (name, year)
    return {(name, year) for name, year in written if year}, report


def test_late_new_and_corrected_rows(spark, tmp_path):
    written, report = _refreshed(spark, tmp_path, {
        "account_transaction": [_transaction(3, 3, 2020, 7),  # was in 2022, which is now empty
                                _transaction(4, 1, 2023),  # delivered again, unchanged
                                _transaction(9, 1, 2025), _transaction(9, 1, 2025)],
        "loan_payment": [_payment(2, 2022, 6), _payment(3, 2023)]})
    assert written == {("fct_account_transaction", 2020), ("fct_account_transaction", 2025),
                       ("fct_loan_payment", 2022), ("fct_loan_payment", 2023)}
    sums = {(r.mart_year, r.branch_id): (r.row_count, r.amount) for r in report
            if r.mart_name == "fct_account_transaction"}
    assert sums == {(2020, 1): (1, 10), (2020, 2): (1, 7), (2021, 1): (2, 20), (2023, 1): (1, 10),
                    (2024, 1): (1, 10), (2025, 1): (2, 20)}


def test_changed_accounts_reach_their_old_facts(spark, tmp_path):
    written, _ = _refreshed(spark, tmp_path, {
        "account": [_account(1, 1), _account(2, 2), _account(3, 2, product=8)]})  # no such product
    assert written == {("fct_account_transaction", 2021)}  # 2022 has no rows left


def test_a_repeated_load_changes_nothing(spark, tmp_path):
    written, report = _refreshed(spark, tmp_path, {
        name: FIRST[name] for name in ("account", "account_transaction", "loan", "branch")})
    assert not written and not any(r.rewritten_flag for r in report)
