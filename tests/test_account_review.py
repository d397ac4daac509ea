"""Reviews of account activity on a few made-up transactions with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from itertools import count

from ledgerline.operators import balances, dormancy, ownership
from tests.rows import raw_frame


def _transactions(spark, *rows):
    numbers = count(1)
    return raw_frame(spark, "account_transaction", [
        {"transaction_id": next(numbers), "account_id": account,
         "transaction_date": dt.date.fromisoformat(day), "transaction_type": "DEPOSIT",
         "transaction_channel": "BRANCH", "transaction_status": " posted ",
         "debit_credit_indicator": "DEBIT" if amount < 0 else "CREDIT",
         "amount": D(abs(amount)), "signed_amount": D(amount)} | more
        for account, day, amount, *rest in rows for more in [dict(*rest)]])


def _owners(spark, *rows):
    return raw_frame(spark, "customer_account_relationship", [
        {"relationship_id": i, "customer_id": customer, "account_id": account,
         "relationship_type": "PRIMARY_OWNER", "relationship_start_date": dt.date(2020, 1, 1),
         "active_flag": True} for i, (customer, account) in enumerate(rows)])


def _snapshots(spark, *rows):
    return raw_frame(spark, "account_balance_snapshot", [
        {"balance_snapshot_id": i, "account_id": account, "created_ts": dt.datetime(2026, 8, made),
         "snapshot_date": dt.date.fromisoformat(day),
         "current_balance": None if balance is None else D(balance)}
        for i, (account, day, balance, made) in enumerate(rows)])


def test_balance_breaks(spark):
    posted = _transactions(
        spark, (1, "2026-01-31", 500), (1, "2026-02-01", 30), (1, "2026-02-28", 20),
        (1, "2026-03-01", 7), (1, "2026-02-10", 99, {"transaction_status": "PENDING"}),
        (2, "2026-02-10", -5))
    snapshots = _snapshots(
        spark, (1, "2026-01-31", 100, 1), (1, "2026-02-15", None, 1), (1, "2026-02-28", 1, 1),
        (1, "2026-02-28", 150, 2),  # corrects the one before: 50 posted, 50 more
        (1, "2026-03-31", 160, 1), (2, "2026-01-31", 0, 1), (2, "2026-04-30", 0, 1),
        (3, "2026-01-31", 4, 1))
    got = balances.snapshot_balance_breaks(snapshots, posted.union(posted)).collect()
    day = dt.date
    assert {tuple(r) for r in got} == {
        (1, day(2026, 3, 31), day(2026, 2, 28), D(10), D(7), D(3)),
        (2, day(2026, 4, 30), day(2026, 1, 31), D(0), D(-5), D(5))}


def test_structured_deposits_over_gaps_and_month_ends(spark):
    posted = _transactions(
        spark, (1, "2025-12-29", 6000), (1, "2026-01-04", 3000), (2, "2026-01-04", 1500),
        (1, "2026-01-05", 6000),  # 2025-12-29 is out of reach by now
        (1, "2026-01-06", 10001), (1, "2026-01-11", 4000), (1, "2026-01-12", 4000),
        (3, "2026-02-01", 10000), (3, "2026-02-02", -9000))
    owners = _owners(spark, (7, 1), (7, 2), (8, 3))
    got = ownership.structured_cash_deposits(posted.union(posted), owners).collect()
    day = dt.date
    assert {tuple(r) for r in got} == {
        (7, day(2026, 1, 4), D(10500), 2, 3), (7, day(2026, 1, 5), D(10500), 2, 3)}
    got = ownership.structured_cash_deposits(posted, owners, 7000).collect()
    assert (7, day(2026, 1, 11), D(10000), 2, 2) in {tuple(r) for r in got}


def test_reactivations(spark):
    posted = _transactions(
        spark, (1, "2025-01-01", 5), (1, "2025-06-30", 5),  # 180 days: not quiet long enough
        (1, "2025-10-01", 1, {"transaction_type": "interest"}),
        (1, "2025-12-28", 10), (1, "2026-01-26", -4), (1, "2026-01-27", 100),
        (2, "2026-01-01", 8))
    got = dormancy.account_reactivations(posted.union(posted)).collect()
    day = dt.date
    assert [tuple(r) for r in got] == [
        (1, day(2025, 12, 28), day(2025, 6, 30), 181, 2, D(10), D(4))]
