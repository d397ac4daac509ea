"""Streaming jobs on small made-up feeds: facts are appended exactly once
across restarts, and daily flows count a repeated delivery once, however late
it arrives or how late the transaction is for its day."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from ledgerline.streaming import daily_flows, facts
from tests.rows import raw_frame


def _txn(tid, account, day, amount, indicator="CREDIT", arrived=None):
    signed = D(amount) if indicator == "CREDIT" else -D(amount)
    return {"transaction_id": tid, "account_id": account, "transaction_date": day,
            "transaction_type": "ACH", "transaction_channel": "ONLINE",
            "debit_credit_indicator": indicator, "amount": D(amount), "signed_amount": signed,
            "transaction_status": "POSTED",
            "created_ts": arrived or dt.datetime.combine(day, dt.time(12))}


def _lookups(spark, folder):
    raw_frame(spark, "account", [{"account_id": 1, "product_id": 1, "branch_id": 1,
                                  "open_date": dt.date(2020, 1, 1)},
                                 {"account_id": 2, "product_id": 1, "branch_id": 1,
                                  "open_date": dt.date(2020, 1, 1)}]
              ).write.parquet(os.path.join(folder, "account.parquet"))
    raw_frame(spark, "product", [{"product_id": 1, "product_code": "P"}]
              ).write.parquet(os.path.join(folder, "product.parquet"))
    raw_frame(spark, "branch", [{"branch_id": 1, "branch_name": "Main"}]
              ).write.parquet(os.path.join(folder, "branch.parquet"))


def test_facts_and_daily_flows_are_exactly_once(spark):
    base = tempfile.mkdtemp(prefix="run-")
    lookups, landing = os.path.join(base, "lookups"), os.path.join(base, "landing")
    _lookups(spark, lookups)
    day1, day2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    first = [_txn(1, 1, day1, "10.00"), _txn(2, 1, day1, "4.00", "DEBIT"),
             _txn(3, 9, day1, "1.00")]
    # Transaction 1 is delivered again in the second file (an identical copy);
    # transaction 4 is dated a month before it arrives. Files hold rows in
    # arrival order, as the feed delivers them.
    day0 = dt.date(2026, 6, 1)
    second = [_txn(1, 1, day1, "10.00"), _txn(5, 2, day2, "3.00"),
              _txn(4, 1, day0, "2.00", arrived=dt.datetime(2026, 7, 2, 18))]

    def land(rows, name):
        (raw_frame(spark, "account_transaction", rows).coalesce(1).sortWithinPartitions(
            "created_ts").write.parquet(os.path.join(landing, name)))

    land(first, "account_transaction.parquet.1")
    out = os.path.join(base, "out")
    assert facts.stream_transaction_facts(spark, landing, lookups, out).count() == 2
    flows_out = os.path.join(base, "flows")
    daily_flows.stream_daily_account_flows(spark, landing, flows_out).collect()

    land(second, "account_transaction.parquet.2")
    fact = facts.stream_transaction_facts(spark, landing, lookups, out)
    assert sorted(r.transaction_id for r in fact.collect()) == [1, 1, 2, 4, 5]
    again = facts.stream_transaction_facts(spark, landing, lookups, out)
    assert again.count() == 5

    totals = {(r.account_id, r.transaction_date): (r.credit_amount, r.debit_amount, r.net_amount,
                                                   r.transaction_count)
              for r in daily_flows.stream_daily_account_flows(spark, landing, flows_out).collect()}
    assert totals == {
        (1, day1): (D("10.00"), D("4.00"), D("6.00"), 2),
        (1, day0): (D("2.00"), D("0.00"), D("2.00"), 1),
        (9, day1): (D("1.00"), D("0.00"), D("1.00"), 1),
        (2, day2): (D("3.00"), D("0.00"), D("3.00"), 1),
    }


def test_a_year_is_gathered_from_all_landed_files_before_it_is_written(spark):
    base = tempfile.mkdtemp(prefix="run-")
    lookups, landing = os.path.join(base, "lookups"), os.path.join(base, "landing")
    _lookups(spark, lookups)
    for n in range(1, 5):
        (raw_frame(spark, "account_transaction", [_txn(n, 1, dt.date(2026, 7, n), "1.00")])
         .coalesce(1).write.parquet(os.path.join(landing, f"account_transaction.parquet.{n}")))
    out = os.path.join(base, "out")
    assert facts.stream_transaction_facts(spark, landing, lookups, out).count() == 4
    year = os.path.join(out, "fct_account_transaction", "transaction_year=2026")
    assert len([f for f in os.listdir(year) if f.endswith(".parquet")]) == 1
