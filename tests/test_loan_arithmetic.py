"""Loan arithmetic against worked examples and plain-Python replays."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal as D

import pandas as pd

from ledgerline.operators import amortization
from ledgerline.plans import lending, reports
from ledgerline.sources.tables import RawTables
from tests.conftest import data_root
from tests.rows import raw_frame

CENT = D("0.01")


def cents(x: D) -> D:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def loan_row(loan_id, principal, rate, term, origination=dt.date(2025, 1, 15)):
    return {"loan_id": loan_id, "original_principal": D(principal), "interest_rate": D(rate),
            "term_months": term, "origination_date": origination}


def test_level_payment_examples(spark):
    loans = raw_frame(spark, "loan", [loan_row(1, "1000.00", "0.120000", 12),
                                      loan_row(2, "200000.00", "0.060000", 360),
                                      loan_row(3, "1200.00", "0.000000", 12),
                                      loan_row(4, "1200.00", "0.050000", 0)])
    got = {r.loan_id: r.monthly_payment for r in amortization.loan_level_payment(loans).collect()}
    assert got == {1: D("88.85"), 2: D("1199.10"), 3: D("100.00"), 4: None}


def test_schedule_due_days_round_half_even(spark):
    loans = raw_frame(spark, "loan", [loan_row(1, "1000.00", "0.120000", 24,
                                               dt.date(2020, 1, 1))])
    rows = {r.instalment_number: r.due_date
            for r in amortization.loan_schedule(loans, "2026-07-18").collect()}
    start = dt.date(2020, 1, 1)
    assert len(rows) == 24
    assert [(rows[k] - start).days for k in (1, 8, 24)] == [30, 244, 730]


def test_allocation_example(spark):
    loans = raw_frame(spark, "loan", [loan_row(1, "1000.00", "0.120000", 12)])
    pays = raw_frame(spark, "loan_payment", [
        {"loan_payment_id": 11, "loan_id": 1, "scheduled_payment_date": dt.date(2025, 2, 14),
         "total_payment_amount": D("88.85"), "payment_status": "PAID"},
        {"loan_payment_id": 12, "loan_id": 1, "scheduled_payment_date": dt.date(2025, 3, 16),
         "total_payment_amount": D("88.85"), "fee_amount": D("25.00"), "payment_status": "LATE"},
        {"loan_payment_id": 13, "loan_id": 1, "scheduled_payment_date": dt.date(2025, 4, 15),
         "total_payment_amount": D("5.00"), "payment_status": " missed"},
        {"loan_payment_id": 14, "loan_id": 1, "scheduled_payment_date": dt.date(2025, 5, 16),
         "total_payment_amount": D("44.43"), "payment_status": "PARTIAL"},
        {"loan_payment_id": 14, "loan_id": 1, "scheduled_payment_date": dt.date(2025, 5, 16),
         "total_payment_amount": D("44.43"), "payment_status": "PARTIAL"},
        {"loan_payment_id": 99, "loan_id": 7, "scheduled_payment_date": dt.date(2025, 5, 16),
         "total_payment_amount": D("1.00"), "payment_status": "PAID"},
    ])
    got = [(r.instalment_number, r.interest_amount, r.principal_amount, r.closing_balance)
           for r in amortization.allocate_payments(loans, pays).orderBy("instalment_number").collect()]
    assert got == [(1, D("10.00"), D("78.85"), D("921.15")), (2, D("9.21"), D("54.64"), D("866.51")),
                   (3, D("0.00"), D("0.00"), D("866.51")), (4, D("8.67"), D("35.76"), D("830.75"))]


def replay_allocation(loans: pd.DataFrame, payments: pd.DataFrame) -> dict:
    """Straightforward per-loan loop over payments, as a reference."""
    out = {}
    payments = payments.drop_duplicates()
    by_loan = loans.set_index("loan_id")
    for loan_id, group in payments.groupby("loan_id"):
        if loan_id not in by_loan.index:
            continue
        loan = by_loan.loc[loan_id]
        balance, rate = D(loan.original_principal), D(loan.interest_rate)
        group = group.sort_values(["scheduled_payment_date", "loan_payment_id"])
        for k, p in enumerate(group.itertuples(), start=1):
            status = (p.payment_status or "").strip(" ").upper()
            if status == "MISSED":
                interest = fee = principal = D("0.00")
            else:
                paid = D(p.total_payment_amount) if p.total_payment_amount is not None else D(0)
                fee = D(p.fee_amount) if p.fee_amount is not None else D(0)
                interest = cents(balance * rate / 12)
                principal = max(paid - interest - fee, D(0))
                balance = max(balance - principal, D(0))
            out[p.loan_payment_id] = (k, interest, fee, principal, balance)
    return out


def test_allocation_matches_replay_on_test_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    raw = RawTables(spark, data_dir)
    want = replay_allocation(raw.loan.toPandas(), raw.payment.toPandas())
    got = {r.loan_payment_id: (r.instalment_number, r.interest_amount, r.fee_amount,
                               r.principal_amount, r.closing_balance)
           for r in lending.allocate_payments(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if tuple(D(x) for x in got[k][1:]) != want[k][1:] or got[k][0] != want[k][0]]
    assert not bad, bad[:5]


def replay_amortization(principal: D, rate: D, term: int, level: D):
    balance, rows = principal, []
    for k in range(1, term + 1):
        interest = cents(balance * rate / 12)
        principal_part = balance if k == term else min(level - interest, balance)
        balance = balance - principal_part
        rows.append((k, interest + principal_part, interest, principal_part, balance))
        if balance == 0:
            break
    return rows


def test_amortization_matches_replay(spark):
    loans = raw_frame(spark, "loan", [loan_row(1, "1000.00", "0.120000", 12),
                                      loan_row(2, "200000.00", "0.060000", 360),
                                      loan_row(3, "1200.00", "0.000000", 12),
                                      loan_row(4, "25000.00", "0.069900", 60),
                                      loan_row(5, "500.00", "0.100000", 0),
                                      loan_row(1, "1000.00", "0.120000", 12),
                                      loan_row(6, "0.00", "0.100000", 12)])
    levels = {r.loan_id: r.monthly_payment
              for r in amortization.loan_level_payment(loans).collect()}
    got = {}
    for r in amortization.loan_amortization_to_maturity(loans).collect():
        got.setdefault(r.loan_id, []).append(
            (r.instalment_number, r.payment_amount, r.interest_amount, r.principal_amount,
             r.closing_balance))
    assert set(got) == {1, 2, 3, 4}
    assert sorted(got[1])[::2] == sorted(got[1])[1::2]
    got[1] = sorted(set(got[1]))
    for loan_id, principal, rate, term in [(1, "1000.00", "0.12", 12), (2, "200000.00", "0.06", 360),
                                           (3, "1200.00", "0", 12), (4, "25000.00", "0.0699", 60)]:
        want = replay_amortization(D(principal), D(rate), term, levels[loan_id])
        assert sorted(got[loan_id]) == want, loan_id


def test_runoff_is_clamped(spark):
    loans = raw_frame(spark, "loan", [loan_row(1, "1000.00", "0.12", 12, dt.date(2000, 1, 1)),
                                      loan_row(2, "1000.00", "0.12", 12, dt.date(2030, 1, 1)),
                                      loan_row(3, "1000.00", "0.12", -1)])
    got = {r.loan_id: (r.elapsed_share, r.straight_line_balance)
           for r in amortization.loan_runoff(loans, "2026-07-18").collect()}
    assert got == {1: (0.95, D("50.00")), 2: (0.0, D("1000.00"))}


def test_payment_history_sets_replay_beside_record(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    history = {r.loan_payment_id: r
               for r in reports.loan_payment_history(spark, data_dir).collect()}
    allocated = {r.loan_payment_id: r for r in lending.allocate_payments(spark, data_dir).collect()}
    raw = RawTables(spark, data_dir).payment.toPandas().drop_duplicates("loan_payment_id")
    recorded = raw.set_index("loan_payment_id")
    assert history.keys() == allocated.keys()
    for pid, row in history.items():
        rec = recorded.loc[pid]
        want_p = D(rec.principal_amount) if rec.principal_amount is not None else D(0)
        assert row.recorded_principal_amount == want_p
        assert row.principal_difference == want_p - allocated[pid].principal_amount
        assert row.closing_balance == allocated[pid].closing_balance


def test_amortization_matches_replay_on_test_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    loans = RawTables(spark, data_dir).loan
    levels = {r.loan_id: r.monthly_payment
              for r in amortization.loan_level_payment(loans).collect()}
    got = {}
    for r in lending.loan_amortization_to_maturity(spark, data_dir).collect():
        got.setdefault(r.loan_id, []).append(
            (r.instalment_number, r.payment_amount, r.interest_amount, r.principal_amount,
             r.closing_balance))
    want = {}
    for r in loans.collect():
        if (r.term_months or 0) > 0 and (r.original_principal or 0) > 0 \
                and r.interest_rate is not None:
            want[r.loan_id] = replay_amortization(r.original_principal, r.interest_rate,
                                                  r.term_months, levels[r.loan_id])
    assert got.keys() == want.keys()
    assert all(sorted(got[k]) == want[k] for k in want)


def test_allocation_carries_balances_across_small_batches(spark):
    data_dir = os.path.join(data_root(), "odd")
    raw = RawTables(spark, data_dir)
    want = replay_allocation(raw.loan.toPandas(), raw.payment.toPandas())
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = {r.loan_payment_id: (r.instalment_number, r.interest_amount, r.fee_amount,
                                   r.principal_amount, r.closing_balance)
               for r in lending.allocate_payments(spark, data_dir).collect()}
    finally:
        spark.conf.set(key, before)
    assert got.keys() == want.keys()
    assert all(got[k] == (want[k][0], *want[k][1:]) for k in want)


def test_level_payment_keeps_its_digits(spark):
    from decimal import Decimal, getcontext

    from ledgerline.operators.amortization import level_payment_unrounded
    getcontext().prec = 50
    cases = [(250000.0, 0.065, 360), (1000.0, 0.000001, 12), (5e8, 0.31, 480)]
    frame = spark.createDataFrame(cases, "p double, rate double, n int")
    got = [r[0] for r in frame.select(level_payment_unrounded(
        frame.p, frame.rate, frame.n.cast("double"))).collect()]
    for (p, rate, n), value in zip(cases, got):
        r = Decimal(rate) / 12
        exact = Decimal(p) * r / (1 - (1 + r) ** -n)
        assert abs(Decimal(value) / exact - 1) < Decimal("1e-15")
