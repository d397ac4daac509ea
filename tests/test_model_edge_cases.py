"""Thresholds, NULL paths and quirks of the staged and enriched models, on
small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline.operators import (accounts, customers, loans, payments, staging,
                                  summaries, transactions)
from tests.rows import raw_frame

AS_OF = dt.date(2026, 7, 18)
d = dt.date


def by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_status_cleaning_differs_by_table(spark):
    acc = staging.stg_account(raw_frame(spark, "account", [
        {"account_id": 1, "account_status": " active ", "account_number": " A1 ",
         "statement_cycle": "07"}]))
    row = acc.first()
    assert (row.account_status, row.account_number, row.statement_cycle) == ("ACTIVE", "A1", "07")
    cust = staging.stg_customer(raw_frame(spark, "bank_customer", [
        {"customer_id": 1, "customer_status": " active ", "last_name": "Smith\t ",
         "email_address": " X@Example.COM "}]))
    row = cust.first()
    assert row.customer_status == " active "
    assert row.last_name == "Smith\t"
    assert row.email == "x@example.com"


def test_relationship_activity_respects_end_date_only_for_accounts(spark):
    rel = raw_frame(spark, "customer_account_relationship", [
        {"relationship_id": 1, "customer_id": 10, "account_id": 100, "active_flag": True,
         "relationship_end_date": d(2026, 7, 18), "relationship_start_date": d(2020, 1, 1),
         "relationship_type": "PRIMARY_OWNER", "ownership_percentage": D("100.00")},
        {"relationship_id": 2, "customer_id": 11, "account_id": 100, "active_flag": True,
         "relationship_end_date": d(2026, 7, 17), "relationship_start_date": d(2021, 1, 1),
         "relationship_type": "JOINT_OWNER", "ownership_percentage": D("50.00")},
        {"relationship_id": 3, "customer_id": 10, "account_id": 101, "active_flag": True,
         "relationship_start_date": d(2019, 1, 1), "relationship_type": "AUTHORIZED_SIGNER"},
    ])
    acc = by_id(summaries.account_relationship_summary(rel, AS_OF), "account_id")
    assert acc[100].total_customer_count == 2
    assert acc[100].active_customer_count == 1
    assert acc[100].active_ownership_percentage == D("100.00")
    assert acc[100].earliest_relationship_start_date == d(2020, 1, 1)
    cust = by_id(summaries.customer_relationship_summary(rel), "customer_id")
    assert cust[11].active_account_count == 1
    assert cust[10].total_account_count == 2
    assert cust[10].total_ownership_percentage == D("100.00")


def test_signer_makes_an_account_joint(spark):
    rel = raw_frame(spark, "customer_account_relationship", [
        {"relationship_id": 1, "customer_id": 10, "account_id": 100, "active_flag": True,
         "relationship_start_date": d(2020, 1, 1), "relationship_type": "PRIMARY_OWNER",
         "ownership_percentage": D("100.00")},
        {"relationship_id": 2, "customer_id": 11, "account_id": 100, "active_flag": True,
         "relationship_start_date": d(2020, 1, 1), "relationship_type": "AUTHORIZED_SIGNER"},
    ])
    acc = raw_frame(spark, "account", [{"account_id": 100, "open_date": d(2020, 1, 1)}])
    summary = summaries.account_relationship_summary(rel, AS_OF)
    row = accounts.account_metrics(staging.stg_account(acc), summary, AS_OF).first()
    assert row.joint_account_flag is True
    assert summary.first().active_ownership_percentage == D("100.00")


def test_account_metrics_bands_and_flags(spark):
    rows = [
        {"account_id": 1, "open_date": d(2026, 1, 31), "close_date": d(2026, 2, 1)},
        {"account_id": 2, "open_date": d(2020, 1, 1), "current_balance": D("-500.00"),
         "overdraft_limit": D("500.00"), "last_activity_date": d(2026, 7, 19)},
        {"account_id": 3, "open_date": d(2020, 1, 1), "current_balance": D("-500.01"),
         "overdraft_limit": D("500.00"), "last_activity_date": d(2026, 6, 18)},
        {"account_id": 4, "open_date": d(2020, 1, 1), "current_balance": D("-1.00"),
         "last_activity_date": d(2026, 6, 17)},
        {"account_id": 5, "open_date": d(2020, 1, 1), "last_activity_date": d(2026, 4, 19)},
        {"account_id": 6, "open_date": d(2020, 1, 1), "last_activity_date": d(2026, 4, 18)},
        {"account_id": 7, "open_date": d(2020, 1, 1), "last_activity_date": d(2026, 1, 19)},
        {"account_id": 8, "open_date": d(2020, 1, 1), "last_activity_date": d(2026, 1, 18)},
        {"account_id": 9, "open_date": d(2020, 1, 1)},
    ]
    acc = staging.stg_account(raw_frame(spark, "account", rows))
    empty = raw_frame(spark, "customer_account_relationship", [])
    m = by_id(accounts.account_metrics(
        acc, summaries.account_relationship_summary(empty, AS_OF), AS_OF), "account_id")
    assert (m[1].account_age_days, m[1].account_age_months, m[1].open_account_flag) == (1, 1, False)
    assert m[2].overdraft_limit_exceeded_flag is False and m[2].negative_balance_flag is True
    assert m[3].overdraft_limit_exceeded_flag is True
    assert m[4].overdraft_limit_exceeded_flag is False
    assert m[9].negative_balance_flag is False and m[9].joint_account_flag is False
    bands = {k: m[k].account_activity_status for k in m}
    assert bands == {1: "UNKNOWN", 2: "ACTIVE_30_DAYS", 3: "ACTIVE_30_DAYS",
                     4: "ACTIVE_31_90_DAYS", 5: "ACTIVE_31_90_DAYS",
                     6: "INACTIVE_91_180_DAYS", 7: "INACTIVE_91_180_DAYS",
                     8: "INACTIVE_OVER_180_DAYS", 9: "UNKNOWN"}
    assert m[2].days_since_last_activity == -1


def test_transaction_calendar_category_and_measures(spark):
    rows = [
        {"transaction_id": 1, "account_id": 1, "transaction_date": d(2026, 7, 18),
         "transaction_type": "PAYROLL", "debit_credit_indicator": " credit",
         "amount": D("10.00"), "transaction_status": "REJECTED"},
        {"transaction_id": 2, "account_id": 1, "transaction_date": d(2026, 8, 17),
         "transaction_type": "ACH", "debit_credit_indicator": "DEBIT", "amount": D("5.00"),
         "transaction_status": "posted"},
        {"transaction_id": 3, "account_id": 1, "transaction_date": d(2026, 8, 17),
         "transaction_type": "CHECK", "debit_credit_indicator": "SIDEWAYS",
         "amount": D("7.00"), "transaction_status": "REVERSED"},
        {"transaction_id": 4, "account_id": 1, "transaction_date": d(2026, 8, 17)},
    ]
    t = by_id(transactions.transaction_measures(
        staging.stg_account_transaction(raw_frame(spark, "account_transaction", rows))),
        "transaction_id")
    assert (t[1].transaction_day_name, t[1].weekend_flag) == ("Sat", True)
    assert (t[2].transaction_day_name, t[2].weekend_flag) == ("Mon", False)
    assert t[1].transaction_quarter == t[2].transaction_quarter == d(2026, 7, 1)
    assert [t[i].transaction_category for i in (1, 2, 3, 4)] == ["ACH", "OTHER", "CHECK_DEPOSIT",
                                                                  "OTHER"]
    assert (t[1].credit_amount, t[1].credit_transaction_count, t[1].debit_amount) == (
        D("10.00"), 1, D("0.00"))
    assert (t[2].debit_amount, t[2].debit_transaction_count, t[2].posted_flag) == (D("5.00"), 1, True)
    assert (t[3].credit_amount, t[3].debit_amount, t[3].credit_transaction_count) == (
        D("0.00"), D("0.00"), 0)
    assert t[1].exception_transaction_flag is False and t[3].exception_transaction_flag is True
    assert t[4].posted_flag is False and t[4].fee_transaction_flag is False


def test_loan_metrics_thresholds(spark):
    base = {"origination_date": d(2020, 1, 1), "maturity_date": d(2030, 1, 1),
            "original_principal": D("3.00"), "current_principal_balance": D("2.00"),
            "interest_rate": D("0.050000"), "loan_status": "CURRENT"}
    dpd = {1: None, 2: 0, 3: 1, 4: 29, 5: 30, 6: 59, 7: 60, 8: 89, 9: 90, 10: -1}
    rows = [dict(base, loan_id=k, days_past_due=v) for k, v in dpd.items()]
    rows.append(dict(base, loan_id=11, original_principal=D("0.00"), maturity_date=d(2026, 5, 31)))
    rows.append(dict(base, loan_id=12, loan_status="CURRENT", maturity_date=d(2026, 7, 18),
                     current_principal_balance=D("1.00")))
    rows.append(dict(base, loan_id=13, loan_status=" active"))
    loan = staging.stg_loan(raw_frame(spark, "loan", rows))
    pays = staging.stg_loan_payment(raw_frame(spark, "loan_payment", [
        {"loan_payment_id": 1, "loan_id": 1, "scheduled_payment_date": d(2020, 2, 1),
         "actual_payment_date": d(2020, 2, 1), "payment_status": "PAID"},
        {"loan_payment_id": 2, "loan_id": 1, "scheduled_payment_date": d(2020, 3, 1),
         "actual_payment_date": d(2020, 3, 6), "payment_status": "LATE"},
        {"loan_payment_id": 3, "loan_id": 1, "scheduled_payment_date": d(2020, 4, 1),
         "payment_status": "MISSED"},
    ]))
    summary = summaries.loan_payment_summary(pays)
    s = summary.first()
    assert (s.scheduled_payment_count, s.paid_payment_count, s.failed_payment_count,
            s.late_payment_count) == (3, 1, 1, 1)
    m = by_id(loans.loan_metrics(loan, summary, AS_OF), "loan_id")
    buckets = [m[k].delinquency_bucket for k in range(1, 11)]
    assert buckets == ["CURRENT", "CURRENT", "1_29_DAYS", "1_29_DAYS", "30_59_DAYS", "30_59_DAYS",
                       "60_89_DAYS", "60_89_DAYS", "90_PLUS_DAYS", "UNKNOWN"]
    assert m[1].late_payment_ratio == D("0.333333") and m[2].late_payment_ratio is None
    assert (m[1].remaining_principal_ratio, m[1].principal_paid_ratio) == (
        D("0.66666667"), D("0.33333333"))
    assert m[11].remaining_principal_ratio is None and m[11].principal_paid_ratio is None
    assert m[11].remaining_term_months == -2
    assert m[12].active_loan_flag is False and m[12].matured_with_balance_flag is False
    assert m[13].active_loan_flag is True
    assert m[1].delinquent_flag is False and m[3].delinquent_flag is True


def test_payment_timing_overdue_and_reconciliation(spark):
    rows = [
        {"loan_payment_id": 1, "loan_id": 1, "scheduled_payment_date": d(2026, 7, 17),
         "payment_status": "MISSED"},
        {"loan_payment_id": 2, "loan_id": 1, "scheduled_payment_date": d(2026, 7, 18),
         "payment_status": "MISSED"},
        {"loan_payment_id": 3, "loan_id": 1, "scheduled_payment_date": d(2026, 7, 17),
         "payment_status": "REVERSED"},
        {"loan_payment_id": 4, "loan_id": 1, "scheduled_payment_date": d(2026, 1, 1),
         "actual_payment_date": d(2026, 1, 3), "payment_status": "PAID",
         "scheduled_amount": D("100.00"), "total_payment_amount": D("90.00"),
         "principal_amount": D("70.00"), "interest_amount": D("15.00")},
        {"loan_payment_id": 5, "loan_id": 1, "scheduled_payment_date": d(2026, 1, 1)},
    ]
    p = by_id(payments.payment_metrics(
        staging.stg_loan_payment(raw_frame(spark, "loan_payment", rows)), AS_OF), "loan_payment_id")
    assert [p[i].overdue_payment_flag for i in (1, 2, 3, 5)] == [True, False, False, False]
    assert (p[1].late_payment_flag, p[1].early_payment_flag, p[1].on_time_payment_flag,
            p[1].payment_days_from_due_date) == (False, False, False, None)
    r = p[4]
    assert (r.payment_variance_amount, r.calculated_payment_amount,
            r.payment_allocation_variance) == (D("-10.00"), D("85.00"), D("5.00"))
    assert (r.principal_payment_ratio, r.interest_payment_ratio, r.fee_payment_ratio) == (
        D("0.77777778"), D("0.16666667"), D("0E-8"))
    assert r.late_payment_flag is True and r.payment_days_from_due_date == 2
    assert p[1].principal_payment_ratio is None


def test_customer_name_age_and_flags(spark):
    rows = [
        {"customer_id": 1, "customer_type": "BUSINESS", "customer_status": "ACTIVE",
         "created_ts": dt.datetime(2020, 1, 1)},
        {"customer_id": 2, "first_name": "Ana", "last_name": "Lee",
         "date_of_birth": d(2008, 12, 31), "customer_status": " active ",
         "created_ts": dt.datetime(2026, 1, 31), "primary_branch_id": 99},
        {"customer_id": 3, "first_name": "Bo", "last_name": "Ng", "date_of_birth": d(2009, 1, 1),
         "created_ts": dt.datetime(2026, 7, 18)},
    ]
    cust = staging.stg_customer(raw_frame(spark, "bank_customer", rows))
    branch = staging.stg_branch(raw_frame(spark, "branch", [{"branch_id": 1, "branch_name": "X"}]))
    rel = summaries.customer_relationship_summary(
        raw_frame(spark, "customer_account_relationship", []))
    c = by_id(customers.dim_customer(cust, branch, rel, AS_OF), "customer_id")
    assert (c[1].customer_name, c[1].customer_age, c[1].age_group) == (None, None, "UNKNOWN")
    assert (c[2].customer_name, c[2].customer_age, c[2].age_group) == ("Ana Lee", 18, "18-29")
    assert (c[3].customer_age, c[3].age_group) == (17, "MINOR")
    assert c[1].active_customer_flag is True and c[2].active_customer_flag is False
    assert c[2].branch_name is None and c[2].total_account_count == 0
    assert c[2].date_of_birth == "2008-12-31"
    assert (c[2].customer_tenure_days, c[2].customer_tenure_months) == (168, 6)
