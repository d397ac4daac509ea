"""A stored loan history grows to what a fresh build gives, corrections included."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators.loan_snapshots import (STATES, extend_loan_history,
                                                 forecast_delinquency, loan_versions)
from ledgerline.sources.declared import SNAPSHOTS
from tests.conftest import normalized_rows


def snapshots(spark, rows):
    """Made-up snapshots: (id, loan, month of 2025, status, days past due, arrival day)."""
    return spark.createDataFrame(
        [(i, loan, dt.date(2025, month, 28), status, 100, late, dt.datetime(2025, 12, day))
         for i, loan, month, status, late, day in rows],
        "loan_snapshot_id long, loan_id long, snapshot_date date, loan_status string, "
        "current_principal_balance int, days_past_due int, created_ts timestamp_ntz",
    ).to(SNAPSHOTS["loan_snapshot"].schema)


FIRST = [(1, 7, 1, "CURRENT", 0, 1), (2, 7, 2, " current", None, 1), (3, 7, 4, "DELINQUENT", 31, 1),
         (4, 8, 1, "CURRENT", -1, 1)]
LATER = [(5, 7, 5, "CURRENT", 0, 2), (6, 7, 2, "DELINQUENT", 5, 2), (7, 9, 5, "CURRENT", 0, 2)]


def test_extension_equals_fresh_build(spark, tmp_path):
    target = str(tmp_path / "history")
    extend_loan_history(snapshots(spark, FIRST), target)
    extended = extend_loan_history(snapshots(spark, LATER), target)
    fresh = loan_versions(snapshots(spark, FIRST + LATER))
    assert normalized_rows(extended.collect()) == normalized_rows(fresh.collect())
    again = extend_loan_history(snapshots(spark, FIRST + LATER), target)
    assert normalized_rows(again.collect()) == normalized_rows(fresh.collect())
    loan = sorted((r.valid_from.month, r.loan_status, r.delinquency_bucket)
                  for r in fresh.collect() if r.loan_id == 7)
    assert loan == [(1, "CURRENT", "CURRENT"), (2, "DELINQUENT", "1_29_DAYS"),
                    (4, "DELINQUENT", "30_59_DAYS"), (5, "CURRENT", "CURRENT")]


def test_no_snapshots_give_an_empty_history(spark, tmp_path):
    assert extend_loan_history(snapshots(spark, []), str(tmp_path / "history")).count() == 0


def test_forecast_follows_the_rates(spark):
    rows = [(1, 1, 1, "CURRENT", 0, 1), (2, 2, 1, "CURRENT", 0, 1),
            (3, 1, 2, "CURRENT", 0, 1), (4, 2, 2, "DELINQUENT", 9, 1), (5, 3, 2, " paid_off", 0, 1)]
    got = {(r.forecast_month, r.state): r.expected_principal
           for r in forecast_delinquency(snapshots(spark, rows)).collect()}
    assert len(got) == 12 * len(STATES)
    # Half of what is current falls behind each month; nothing is known to leave the others.
    for month, day in ((1, dt.date(2025, 3, 1)), (2, dt.date(2025, 4, 1)), (12, dt.date(2026, 2, 1))):
        assert got[day, "CURRENT"] == 100 / 2 ** month
        assert got[day, "1_29_DAYS"] == 200 - 100 / 2 ** month
        assert got[day, "PAID_OFF"] == 100
        assert sum(got[day, state] for state in STATES) == 300
    assert forecast_delinquency(snapshots(spark, [])).count() == 0


def test_forecast_ignores_gaps_and_old_months(spark):
    rows = [(1, 1, 1, "CURRENT", 0, 1), (2, 1, 3, "DELINQUENT", 40, 1)]
    got = forecast_delinquency(snapshots(spark, rows)).where("expected_principal > 0").collect()
    assert {(r.state, r.expected_principal) for r in got} == {("30_59_DAYS", 100.0)} and len(got) == 12
