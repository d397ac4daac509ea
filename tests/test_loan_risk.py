"""Risk scores hold up against what happened three months later."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerline.operators.loan_risk import known_outcomes
from ledgerline.operators.loan_snapshots import monthly_snapshots
from ledgerline.plans.lending import loan_delinquency_risk
from ledgerline.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("month, ahead", [("2026-03", "2026-06-01"), ("2025-09", "2025-12-01")])
def test_scores_match_outcomes(spark, tmp_path, month, ahead):
    folder = os.path.join(data_root(), "sf0.1")
    scores = loan_delinquency_risk(spark, folder, month, str(tmp_path))
    later = (monthly_snapshots(read_table(spark, folder, "loan_snapshot"))
             .where(F.col("snapshot_month") == F.lit(ahead).cast("date"))
             .select("loan_id", F.coalesce(F.col("days_past_due") >= 30, F.lit(False)).alias("late")))
    rows = scores.join(later, "loan_id").select("risk", "late").toPandas()
    late, other = rows.risk[rows.late], rows.risk[~rows.late]
    assert abs(rows.risk.mean() - rows.late.mean()) < 0.02
    ranks = rows.risk.rank()
    wins = ranks[rows.late].sum() - len(late) * (len(late) + 1) / 2
    assert wins / (len(late) * len(other)) >= 0.75
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_every_loan_of_the_month_is_scored(spark):
    folder = os.path.join(data_root(), "odd")
    # Once a session has observed a query, it can't be sent to tasks any more.
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).count()
    scores = loan_delinquency_risk(spark, folder)
    loans = (read_table(spark, folder, "loan_snapshot")
             .where(F.date_format("snapshot_date", "yyyy-MM") == "2026-03")
             .select("loan_id").distinct().count())
    assert scores.where(F.col("risk").between(0, 1)).count() == scores.count() == loans


def test_outcomes_are_not_gathered_on_the_driver(spark):
    months = spark.sql("""SELECT 1L AS loan_id, CAST(m = 4 AS DOUBLE) AS late,
        add_months(DATE'2025-01-01', m) AS snapshot_month FROM VALUES (0), (1), (3), (4) AS t(m)""")
    known = known_outcomes(months)
    assert "Broadcast" not in known._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.snapshot_month.month, r.late_ahead) for r in known.collect()) == [(1, 0.0), (2, 1.0)]
