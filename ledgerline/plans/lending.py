"""Loan jobs over the raw loan and payment tables and the monthly loan snapshots."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.operators import amortization, loan_risk, loan_snapshots
from ledgerline.session import run_dir, stored
from ledgerline.sources.tables import RawTables


def loan_level_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return amortization.loan_level_payment(RawTables(spark, data_dir).loan)


def loan_schedule(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return amortization.loan_schedule(RawTables(spark, data_dir).loan, as_of)


def allocate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return amortization.allocate_payments(raw.loan, raw.payment)


def loan_runoff(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return amortization.loan_runoff(RawTables(spark, data_dir).loan, as_of)


def loan_amortization_to_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    return amortization.loan_amortization_to_maturity(RawTables(spark, data_dir).loan)


def loan_delinquency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and principal moving between delinquency buckets, month by month."""
    return loan_snapshots.delinquency_transitions(RawTables(spark, data_dir)["loan_snapshot"])


def delinquency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal expected in each delinquency state over the next 12 months."""
    return loan_snapshots.forecast_delinquency(RawTables(spark, data_dir)["loan_snapshot"])


def loan_history(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Each loan's dated versions, stored in ``target_dir`` and extended there
    by the snapshots that earlier runs have not seen."""
    return loan_snapshots.extend_loan_history(RawTables(spark, data_dir)["loan_snapshot"],
                                              target_dir or run_dir(spark, "loan_history"))


def loan_delinquency_risk(spark: SparkSession, data_dir: str, score_month: str = "2026-03",
                          target_dir: str | None = None) -> DataFrame:
    """Each loan's risk of being 30 or more days past due three months after
    ``score_month``, learned from the snapshots up to that month.

    The model is stored as ``model`` in ``target_dir`` (``PipelineModel.load``
    reads it) to score later months with ``loan_risk.score_risk``. A model that
    is already there is an error, not replaced.
    """
    raw = RawTables(spark, data_dir)
    month = F.lit(dt.date.fromisoformat(f"{score_month}-01"))
    past = raw["loan_snapshot"].where(F.col("snapshot_date") < F.add_months(month, 1))
    inputs = stored(loan_risk.risk_inputs(past, raw.loan), "loan_risk_inputs")
    path = os.path.join(target_dir or run_dir(spark, "loan_delinquency_risk"), "model")
    loan_risk.fit_risk(inputs).write().save(path)
    # A fitted model holds on to the session, which can't always be sent to tasks.
    model = PipelineModel.load(path)
    return loan_risk.score_risk(model, inputs.where(F.col("snapshot_month") == month))
