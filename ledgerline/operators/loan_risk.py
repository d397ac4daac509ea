"""The risk that a loan is 30 or more days past due three months from now."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.classify import delinquency_bucket
from ledgerline.functions.logic import clean_code, nz
from ledgerline.operators.loan_snapshots import in_time, monthly_snapshots
from ledgerline.session import stored

MONTHS_AHEAD = 3
INPUTS = ("status", "bucket", "late_share", "recently_late", "interest_rate", "term_years")


def risk_inputs(snapshots: DataFrame, loans: DataFrame) -> DataFrame:
    """What was known of each loan in each month: its state, how often it had been
    late so far, and its terms at origination (0 for a loan without a loan row)."""
    late = nz((F.col("days_past_due") >= 30).cast("double"))
    so_far = in_time().rowsBetween(Window.unboundedPreceding, 0)
    months = monthly_snapshots(snapshots).withColumn("late", late).select(
        "loan_id", "snapshot_date", "snapshot_month", "days_past_due", "late",
        clean_code(F.col("loan_status")).alias("status"),
        delinquency_bucket(F.col("days_past_due")).alias("bucket"),
        F.avg("late").over(so_far).alias("late_share"),
        F.avg("late").over(in_time().rowsBetween(-5, 0)).alias("recently_late"))
    terms = loans.select("loan_id", F.col("interest_rate").cast("double"),
                         (F.col("term_months") / 12).alias("term_years"))
    return months.join(terms, "loan_id", "left").fillna(0.0, ["interest_rate", "term_years"])


def known_outcomes(inputs: DataFrame) -> DataFrame:
    """The months whose outcome ``inputs`` hold too, with it as ``late_ahead``. Both
    sides of the join grow with the snapshots, so neither is broadcast."""
    outcome = inputs.select("loan_id", F.add_months("snapshot_month", -MONTHS_AHEAD)
                            .alias("snapshot_month"), F.col("late").alias("late_ahead"))
    return inputs.join(outcome.hint("merge"), ["loan_id", "snapshot_month"])


def fit_risk(inputs: DataFrame) -> PipelineModel:
    """Learn from the months with a known outcome, stored as they are read many times."""
    known = stored(known_outcomes(inputs), "loan_risk_known")
    formula = RFormula(formula="late_ahead ~ " + " + ".join(INPUTS), handleInvalid="keep")
    return Pipeline(stages=[formula, LogisticRegression(regParam=1e-4)]).fit(known)


def score_risk(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """``risk``, a probability, for each row of ``inputs``."""
    return model.transform(inputs).select(
        "loan_id", "snapshot_date", "days_past_due",
        vector_to_array("probability")[1].alias("risk"))
