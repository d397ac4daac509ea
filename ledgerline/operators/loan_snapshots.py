"""What monthly loan snapshots say: moves between delinquency buckets, where they
lead, and each loan's dated history."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.functions.classify import delinquency_bucket
from ledgerline.functions.logic import clean_code
from ledgerline.sources.loading import read_if_present


def in_time() -> WindowSpec:
    """A loan's snapshots in order; the last one of a day or month counts for it."""
    return Window.partitionBy("loan_id").orderBy("snapshot_date", "created_ts", "loan_snapshot_id")


def last_per(snapshots: DataFrame, period: str) -> DataFrame:
    """Each loan's last snapshot of every ``period`` (a column that never falls
    as time goes on)."""
    return (snapshots.withColumn("_next", F.lead(period).over(in_time()))
            .where(F.col("_next").isNull() | (F.col("_next") != F.col(period))).drop("_next"))


def monthly_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per loan and calendar month, with ``snapshot_month``."""
    return last_per(snapshots.withColumn("snapshot_month", F.trunc("snapshot_date", "month")),
                    "snapshot_month")


def delinquency_transitions(snapshots: DataFrame) -> DataFrame:
    """Loans and principal moving between buckets from one month to the next."""
    before = lambda column: F.lag(column).over(in_time())
    moves = (
        monthly_snapshots(snapshots)
        .withColumn("to_bucket", delinquency_bucket(F.col("days_past_due")))
        .withColumns({"from_bucket": before("to_bucket"), "month_before": before("snapshot_month"),
                      "principal": before("current_principal_balance")})
        .where(F.col("month_before") == F.add_months("snapshot_month", -1))
        .groupBy("snapshot_month", "from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).alias("loan_count"),
             F.sum("principal").cast("decimal(28,2)").alias("opening_principal")))
    start = Window.partitionBy("snapshot_month", "from_bucket")
    return moves.withColumn("roll_rate", F.col("loan_count") / F.sum("loan_count").over(start))


#: Where a loan can stand: in a delinquency bucket, or closed.
CLOSED = ("PAID_OFF", "CHARGED_OFF")
STATES = ("CURRENT", "1_29_DAYS", "30_59_DAYS", "60_89_DAYS", "90_PLUS_DAYS", "UNKNOWN", *CLOSED)


def forecast_delinquency(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Principal expected in each state over the ``months`` after the latest month.

    Each month, principal moves between states at the rates of the last 12 months,
    weighted by principal; a state that held none keeps what it has. Only sums per
    pair of states, 64 at most, leave the cluster. No snapshots, no forecast.
    """
    status = clean_code(F.col("loan_status"))
    after = lambda column: F.lead(column).over(in_time())
    monthly = (
        monthly_snapshots(snapshots)
        .withColumn("state", F.when(status.isin(*CLOSED), status)
                    .otherwise(delinquency_bucket(F.col("days_past_due"))))
        .withColumns({"next_state": after("state"), "next_month": after("snapshot_month")}))
    base = snapshots.agg(F.trunc(F.max("snapshot_date"), "month")).first()[0]
    is_base = F.col("snapshot_month") == F.lit(base)
    moved = ((F.col("next_month") == F.add_months("snapshot_month", 1))
             & (F.col("next_month") > F.add_months(F.lit(base), -12)))
    sums = (monthly.where(is_base | moved)
            .groupBy("state", F.when(~is_base, F.col("next_state")).alias("next_state"))
            .agg(F.sum("current_principal_balance").cast("double").alias("principal")).collect())
    rates, held = np.zeros((len(STATES), len(STATES))), np.zeros(len(STATES))
    for row in sums:
        state = STATES.index(row.state)
        if row.next_state is None:
            held[state] = row.principal or 0
        else:
            rates[state, STATES.index(row.next_state)] = row.principal or 0
    totals = rates.sum(1, keepdims=True)
    rates = np.where(totals == 0, np.eye(len(STATES)), rates / np.where(totals == 0, 1, totals))
    rows = []
    for month in range(1, months + 1 if sums else 1):
        held = held @ rates
        rows += [(base, month, *pair) for pair in zip(STATES, held.tolist())]
    return (snapshots.sparkSession
            .createDataFrame(rows, "base date, month int, state string, expected_principal double")
            .select(F.add_months("base", F.col("month")).alias("forecast_month"), "state",
                    "expected_principal"))


def loan_versions(snapshots: DataFrame) -> DataFrame:
    """Unbroken runs of the same status and delinquency bucket, as dated rows."""
    state = F.struct("loan_status", "delinquency_bucket")
    return (
        last_per(snapshots, "snapshot_date")
        .withColumns({"loan_status": clean_code(F.col("loan_status")),
                      "delinquency_bucket": delinquency_bucket(F.col("days_past_due"))})
        .withColumn("_before", F.lag(state).over(in_time()))
        .where(~F.col("_before").eqNullSafe(state))
        .withColumn("valid_to", F.lead("snapshot_date").over(in_time()))
        .select("loan_id", F.col("snapshot_date").alias("valid_from"), "valid_to", "loan_status",
                "delinquency_bucket", F.col("valid_to").isNull().alias("current_flag")))


def extend_loan_history(snapshots: DataFrame, target_dir: str) -> DataFrame:
    """Bring the history stored in ``target_dir`` up to date with ``snapshots``.

    Snapshots not yet stored are added, and the loans that they concern get new
    versions from all their snapshots, so a late correction of an early date
    counts as if it had always been there. Each run writes a folder of its own
    and records it last, so what a failed run left behind is never read. The
    newest recorded history is whole; older ones may be deleted.
    """
    spark = snapshots.sparkSession
    record = os.path.join(target_dir, "runs")
    done = read_if_present(spark.read.format("parquet").schema("run int, folder string"), record)
    runs = [] if done is None else [r.folder for r in done.orderBy("run").collect()]
    folder = uuid.uuid4().hex
    seen = lambda *names: spark.read.schema(snapshots.schema).parquet(
        *(os.path.join(target_dir, name, "snapshots") for name in names))
    new = snapshots
    if runs:
        new = snapshots.join(seen(*runs), "loan_snapshot_id", "left_anti")
    new.write.parquet(os.path.join(target_dir, folder, "snapshots"))
    if runs:
        touched = seen(folder)
        versions = loan_versions(seen(*runs, folder).join(touched, "loan_id", "left_semi"))
        before = spark.read.schema(versions.schema).parquet(
            os.path.join(target_dir, runs[-1], "history"))
        versions = versions.unionByName(before.join(touched, "loan_id", "left_anti"))
    else:
        versions = loan_versions(seen(folder))
    history = os.path.join(target_dir, folder, "history")
    versions.write.parquet(history)
    (spark.createDataFrame([(len(runs), folder)], "run int, folder string").coalesce(1)
     .write.mode("append").parquet(record))
    return spark.read.schema(versions.schema).parquet(history)
