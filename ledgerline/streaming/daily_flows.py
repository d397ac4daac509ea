"""Streaming daily credit and debit totals per account.

Repeated deliveries of a transaction are identical copies, arrival time
included, so all copies have the same arrival day. Each micro-batch stores its
rows and then recomputes the totals of the arrival days it touched from all
rows stored for those days, each transaction once. A transaction therefore
counts however late it arrives, and a copy never does, in whichever batch it
lands. No state is kept between batches but these two stored tables.

Published totals add up the newest totals of every arrival day. A retried
batch replaces its own folders, so it changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import staging
from ledgerline.streaming.facts import read_feed

# Stands for a missing arrival time, which is an arrival day of its own.
UNKNOWN_DAY = "9999-12-31"

ROW_COLUMNS = ("arrival_day", "transaction_id", "account_id", "transaction_date",
               "debit_credit_indicator", "amount", "signed_amount")
SUMS = ("credit_amount", "debit_amount", "net_amount", "transaction_count")


def daily_totals(rows: DataFrame) -> DataFrame:
    """Totals per arrival day, account and business day; copies count once."""
    ind = F.col("debit_credit_indicator")
    zero = F.lit(0).cast("decimal(18,2)")
    return rows.select(*ROW_COLUMNS).distinct().groupBy(
        "arrival_day", "account_id", "transaction_date").agg(
        F.sum(F.when(ind == "CREDIT", F.col("amount")).otherwise(zero)).alias("credit_amount"),
        F.sum(F.when(ind == "DEBIT", F.col("amount")).otherwise(zero)).alias("debit_amount"),
        F.sum("signed_amount").alias("net_amount"),
        F.count(F.lit(1)).alias("transaction_count"))


def start_daily_account_flows(spark: SparkSession, landing_dir: str, target_dir: str,
                              trigger: str | None = None,
                              files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps ``rows`` and ``totals`` under ``target_dir``.
    Without ``trigger`` it processes what has landed and stops."""
    rows_dir, totals_dir = (os.path.join(target_dir, name) for name in ("rows", "totals"))
    feed = (staging.stg_account_transaction(
                read_feed(spark, landing_dir, "account_transaction", files_per_trigger))
            .withColumn("arrival_day", F.coalesce(F.to_date("created_ts"),
                                                  F.lit(UNKNOWN_DAY).cast("date")))
            .select(*ROW_COLUMNS))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = f"batch_id={batch_id}"
        # Sorted by arrival day, so that a later batch reads only files of its days.
        (batch.repartitionByRange("arrival_day", "transaction_id")
         .sortWithinPartitions("arrival_day")
         .write.mode("overwrite").parquet(os.path.join(rows_dir, folder)))
        touched = session.read.parquet(os.path.join(rows_dir, folder)).select("arrival_day")
        first, last = touched.agg(F.min("arrival_day"), F.max("arrival_day")).first()
        if first is None:
            return
        stored = (session.read.parquet(rows_dir)
                  .where((F.col("batch_id") <= batch_id)
                         & F.col("arrival_day").between(F.lit(first), F.lit(last)))
                  .join(F.broadcast(touched.distinct()), "arrival_day", "left_semi"))
        daily_totals(stored).write.mode("overwrite").parquet(os.path.join(totals_dir, folder))

    writer = (feed.writeStream.foreachBatch(add_batch).queryName("daily_account_flows")
              .option("checkpointLocation", os.path.join(target_dir, "_checkpoints")))
    writer = (writer.trigger(availableNow=True) if trigger is None
              else writer.trigger(processingTime=trigger))
    return writer.start()


def daily_account_flows(spark: SparkSession, target_dir: str) -> DataFrame:
    """Current totals per account and day."""
    totals = spark.read.parquet(os.path.join(target_dir, "totals"))
    newest = totals.groupBy("arrival_day").agg(F.max("batch_id").alias("batch_id"))
    current = totals.join(newest, ["arrival_day", "batch_id"], "left_semi")
    return current.groupBy("account_id", "transaction_date").agg(
        *[F.sum(c).cast("bigint" if c == "transaction_count" else "decimal(28,2)").alias(c)
          for c in SUMS])


def stream_daily_account_flows(spark: SparkSession, landing_dir: str,
                               target_dir: str) -> DataFrame:
    """Process every landed transaction extract (resuming from the checkpoint
    under ``target_dir``) and return the daily totals."""
    base = os.path.join(target_dir, "daily_flows")
    start_daily_account_flows(spark, landing_dir, base).awaitTermination()
    return daily_account_flows(spark, base)
