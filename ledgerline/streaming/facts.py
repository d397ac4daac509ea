"""Streaming maintenance of the transaction and loan payment facts.

The feed's extract files are read as a file stream in arrival order (one or a
few files per micro-batch), enriched against static lookups of accounts,
products, branches, loans and customers, and appended to the stored fact
through Spark's file sink. The sink's commit log and the checkpoint make the
output exactly once: a stopped query restarted from its checkpoint neither
loses nor repeats rows. Repeated deliveries stay repeated, as in the batch
fact; rows that arrive long after their business date are simply appended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.operators import payments, staging, transactions
from ledgerline.sources.declared import TABLES
from ledgerline.sources.loading import extract_pattern
from ledgerline.sources.tables import RawTables


# Extract files per micro-batch for the fact streams: bounded so a backlog is
# worked off in several commits, large enough that many small files do not
# each cost a commit. Appends do not depend on the order within a batch.
FACT_FILES_PER_TRIGGER = 64

# Backfills and copies that keep their times land with old modification times;
# the file source would skip those older than this.
MAX_FILE_AGE = "36500d"


def read_feed(spark: SparkSession, landing_dir: str, table: str,
              max_files_per_trigger: int | None = FACT_FILES_PER_TRIGGER) -> DataFrame:
    """A table's extract files as a stream with the declared schema; each
    micro-batch takes up to ``max_files_per_trigger`` new files (all that
    have landed when None)."""
    reader = spark.readStream.schema(TABLES[table].schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(extract_pattern(landing_dir, table))


def _start(df: DataFrame, sink_dir: str, checkpoint_dir: str, partition: str,
           trigger: str | None, name: str) -> StreamingQuery:
    # Each task sorts its rows by the partition column to write them. Adaptive execution
    # splits large partitions first, so that no task sorts a whole landed file.
    writer = (df.hint("rebalance", partition).writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .partitionBy(partition).queryName(name))
    writer = (writer.trigger(availableNow=True) if trigger is None
              else writer.trigger(processingTime=trigger))
    return writer.start()


def transaction_fact_stream(spark: SparkSession, landing_dir: str, lookup_dir: str,
                            files_per_trigger: int | None = FACT_FILES_PER_TRIGGER) -> DataFrame:
    """The streaming transaction fact: staged feed rows of known accounts."""
    raw = RawTables(spark, lookup_dir)
    feed = staging.stg_account_transaction(read_feed(
        spark, landing_dir, "account_transaction", files_per_trigger))
    return transactions.fct_account_transaction(
        feed, staging.stg_account(raw.account), staging.stg_product(raw.product),
        staging.stg_branch(raw.branch))


def payment_fact_stream(spark: SparkSession, landing_dir: str, lookup_dir: str,
                        as_of=DEFAULT_AS_OF,
                        files_per_trigger: int | None = FACT_FILES_PER_TRIGGER) -> DataFrame:
    """The streaming payment fact: staged payments of fully known loans."""
    raw = RawTables(spark, lookup_dir)
    feed = staging.stg_loan_payment(read_feed(
        spark, landing_dir, "loan_payment", files_per_trigger))
    return payments.fct_loan_payment(
        feed, staging.stg_loan(raw.loan), staging.stg_customer(raw.customer),
        staging.stg_product(raw.product), staging.stg_branch(raw.branch), as_of)


def start_transaction_facts(spark: SparkSession, landing_dir: str, lookup_dir: str,
                            sink_dir: str, checkpoint_dir: str,
                            trigger: str | None = None,
                            files_per_trigger: int | None = FACT_FILES_PER_TRIGGER
                            ) -> StreamingQuery:
    """Start maintaining the stored transaction fact (partitioned by year).
    Without ``trigger`` the query processes what has landed and stops."""
    return _start(transaction_fact_stream(spark, landing_dir, lookup_dir, files_per_trigger), sink_dir,
                  checkpoint_dir, "transaction_year", trigger, "transaction_facts")


def start_payment_facts(spark: SparkSession, landing_dir: str, lookup_dir: str,
                        sink_dir: str, checkpoint_dir: str, as_of=DEFAULT_AS_OF,
                        trigger: str | None = None,
                        files_per_trigger: int | None = FACT_FILES_PER_TRIGGER) -> StreamingQuery:
    return _start(payment_fact_stream(spark, landing_dir, lookup_dir, as_of, files_per_trigger), sink_dir,
                  checkpoint_dir, "scheduled_payment_year", trigger, "payment_facts")


def read_fact(spark: SparkSession, sink_dir: str, columns) -> DataFrame:
    """The stored fact as committed by the file sink, in published order."""
    return spark.read.parquet(sink_dir).select(*columns)


def stream_transaction_facts(spark: SparkSession, landing_dir: str, lookup_dir: str,
                             target_dir: str,
                             files_per_trigger: int | None = FACT_FILES_PER_TRIGGER) -> DataFrame:
    """Process every landed transaction extract into the fact stored under
    ``target_dir`` (resuming from its checkpoint) and return the fact."""
    sink = os.path.join(target_dir, "fct_account_transaction")
    start_transaction_facts(spark, landing_dir, lookup_dir, sink,
                            os.path.join(target_dir, "_checkpoints", "transaction_facts"),
                            files_per_trigger=files_per_trigger).awaitTermination()
    return read_fact(spark, sink, transactions.FCT_TRANSACTION_COLUMNS)


def stream_payment_facts(spark: SparkSession, landing_dir: str, lookup_dir: str,
                         target_dir: str, as_of=DEFAULT_AS_OF,
                         files_per_trigger: int | None = FACT_FILES_PER_TRIGGER) -> DataFrame:
    sink = os.path.join(target_dir, "fct_loan_payment")
    start_payment_facts(spark, landing_dir, lookup_dir, sink,
                        os.path.join(target_dir, "_checkpoints", "payment_facts"), as_of,
                        files_per_trigger=files_per_trigger).awaitTermination()
    return read_fact(spark, sink, payments.FCT_PAYMENT_COLUMNS)
