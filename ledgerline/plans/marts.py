"""Building, storing and exporting the five marts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.plans.concurrent import run_together
from ledgerline.plans.warehouse import BankWarehouse
from ledgerline.session import run_dir

# Stored facts are partitioned by year so date-bounded reads prune files.
MART_PARTITIONS = {
    "fct_account_transaction": "transaction_year",
    "fct_loan_payment": "scheduled_payment_year",
}


def write_marts(wh: BankWarehouse, target_dir: str) -> dict[str, int]:
    """Store every mart under ``target_dir/<mart>``, replacing earlier
    contents, and return row counts observed while writing."""
    wh.publish_views()

    def store(name: str, df: DataFrame):
        def job() -> int:
            obs = Observation()
            rows = df
            if name in MART_PARTITIONS:
                # Rebalance by the partition column: adaptive execution splits
                # large years and merges small ones, so each year folder gets
                # files of the advisory size instead of one file per task.
                rows = rows.hint("rebalance", MART_PARTITIONS[name])
            # Counted after the shuffle: a map stage that runs again adds nothing.
            rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
            writer = rows.write.mode("overwrite")
            if name in MART_PARTITIONS:
                writer = writer.partitionBy(MART_PARTITIONS[name])
            writer.parquet(os.path.join(target_dir, name))
            return obs.get["rows"]
        return job

    return run_together({name: store(name, df) for name, df in wh.marts().items()})


def read_mart(spark: SparkSession, target_dir: str, name: str, columns) -> DataFrame:
    """A stored mart in its published column order."""
    return spark.read.parquet(os.path.join(target_dir, name)).select(*columns)


def build_marts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                target_dir: str | None = None) -> DataFrame:
    """Build the five marts with one ``as_of`` and store them; one row per
    mart with its row count. Staged and intermediate models are exposed as
    temporary views, not stored."""
    target = target_dir or run_dir(spark, "marts")
    counts = write_marts(BankWarehouse(spark, data_dir, as_of), target)
    return spark.createDataFrame(list(counts.items()), "mart_name string, row_count bigint")


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns as CSV text: decimals in plain notation (never exponent form);
    other types are formatted by the writer options."""
    return df.select(*[
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType)
        else F.col(f.name) for f in df.schema.fields])


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a folder of UTF-8 CSV files with a header line; dates
    as yyyy-MM-dd, timestamps to the second, NULL as an empty field, text
    kept exactly (the writer would otherwise trim outer spaces). Returns the
    number of data rows, counted while writing."""
    obs = Observation()
    (csv_ready(df).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return obs.get["rows"]


def export_mart_csv(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    target_dir: str | None = None) -> DataFrame:
    """Export each mart as a CSV folder named after it; rows written per
    mart."""
    target = target_dir or run_dir(spark, "mart_csv")
    wh = BankWarehouse(spark, data_dir, as_of)
    written = run_together({
        name: (lambda df=df, name=name: export_csv(df, os.path.join(target, name)))
        for name, df in wh.marts().items()})
    return spark.createDataFrame(list(written.items()), "mart_name string, rows_written bigint")
