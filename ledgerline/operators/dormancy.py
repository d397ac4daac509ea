"""Accounts that come back to life."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.logic import clean_code, nz

QUIET_DAYS = 180
FIRST_DAYS = 30
BANK_TYPES = ("FEE", "INTEREST")
MONEY = "decimal(28,2)"


def account_reactivations(transactions: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Days on which an account is used again after more than ``quiet_days`` without use,
    with what moves in the 30 days from then on.

    Fees and interest, which the bank books itself, are no use of an account. Use is summed
    to days first, so that the windows over an account's time hold a row a day at most.
    """
    code = lambda name: clean_code(F.col(name))
    used = (transactions
            .where((code("transaction_status") == "POSTED")
                   & ~code("transaction_type").isin(*BANK_TYPES))
            .select("transaction_id", "account_id", "transaction_date", "amount",
                    code("debit_credit_indicator").alias("direction")).distinct())
    moved = lambda direction: nz(F.sum(F.when(F.col("direction") == direction, F.col("amount"))))
    days = used.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), moved("CREDIT").alias("credit"),
        moved("DEBIT").alias("debit"))
    in_time = Window.partitionBy("account_id").orderBy("transaction_date")
    first_days = (Window.partitionBy("account_id").orderBy(F.unix_date("transaction_date"))
                  .rangeBetween(0, FIRST_DAYS - 1))
    return (days.select(
        "account_id", F.col("transaction_date").alias("reactivation_date"),
        F.lag("transaction_date").over(in_time).alias("previous_activity_date"),
        F.sum("transactions").over(first_days).alias("transaction_count"),
        F.sum("credit").over(first_days).cast(MONEY).alias("credit_amount"),
        F.sum("debit").over(first_days).cast(MONEY).alias("debit_amount"))
        .withColumn("quiet_days", F.datediff("reactivation_date", "previous_activity_date"))
        .where(F.col("quiet_days") > quiet_days)
        .select("account_id", "reactivation_date", "previous_activity_date", "quiet_days",
                "transaction_count", "credit_amount", "debit_amount"))
