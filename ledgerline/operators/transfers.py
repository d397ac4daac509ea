"""Transfers between accounts of the same customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.logic import clean_code
from ledgerline.session import stored

DAYS = 3


def possible_transfers(transactions: DataFrame, relationships: DataFrame, days: int = DAYS
                       ) -> DataFrame:
    """Debits with the credits that can be their other side: the same amount, in another
    account of someone who has both, on the same day or up to ``days`` later.

    Each credit is looked for on each of these days, so the two meet by customer, amount
    and date. The busiest account meets its customers' other accounts only.
    """
    posted = (transactions.where(clean_code(F.col("transaction_status")) == "POSTED")
              .select("transaction_id", "account_id", "transaction_date", "signed_amount").distinct()
              .join(relationships.select("account_id", "customer_id").distinct(), "account_id"))

    def side(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("customer_id", F.abs("signed_amount").alias("amount"),
                           F.col("transaction_id").alias(f"{name}_transaction_id"),
                           F.col("account_id").alias(f"{name}_account_id"),
                           F.col("transaction_date").alias(f"{name}_date"))

    debits = side("debit", posted.where("signed_amount < 0"))
    credits = side("credit", posted.where("signed_amount > 0")).select(
        "*", F.explode(F.sequence(F.date_sub("credit_date", days), "credit_date"))
        .alias("debit_date"))
    return (debits.join(credits, ["customer_id", "amount", "debit_date"])
            .where("debit_account_id != credit_account_id")
            .select("debit_transaction_id", "credit_transaction_id", "debit_account_id",
                    "credit_account_id", F.col("amount").cast("decimal(18,2)").alias("amount"),
                    F.datediff("credit_date", "debit_date").alias("days_apart")).distinct())


def matched_transfers(transactions: DataFrame, relationships: DataFrame) -> DataFrame:
    """Each debit with the credit it arrived as; no transaction is in two pairs.

    Pairs are taken by fewest days apart, then smallest debit id, then smallest credit id,
    and one is skipped if either side is taken. Instead of one by one in that order, each
    pass takes every pair that comes first for both of its sides, which gives the same
    result; a later pass only sees what competed with these.
    """
    order = F.struct("days_apart", "debit_transaction_id", "credit_transaction_id")
    left, taken = possible_transfers(transactions, relationships), []
    while True:
        first = lambda side: order == F.min(order).over(Window.partitionBy(f"{side}_transaction_id"))
        left = stored(left.withColumn("first", first("debit") & first("credit")), "transfers")
        taken.append(left.where("first").drop("first"))
        if left.where("not first").isEmpty():
            return reduce(DataFrame.union, taken)
        left = left.where("not first").drop("first")
        for side in ("debit_transaction_id", "credit_transaction_id"):
            left = left.join(taken[-1].select(side), side, "left_anti")
        left = left.select(*taken[-1].columns)
