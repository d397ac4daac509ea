"""Balances over time: statements, average balances, and changes the ledger doesn't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF, as_date
from ledgerline.functions.logic import clean_code, nz, trim_spaces

MONEY = "decimal(28,2)"


def statement_end(day: F.Column, cycle: F.Column) -> F.Column:
    """The first statement day on or after ``day``: day 01 to 28 of the month
    as the cycle says, or the last of the month for any other cycle."""
    cycle = trim_spaces(cycle)
    on = F.when(cycle.rlike("^(0[1-9]|1[0-9]|2[0-8])$"), cycle).try_cast("int")
    this_month = F.date_add(F.trunc(day, "month"), on - 1)
    return (F.when(on.isNull(), F.last_day(day))
            .when(this_month >= day, this_month)
            .otherwise(F.add_months(this_month, 1)))


def account_statements(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """One statement per account and period with posted transactions.

    The latest statement closes at the account's current balance, and each one
    opens where the one before closed. Transactions are summed to days before
    they meet the accounts, so a busy account is a few thousand rows there.
    """
    posted = (transactions.where(clean_code(F.col("transaction_status")) == "POSTED")
              .select("transaction_id", "account_id", "transaction_date", "signed_amount")
              .distinct())
    amount = F.col("signed_amount")
    days = posted.groupBy("account_id", "transaction_date").agg(
        F.sum(F.when(amount > 0, amount)).alias("credit"),
        F.sum(F.when(amount < 0, -amount)).alias("debit"),
        F.count(F.lit(1)).alias("transactions"))
    periods = (
        days.join(accounts.select("account_id", "statement_cycle", "current_balance"), "account_id")
        .withColumn("period_end", statement_end(F.col("transaction_date"), F.col("statement_cycle")))
        .groupBy("account_id", "period_end", "current_balance").agg(
            nz(F.sum("credit")).cast(MONEY).alias("credit_amount"),
            nz(F.sum("debit")).cast(MONEY).alias("debit_amount"),
            F.sum("transactions").alias("transaction_count")))
    later = (Window.partitionBy("account_id").orderBy(F.desc("period_end"))
             .rowsBetween(Window.unboundedPreceding, -1))
    net = F.col("credit_amount") - F.col("debit_amount")
    closing = F.col("current_balance") - nz(F.sum(net).over(later))
    return (periods.withColumn("closing", closing.cast(MONEY))
            .select("account_id", "period_end",
                    (F.col("closing") - net).cast(MONEY).alias("opening_balance"),
                    "credit_amount", "debit_amount",
                    F.col("closing").alias("closing_balance"), "transaction_count"))


def average_deposit_balances(snapshots: DataFrame, accounts: DataFrame, products: DataFrame,
                             branches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Average daily and closing balances per month, product and branch.

    A balance holds from its snapshot to the day before the account's next one,
    its closing day or ``as_of``. Such a span is split by month, not by day, and
    weighs as many days as it covers.
    """
    as_of = as_date(as_of)
    known = (accounts.join(products, "product_id", "left_semi")
             .join(branches, "branch_id", "left_semi")
             .select("account_id", "product_id", "branch_id", "close_date"))
    in_time = Window.partitionBy("account_id").orderBy(
        "snapshot_date", "created_ts", "balance_snapshot_id")
    spans = (
        snapshots.where(F.col("current_balance").isNotNull() & (F.col("snapshot_date") <= as_of))
        .withColumn("next_date", F.lead("snapshot_date").over(in_time))
        .join(known, "account_id")
        .withColumn("until", F.least(F.date_sub("next_date", 1), "close_date", as_of))
        # A snapshot replaced on its own day ends before it starts, and goes here.
        .where(F.col("until") >= F.col("snapshot_date"))
        .withColumn("balance_month", F.explode(F.sequence(
            F.trunc("snapshot_date", "month"), F.trunc("until", "month"),
            F.expr("interval 1 month")))))
    month_end = F.least(F.last_day("balance_month"), as_of)
    covered = F.datediff(F.least("until", month_end),
                         F.greatest("snapshot_date", "balance_month")) + 1
    monthly = spans.groupBy("balance_month", "product_id", "branch_id", "account_id").agg(
        F.sum(F.col("current_balance") * covered).alias("balance_days"),
        F.sum(F.when(F.col("until") >= month_end, F.col("current_balance"))).alias("closing"))
    average = F.sum("balance_days").cast(MONEY) / F.dayofmonth(month_end)
    return monthly.groupBy("balance_month", "product_id", "branch_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.round(average, 2).cast(MONEY).alias("average_balance"),
        nz(F.sum("closing")).cast(MONEY).alias("closing_balance"))


def snapshot_balance_breaks(snapshots: DataFrame, transactions: DataFrame) -> DataFrame:
    """Balance changes between two snapshots that posted transactions don't add up to.

    Transactions are summed to days, and a day's sum and snapshot become one row. A running
    total in time order then gives what was posted between any snapshot and the one before,
    however far apart, without a join over ranges of dates.
    """
    posted = (transactions.where(clean_code(F.col("transaction_status")) == "POSTED")
              .select("transaction_id", "account_id", "transaction_date", "signed_amount")
              .distinct()
              .groupBy("account_id", F.col("transaction_date").alias("day"))
              .agg(F.sum("signed_amount").cast(MONEY).alias("posted")))
    latest = F.max(F.struct("created_ts", "balance_snapshot_id", "current_balance"))
    balances = (snapshots.where(F.col("current_balance").isNotNull())
                .groupBy("account_id", F.col("snapshot_date").alias("day"))
                .agg(latest["current_balance"].cast(MONEY).alias("balance")))
    none = F.lit(None).cast(MONEY)
    days = (posted.withColumn("balance", none)
            .unionByName(balances.withColumn("posted", none))
            .groupBy("account_id", "day")
            .agg(F.max("posted").alias("posted"), F.max("balance").alias("balance")))
    in_time = Window.partitionBy("account_id").orderBy("day")
    before = lambda name: F.lag(name).over(in_time)
    change, posted_between = F.col("balance") - before("balance"), F.col("total") - before("total")
    return (days.withColumn("total", nz(F.sum("posted").over(in_time)))
            .where(F.col("balance").isNotNull())
            .select("account_id", F.col("day").alias("snapshot_date"),
                    before("day").alias("previous_snapshot_date"),
                    change.cast(MONEY).alias("balance_change"),
                    posted_between.cast(MONEY).alias("posted_amount"),
                    (change - posted_between).cast(MONEY).alias("unexplained_amount"))
            .where(F.col("unexplained_amount") != 0))
