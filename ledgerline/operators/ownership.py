"""Reports that follow accounts to the customers who own them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF, as_date
from ledgerline.functions.logic import clean_code, nz
from ledgerline.operators.components import connected_components

OWNER_TYPES = ("PRIMARY_OWNER", "JOINT_OWNER", "TRUSTEE")
CASH_TYPES = ("DEPOSIT", "WITHDRAWAL", "ATM")
CASH_CHANNELS = ("BRANCH", "ATM")
MONEY = "decimal(28,2)"


def owned_cash_days(transactions: DataFrame, relationships: DataFrame) -> DataFrame:
    """Each customer's cash in and cash out per day.

    Cash counts in full for everyone who owned the account on that day.
    Transactions are summed per account and day before they meet the owners.
    """
    code = lambda name: clean_code(F.col(name))
    cash = (transactions
            .where((code("transaction_status") == "POSTED")
                   & code("transaction_type").isin(*CASH_TYPES)
                   & code("transaction_channel").isin(*CASH_CHANNELS))
            .select("transaction_id", "account_id", "transaction_date",
                    code("debit_credit_indicator").alias("direction"), "amount")
            .where(F.col("direction").isin("CREDIT", "DEBIT")).distinct()
            .groupBy("account_id", "transaction_date", "direction")
            .agg(F.sum("amount").alias("cash"), F.count(F.lit(1)).alias("transactions")))
    owners = relationships.where(F.col("relationship_type").isin(*OWNER_TYPES)).select(
        "account_id", "customer_id", "relationship_start_date", "relationship_end_date")
    day, end = F.col("transaction_date"), F.col("relationship_end_date")
    owned = (cash.join(owners, "account_id")
             .where((F.col("relationship_start_date") <= day) & (end.isNull() | (end >= day)))
             .select("customer_id", *cash.columns).distinct())
    return (owned.groupBy("customer_id", "transaction_date", "direction")
            .agg(F.sum("cash").cast(MONEY).alias("cash_amount"),
                 F.sum("transactions").alias("transaction_count"),
                 F.count(F.lit(1)).alias("account_count")))


def large_cash_transactions(transactions: DataFrame, relationships: DataFrame,
                            threshold=10000) -> DataFrame:
    """Customers whose cash in or cash out of one day exceeds ``threshold``."""
    return owned_cash_days(transactions, relationships).where(F.col("cash_amount") > threshold)


def structured_cash_deposits(transactions: DataFrame, relationships: DataFrame,
                             threshold=10000) -> DataFrame:
    """Customers whose cash deposits stay within ``threshold`` each day but exceed it
    over seven days.

    Days above the threshold are reported anyway and don't count here. A window ends on
    each remaining day with deposits and covers that day and the six before it.
    """
    days = (owned_cash_days(transactions, relationships)
            .where((F.col("direction") == "CREDIT") & (F.col("cash_amount") <= threshold)))
    week = (Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date"))
            .rangeBetween(-6, 0))
    return (days.select("customer_id", F.col("transaction_date").alias("window_end"),
                        F.sum("cash_amount").over(week).cast(MONEY).alias("cash_amount"),
                        F.count(F.lit(1)).over(week).alias("day_count"),
                        F.sum("transaction_count").over(week).alias("transaction_count"))
            .where(F.col("cash_amount") > threshold))


def connected_customer_exposure(customers: DataFrame, relationships: DataFrame,
                                accounts: DataFrame, loans: DataFrame,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deposits and loans of everyone connected through jointly owned accounts.

    Each owner is linked to the account's smallest owner, not to every other, so
    links grow with the owners. All owners of an account share its group, which
    is why an account counts through that smallest owner alone.
    """
    end = F.col("relationship_end_date")
    owners = (relationships
              .where(F.col("relationship_type").isin(*OWNER_TYPES) & F.col("active_flag")
                     & (end.isNull() | (end >= as_date(as_of))))
              .select("customer_id", "account_id")
              .join(customers, "customer_id", "left_semi"))
    held = (accounts.select("account_id", "current_balance")
            .join(owners.groupBy("account_id").agg(F.min("customer_id").alias("first_owner")),
                  "account_id"))
    links = (owners.join(held, "account_id")
             .select(F.col("customer_id").alias("a"), F.col("first_owner").alias("b"))
             .where("a != b"))
    nodes = connected_components(links)
    smallest = nodes.groupBy("root").agg(F.min("node").alias("group_id"))
    joined = nodes.join(smallest, "root").select(F.col("node").alias("customer_id"), "group_id")
    members = (customers.select("customer_id").join(joined, "customer_id", "left")
               .select("customer_id", F.coalesce("group_id", "customer_id").alias("group_id")))
    deposits = held.groupBy(F.col("first_owner").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("current_balance").alias("balance"))
    borrowed = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("current_principal_balance").alias("principal"))
    groups = (members.join(deposits, "customer_id", "left").join(borrowed, "customer_id", "left")
              .groupBy("group_id").agg(
                  F.count(F.lit(1)).alias("customer_count"),
                  nz(F.sum("accounts")).alias("account_count"),
                  nz(F.sum("balance")).cast(MONEY).alias("deposit_balance"),
                  nz(F.sum("loans")).alias("loan_count"),
                  nz(F.sum("principal")).cast(MONEY).alias("outstanding_principal")))
    return members.join(groups, "group_id").select("customer_id", *groups.columns)
