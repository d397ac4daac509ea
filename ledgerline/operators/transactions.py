"""Transaction enrichment: the intermediate transaction view and the fact.

Transactions are the largest table and one account may carry a large share of
them. The joins to accounts are keyed on account_id; with adaptive execution a
skewed account partition is split across tasks, and the dimension side is
broadcast only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.classify import EXCEPTION_STATUSES, transaction_category
from ledgerline.functions.logic import flag
from ledgerline.operators.accounts import with_account_dimensions

FCT_TRANSACTION_COLUMNS = (
    "transaction_id", "account_id", "product_id", "account_branch_id",
    "transaction_branch_id", "transaction_date", "posted_ts",
    "transaction_month", "transaction_quarter", "transaction_year",
    "transaction_month_number", "transaction_day_name", "weekend_flag",
    "transaction_type", "transaction_category", "transaction_channel",
    "debit_credit_indicator", "transaction_status", "amount", "signed_amount",
    "credit_amount", "debit_amount", "credit_transaction_count",
    "debit_transaction_count", "transaction_description", "merchant_name",
    "reference_number", "posted_flag", "exception_transaction_flag",
    "fee_transaction_flag", "transaction_created_ts",
)

INT_TRANSACTION_COLUMNS = (
    "transaction_id", "account_id", "account_number", "product_id",
    "account_branch_id", "account_status", "account_open_date",
    "account_close_date", "current_balance", "available_balance",
    "account_interest_rate", "overdraft_limit", "last_activity_date",
    "statement_cycle", "product_code", "product_name", "product_category",
    "product_type", "interest_bearing_flag", "product_active_flag",
    "account_branch_code", "account_branch_name", "transaction_date",
    "posted_ts", "transaction_type", "transaction_channel",
    "debit_credit_indicator", "amount", "signed_amount",
    "transaction_description", "merchant_name", "transaction_branch_id",
    "reference_number", "transaction_status", "transaction_branch_code",
    "transaction_branch_name", "transaction_month", "transaction_quarter",
    "transaction_year", "transaction_month_number", "transaction_day_name",
    "weekend_flag", "transaction_category", "credit_amount", "debit_amount",
    "credit_transaction_count", "debit_transaction_count", "posted_flag",
    "exception_transaction_flag", "fee_transaction_flag",
    "transaction_created_ts",
)


def transaction_calendar(txn: DataFrame) -> DataFrame:
    """First day of month and quarter, year, month number, three-letter day
    name and the Saturday-or-Sunday flag of the transaction date."""
    d = F.col("transaction_date")
    return txn.withColumns({
        "transaction_month": F.trunc(d, "month"),
        "transaction_quarter": F.trunc(d, "quarter"),
        "transaction_year": F.year(d),
        "transaction_month_number": F.month(d),
        "transaction_day_name": F.dayname(d),
        "weekend_flag": flag(F.weekday(d) >= 5),
    })


def with_transaction_category(txn: DataFrame) -> DataFrame:
    return txn.withColumn("transaction_category",
                          transaction_category(F.col("transaction_type")))


def credit_debit_measures(txn: DataFrame) -> DataFrame:
    """Credit and debit amounts and 0/1 counters chosen by the indicator; all
    0 for any other indicator."""
    ind = F.col("debit_credit_indicator")
    amount = F.col("amount")
    zero = F.lit(0).cast("decimal(18,2)")
    return txn.withColumns({
        "credit_amount": F.when(ind == "CREDIT", amount).otherwise(zero).cast("decimal(18,2)"),
        "debit_amount": F.when(ind == "DEBIT", amount).otherwise(zero).cast("decimal(18,2)"),
        "credit_transaction_count": F.when(ind == "CREDIT", 1).otherwise(0).cast("int"),
        "debit_transaction_count": F.when(ind == "DEBIT", 1).otherwise(0).cast("int"),
    })


def transaction_flags(txn: DataFrame) -> DataFrame:
    """Posted, exception and fee flags; false when unknown."""
    status = F.col("transaction_status")
    return txn.withColumns({
        "posted_flag": flag(status == "POSTED"),
        "exception_transaction_flag": flag(status.isin(*EXCEPTION_STATUSES)),
        "fee_transaction_flag": flag(F.col("transaction_type") == "FEE"),
    })


def transaction_measures(txn_stg: DataFrame) -> DataFrame:
    """Calendar, category, credit/debit measures and status flags of staged
    transactions, with the transaction's own branch as transaction_branch_id."""
    renamed = txn_stg.withColumnsRenamed({"branch_id": "transaction_branch_id",
                                          "created_ts": "transaction_created_ts"})
    return transaction_flags(credit_debit_measures(
        with_transaction_category(transaction_calendar(renamed))))


def known_accounts(account_stg: DataFrame, product_stg: DataFrame,
                   branch_stg: DataFrame) -> DataFrame:
    """(account_id, account_branch_id) of the accounts the fact admits: those
    whose product and home branch exist."""
    accounts = account_stg.select("account_id", "product_id", "branch_id")
    return (accounts.join(product_stg.select("product_id"), "product_id", "left_semi")
            .join(branch_stg.select("branch_id"), "branch_id", "left_semi")
            .select("account_id", F.col("branch_id").alias("account_branch_id")).distinct())


def fct_account_transaction(txn_stg: DataFrame, account_stg: DataFrame,
                            product_stg: DataFrame, branch_stg: DataFrame) -> DataFrame:
    """The transaction fact: transactions of accounts whose product and home
    branch exist, repeated deliveries kept."""
    accounts = account_stg.select("account_id", "product_id", "branch_id")
    joined = transaction_measures(txn_stg).join(accounts, "account_id", "inner")
    return (with_account_dimensions(joined, product_stg, branch_stg, product_columns=(),
                                    branch_columns=())
            .withColumnRenamed("branch_id", "account_branch_id")
            .select(*FCT_TRANSACTION_COLUMNS))


def int_account_transaction(txn_stg: DataFrame, account_stg: DataFrame,
                            product_stg: DataFrame, branch_stg: DataFrame) -> DataFrame:
    """The 51-column intermediate view: the fact plus current account and
    product attributes and both branch roles."""
    accounts = account_stg.select(
        "account_id", "account_number", "product_id", "branch_id", "account_status",
        F.col("open_date").alias("account_open_date"),
        F.col("close_date").alias("account_close_date"),
        "current_balance", "available_balance",
        F.col("interest_rate").alias("account_interest_rate"),
        "overdraft_limit", "last_activity_date", "statement_cycle")
    txn_branch = branch_stg.select(
        F.col("branch_id").alias("transaction_branch_id"),
        F.col("branch_id").alias("transaction_branch_code"),
        F.col("branch_name").alias("transaction_branch_name"))
    joined = transaction_measures(txn_stg).join(accounts, "account_id", "inner")
    return (with_account_dimensions(
                joined, product_stg, branch_stg,
                product_columns=("product_code", "product_name", "product_category",
                                 "product_type", "interest_bearing_flag", "product_active_flag"))
            .withColumns({"account_branch_id": F.col("branch_id"),
                          "account_branch_code": F.col("branch_id"),
                          "account_branch_name": F.col("branch_name")})
            .join(txn_branch, "transaction_branch_id", "left")
            .select(*INT_TRANSACTION_COLUMNS))
