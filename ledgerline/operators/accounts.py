"""Account enrichment: the intermediate account view and the account dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.classify import activity_status
from ledgerline.functions.dates import as_date, days_between, months_between
from ledgerline.functions.logic import flag

ACCOUNT_METRIC_COLUMNS = (
    "account_age_days", "account_age_months", "open_account_flag",
    "negative_balance_flag", "overdraft_limit_exceeded_flag",
    "joint_account_flag", "days_since_last_activity", "account_activity_status",
)

INT_ACCOUNT_COLUMNS = (
    "account_id", "account_number", "product_id", "product_code",
    "product_name", "product_category", "product_type",
    "interest_bearing_flag", "secured_flag", "product_active_flag",
    "branch_id", "branch_name", "account_status", "open_date", "close_date",
    "current_balance", "available_balance", "interest_rate",
    "overdraft_limit", "last_activity_date", "statement_cycle",
    "total_customer_count", "active_customer_count",
    "active_ownership_percentage", "earliest_relationship_start_date",
    "latest_relationship_start_date", "account_age_days",
    "account_age_months", "open_account_flag", "negative_balance_flag",
    "overdraft_limit_exceeded_flag", "joint_account_flag",
    "days_since_last_activity", "account_activity_status",
    "account_created_ts", "account_updated_ts",
)

DIM_ACCOUNT_COLUMNS = (
    "account_id", "account_number", "product_id", "product_code",
    "product_name", "product_category", "product_type",
    "interest_bearing_flag", "secured_flag", "product_active_flag",
    "branch_id", "branch_name", "account_status", "open_date", "close_date",
    "interest_rate", "overdraft_limit", "statement_cycle",
    "total_customer_count", "active_customer_count",
    "active_ownership_percentage", "joint_account_flag", "account_age_days",
    "account_age_months", "open_account_flag", "negative_balance_flag",
    "overdraft_limit_exceeded_flag", "last_activity_date",
    "days_since_last_activity", "account_activity_status",
    "account_created_ts", "account_updated_ts",
)


def account_age(accounts: DataFrame, as_of) -> DataFrame:
    """Days and calendar months from opening to closing, or to ``as_of``
    while open."""
    end = F.coalesce(F.col("close_date"), as_date(as_of))
    return accounts.withColumns({
        "account_age_days": days_between(F.col("open_date"), end),
        "account_age_months": months_between(F.col("open_date"), end),
    })


def account_flags(accounts: DataFrame) -> DataFrame:
    """Open, negative balance, overdraft exceeded and joint (more than one
    active customer, signers included) flags; false when unknown."""
    balance = F.col("current_balance")
    limit = F.col("overdraft_limit")
    return accounts.withColumns({
        "open_account_flag": flag(F.col("close_date").isNull()),
        "negative_balance_flag": flag(balance < 0),
        "overdraft_limit_exceeded_flag": flag(limit.isNotNull() & (balance < -limit)),
        "joint_account_flag": flag(F.col("active_customer_count") > 1),
    })


def account_activity(accounts: DataFrame, as_of) -> DataFrame:
    """Days since the last activity (negative for future dates) and its band."""
    return (accounts
            .withColumn("days_since_last_activity",
                        days_between(F.col("last_activity_date"), as_date(as_of)))
            .withColumn("account_activity_status",
                        activity_status(F.col("days_since_last_activity"))))


def with_account_metrics(accounts: DataFrame, as_of) -> DataFrame:
    """Add age, open, balance, overdraft, joint and activity indicators.

    Needs the staged account columns and ``active_customer_count``.
    """
    return account_activity(account_flags(account_age(accounts, as_of)), as_of)


def account_metrics(account_stg: DataFrame, rel_summary: DataFrame, as_of) -> DataFrame:
    """Per staged account, the derived indicators (accounts without any
    relationship count 0 active customers)."""
    counts = rel_summary.select("account_id", "active_customer_count")
    joined = (account_stg.join(counts, "account_id", "left")
              .withColumn("active_customer_count",
                          F.coalesce(F.col("active_customer_count"), F.lit(0)).cast("bigint")))
    return with_account_metrics(joined, as_of).select("account_id", *ACCOUNT_METRIC_COLUMNS)


def product_attributes(product_stg: DataFrame) -> DataFrame:
    return product_stg.select(
        "product_id", "product_code", "product_name", "product_category",
        "product_type", "interest_bearing_flag", "secured_flag",
        F.col("active_flag").alias("product_active_flag"))


def with_account_dimensions(rows: DataFrame, product_stg: DataFrame,
                            branch_stg: DataFrame, product_columns=None,
                            branch_columns=("branch_name",)) -> DataFrame:
    """Keep rows whose ``product_id`` and ``branch_id`` exist, adding product
    and branch attributes.

    Product and branch are small reference tables joined last, after any join
    to a larger table, so the planner can broadcast each by its measured size
    (falling back to a shuffle join above the threshold) and the large side is
    never shuffled for them.
    """
    product = product_attributes(product_stg)
    if product_columns is not None:
        product = product.select("product_id", *product_columns)
    branch = branch_stg.select("branch_id", *branch_columns)
    return rows.join(product, "product_id", "inner").join(branch, "branch_id", "inner")


def account_dimension_keys(account_stg: DataFrame, product_stg: DataFrame,
                           branch_stg: DataFrame) -> DataFrame:
    """Accounts whose product and home branch exist, with their attributes."""
    return with_account_dimensions(account_stg, product_stg, branch_stg)


def int_account(account_stg: DataFrame, product_stg: DataFrame,
                branch_stg: DataFrame, rel_summary: DataFrame, as_of) -> DataFrame:
    """The 36-column intermediate account view."""
    accounts = account_dimension_keys(account_stg, product_stg, branch_stg)
    joined = (
        accounts.join(rel_summary, "account_id", "left")
        .withColumns({
            "total_customer_count": F.coalesce(F.col("total_customer_count"), F.lit(0)).cast("bigint"),
            "active_customer_count": F.coalesce(F.col("active_customer_count"), F.lit(0)).cast("bigint"),
            "active_ownership_percentage": F.coalesce(
                F.col("active_ownership_percentage"), F.lit(0)).cast("decimal(15,2)"),
        })
        .withColumnsRenamed({"created_ts": "account_created_ts",
                             "updated_ts": "account_updated_ts"})
    )
    return with_account_metrics(joined, as_of).select(*INT_ACCOUNT_COLUMNS)


def dim_account(int_account_df: DataFrame) -> DataFrame:
    """The account dimension: flags and counts, without balances and
    relationship start dates."""
    return int_account_df.select(*DIM_ACCOUNT_COLUMNS)
