"""The customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.classify import age_group
from ledgerline.functions.dates import as_date, days_between, months_between, years_between
from ledgerline.functions.logic import flag
from ledgerline.operators.loans import customer_name

DIM_CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "customer_name", "email",
    "phone_number", "date_of_birth", "created_date", "branch_id",
    "branch_name", "customer_status", "total_account_count",
    "active_account_count", "total_ownership_percentage",
    "first_relationship_date", "latest_relationship_date",
    "latest_relationship_end_date", "customer_age", "customer_tenure_days",
    "customer_tenure_months", "age_group", "multi_account_customer_flag",
    "active_customer_flag",
)


def customer_age(customers: DataFrame, as_of) -> DataFrame:
    """Calendar years from birth to ``as_of`` and the age band (UNKNOWN
    without a birth date)."""
    return (customers
            .withColumn("customer_age", years_between(F.to_date("date_of_birth"), as_date(as_of)))
            .withColumn("age_group", age_group(F.col("customer_age"))))


def customer_tenure(customers: DataFrame, as_of) -> DataFrame:
    created = F.col("created_date")
    return customers.withColumns({
        "customer_tenure_days": days_between(created, as_date(as_of)),
        "customer_tenure_months": months_between(created, as_date(as_of)),
    })


def customer_flags(customers: DataFrame) -> DataFrame:
    """Multi-account (more than one flagged-active account) and active (status
    exactly ACTIVE) flags."""
    return customers.withColumns({
        "multi_account_customer_flag": flag(F.col("active_account_count") > 1),
        "active_customer_flag": flag(F.col("customer_status") == "ACTIVE"),
    })


def dim_customer(customer_stg: DataFrame, branch_stg: DataFrame,
                 rel_summary: DataFrame, as_of) -> DataFrame:
    """Every staged customer with home branch, relationship summary, name,
    age band, tenure and flags. Customers with an unknown or missing branch
    are kept with a NULL branch name."""
    branches = branch_stg.select("branch_id", "branch_name")
    joined = (
        customer_stg
        .join(branches, "branch_id", "left")
        .join(rel_summary, "customer_id", "left")
        .withColumns({
            "total_account_count": F.coalesce(F.col("total_account_count"), F.lit(0)).cast("bigint"),
            "active_account_count": F.coalesce(F.col("active_account_count"), F.lit(0)).cast("bigint"),
            "total_ownership_percentage": F.coalesce(
                F.col("total_ownership_percentage"), F.lit(0)).cast("decimal(15,2)"),
            "customer_name": customer_name(F.col("first_name"), F.col("last_name")),
        }))
    return (customer_flags(customer_tenure(customer_age(joined, as_of), as_of))
            .select(*DIM_CUSTOMER_COLUMNS))
