"""Loan enrichment: loan metrics, the intermediate loan view and the loan
dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.classify import delinquency_bucket
from ledgerline.functions.dates import as_date, days_between, months_between
from ledgerline.functions.logic import flag, ratio
from ledgerline.operators.summaries import (PAYMENT_SUMMARY_COUNTS,
                                            PAYMENT_SUMMARY_SUMS)

LOAN_METRIC_COLUMNS = (
    "loan_age_days", "loan_age_months", "remaining_term_months",
    "principal_reduction_amount", "remaining_principal_ratio",
    "principal_paid_ratio", "interest_rate_percent", "delinquency_bucket",
    "active_loan_flag", "paid_off_flag", "charged_off_flag",
    "delinquent_flag", "matured_with_balance_flag", "late_payment_ratio",
)

PAYMENT_SUMMARY_COLUMNS = PAYMENT_SUMMARY_COUNTS + PAYMENT_SUMMARY_SUMS + (
    "first_scheduled_payment_date", "latest_scheduled_payment_date",
    "latest_actual_payment_date")

LOAN_COLUMNS = (
    "loan_status", "origination_date", "maturity_date", "original_principal",
    "current_principal_balance", "interest_rate", "term_months",
    "payment_frequency", "next_payment_date", "days_past_due",
    "collateral_type",
)

INT_LOAN_COLUMNS = (
    "loan_id", "loan_number", "customer_id", "customer_number", "first_name",
    "last_name", "customer_name", "product_id", "product_code",
    "product_name", "product_category", "product_type",
    "interest_bearing_flag", "secured_flag", "product_active_flag",
    "branch_id", "branch_name", *LOAN_COLUMNS, *PAYMENT_SUMMARY_COLUMNS,
    *LOAN_METRIC_COLUMNS, "loan_created_ts", "loan_updated_ts",
)

DIM_LOAN_COLUMNS = (
    "loan_id", "loan_number", "customer_id", "customer_number", "first_name",
    "last_name", "customer_name", "product_id", "product_code",
    "product_name", "product_category", "product_type",
    "interest_bearing_flag", "secured_flag", "product_active_flag",
    "branch_id", "branch_name", "loan_status", "origination_date",
    "maturity_date", "original_principal", "current_principal_balance",
    "interest_rate", "interest_rate_percent", "term_months",
    "remaining_term_months", "payment_frequency", "next_payment_date",
    "days_past_due", "collateral_type", "principal_reduction_amount",
    "remaining_principal_ratio", "principal_paid_ratio", "delinquency_bucket",
    *PAYMENT_SUMMARY_COLUMNS, "loan_age_days", "loan_age_months",
    "late_payment_ratio", "active_loan_flag", "paid_off_flag",
    "charged_off_flag", "delinquent_flag", "matured_with_balance_flag",
    "loan_created_ts", "loan_updated_ts",
)


def customer_name(first: F.Column, last: F.Column) -> F.Column:
    """First and last name joined by a space; NULL when either is NULL."""
    return F.concat(first, F.lit(" "), last)


def loan_age_and_term(loans: DataFrame, as_of) -> DataFrame:
    """Days and months from origination to ``as_of``; months from ``as_of``
    to maturity, negative once past."""
    as_of = as_date(as_of)
    return loans.withColumns({
        "loan_age_days": days_between(F.col("origination_date"), as_of),
        "loan_age_months": months_between(F.col("origination_date"), as_of),
        "remaining_term_months": months_between(as_of, F.col("maturity_date")),
    })


def loan_principal_metrics(loans: DataFrame) -> DataFrame:
    """Principal reduction, remaining and paid shares of the original
    principal (NULL when it is 0) and the rate as a percentage."""
    original = F.col("original_principal")
    balance = F.col("current_principal_balance")
    reduction = (original - balance).cast("decimal(18,2)")
    return loans.withColumns({
        "principal_reduction_amount": reduction,
        "remaining_principal_ratio": ratio(balance, original, 8),
        "principal_paid_ratio": ratio(reduction, original, 8),
        "interest_rate_percent": (F.col("interest_rate") * 100).cast("decimal(12,6)"),
    })


def loan_delinquency(loans: DataFrame) -> DataFrame:
    dpd = F.col("days_past_due")
    return loans.withColumns({"delinquency_bucket": delinquency_bucket(dpd),
                              "delinquent_flag": flag(dpd > 0)})


def loan_status_flags(loans: DataFrame, as_of) -> DataFrame:
    """Active, paid-off and charged-off status flags, and matured with a
    balance left."""
    status = F.col("loan_status")
    return loans.withColumns({
        "active_loan_flag": flag(status == "ACTIVE"),
        "paid_off_flag": flag(status == "PAID_OFF"),
        "charged_off_flag": flag(status == "CHARGED_OFF"),
        "matured_with_balance_flag": flag((F.col("maturity_date") < as_date(as_of))
                                          & (F.col("current_principal_balance") > 0)),
    })


def loan_late_payment_ratio(loans: DataFrame) -> DataFrame:
    """Late over scheduled payments, half up to 6 places; NULL without
    payments."""
    return loans.withColumn("late_payment_ratio", ratio(
        F.col("late_payment_count").cast("decimal(20,0)"),
        F.col("scheduled_payment_count").cast("decimal(18,4)"), 6))


def with_loan_metrics(loans: DataFrame, as_of) -> DataFrame:
    """Add the loan metrics to staged loans that carry
    ``scheduled_payment_count`` and ``late_payment_count`` (NULL without
    payments)."""
    return loan_late_payment_ratio(loan_status_flags(loan_delinquency(
        loan_principal_metrics(loan_age_and_term(loans, as_of))), as_of))


def loan_metrics(loan_stg: DataFrame, payment_summary: DataFrame, as_of) -> DataFrame:
    counts = payment_summary.select("loan_id", "scheduled_payment_count",
                                    "late_payment_count")
    joined = loan_stg.join(counts, "loan_id", "left")
    return with_loan_metrics(joined, as_of).select("loan_id", *LOAN_METRIC_COLUMNS)


def loan_parties(loan_rows: DataFrame, customer_stg: DataFrame,
                 product_stg: DataFrame, branch_stg: DataFrame) -> DataFrame:
    """Rows carrying a loan's own customer_id, product_id and branch_id (loans,
    or payments joined to their loan), kept when all three exist, with
    borrower, product and branch attributes. The larger input comes first and
    each smaller one is joined by its own measured size."""
    customers = customer_stg.select(
        "customer_id", F.col("customer_id").alias("customer_number"),
        "first_name", "last_name",
        customer_name(F.col("first_name"), F.col("last_name")).alias("customer_name"))
    products = product_stg.select(
        "product_id", "product_code", "product_name", "product_category",
        "product_type", "interest_bearing_flag", "secured_flag",
        F.col("active_flag").alias("product_active_flag"))
    branches = branch_stg.select("branch_id", "branch_name")
    return (loan_rows
            .join(customers, "customer_id", "inner")
            .join(products, "product_id", "inner")
            .join(branches, "branch_id", "inner"))


def int_loan(loan_stg: DataFrame, customer_stg: DataFrame, product_stg: DataFrame,
             branch_stg: DataFrame, payment_summary: DataFrame, as_of) -> DataFrame:
    """The 58-column intermediate loan view."""
    zero_counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                   for c in PAYMENT_SUMMARY_COUNTS}
    zero_sums = {c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)")
                 for c in PAYMENT_SUMMARY_SUMS}
    loans = (loan_parties(loan_stg, customer_stg, product_stg, branch_stg)
             .join(payment_summary, "loan_id", "left"))
    # Metrics read the raw (NULL without payments) counts; the published
    # counts are zero-filled afterwards.
    return (with_loan_metrics(loans, as_of)
            .withColumns({**zero_counts, **zero_sums})
            .withColumnsRenamed({"created_ts": "loan_created_ts",
                                 "updated_ts": "loan_updated_ts"})
            .select(*INT_LOAN_COLUMNS))


def dim_loan(int_loan_df: DataFrame) -> DataFrame:
    """The loan dimension: every intermediate loan column, reordered."""
    return int_loan_df.select(*DIM_LOAN_COLUMNS)
