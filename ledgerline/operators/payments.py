"""Loan payment enrichment: payment metrics, the intermediate payment view and
the payment fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, days_between
from ledgerline.functions.logic import flag, nz, ratio
from ledgerline.operators.loans import loan_parties

PAYMENT_METRIC_COLUMNS = (
    "scheduled_payment_month", "actual_payment_month",
    "scheduled_payment_year", "scheduled_payment_month_number",
    "payment_days_from_due_date", "late_payment_flag", "early_payment_flag",
    "on_time_payment_flag", "payment_variance_amount",
    "calculated_payment_amount", "payment_allocation_variance",
    "principal_payment_ratio", "interest_payment_ratio", "fee_payment_ratio",
    "paid_flag", "partial_payment_flag", "payment_failure_flag",
    "reversed_payment_flag", "overdue_payment_flag",
)

INT_PAYMENT_COLUMNS = (
    "loan_payment_id", "loan_id", "loan_number", "customer_id", "product_id",
    "branch_id", "loan_status", "origination_date", "maturity_date",
    "original_principal", "current_principal_balance", "interest_rate",
    "term_months", "payment_frequency", "next_payment_date",
    "loan_days_past_due", "collateral_type", "customer_number", "first_name",
    "last_name", "customer_name", "product_code", "product_name",
    "product_category", "product_type", "secured_flag", "branch_name",
    "scheduled_payment_date", "actual_payment_date", "scheduled_amount",
    "total_payment_amount", "principal_amount", "interest_amount",
    "fee_amount", "payment_status", "payment_method",
    *PAYMENT_METRIC_COLUMNS, "payment_created_ts", "payment_updated_ts",
)

FCT_PAYMENT_COLUMNS = (
    "loan_payment_id", "loan_id", "customer_id", "product_id", "branch_id",
    "scheduled_payment_date", "actual_payment_date",
    "scheduled_payment_month", "actual_payment_month",
    "scheduled_payment_year", "scheduled_payment_month_number",
    "payment_status", "payment_method", "scheduled_amount",
    "total_payment_amount", "principal_amount", "interest_amount",
    "fee_amount", "calculated_payment_amount", "payment_variance_amount",
    "payment_allocation_variance", "principal_payment_ratio",
    "interest_payment_ratio", "fee_payment_ratio",
    "payment_days_from_due_date", "late_payment_flag", "early_payment_flag",
    "on_time_payment_flag", "paid_flag", "partial_payment_flag",
    "payment_failure_flag", "reversed_payment_flag", "overdue_payment_flag",
    "payment_created_ts", "payment_updated_ts",
)


def payment_calendar(payments: DataFrame) -> DataFrame:
    """First day of the scheduled and actual months; scheduled year and
    month number."""
    sched = F.col("scheduled_payment_date")
    return payments.withColumns({
        "scheduled_payment_month": F.trunc(sched, "month"),
        "actual_payment_month": F.trunc(F.col("actual_payment_date"), "month"),
        "scheduled_payment_year": F.year(sched),
        "scheduled_payment_month_number": F.month(sched),
    })


def payment_timing(payments: DataFrame) -> DataFrame:
    """Signed days from due to paid date and the late, early and on-time
    flags; NULL days and three false flags without a paid date."""
    delay = F.col("payment_days_from_due_date")
    return (payments
            .withColumn("payment_days_from_due_date",
                        days_between(F.col("scheduled_payment_date"),
                                     F.col("actual_payment_date")))
            .withColumns({"late_payment_flag": flag(delay > 0),
                          "early_payment_flag": flag(delay < 0),
                          "on_time_payment_flag": flag(delay == 0)}))


def _components() -> tuple[F.Column, F.Column, F.Column]:
    return tuple(nz(F.col(c)) for c in ("principal_amount", "interest_amount", "fee_amount"))


def payment_reconciliation(payments: DataFrame) -> DataFrame:
    """Total minus scheduled, the sum of the components, and total minus that
    sum, each NULL counting as 0."""
    principal, interest, fee = _components()
    calculated = (principal + interest + fee).cast("decimal(18,2)")
    total = nz(F.col("total_payment_amount"))
    return payments.withColumns({
        "payment_variance_amount": (total - nz(F.col("scheduled_amount"))).cast("decimal(18,2)"),
        "calculated_payment_amount": calculated,
        "payment_allocation_variance": (total - calculated).cast("decimal(18,2)"),
    })


def payment_component_ratios(payments: DataFrame) -> DataFrame:
    """Each component's share of the total, half up to 8 places; NULL when
    the total is NULL or 0."""
    principal, interest, fee = _components()
    total = F.col("total_payment_amount")
    return payments.withColumns({
        "principal_payment_ratio": ratio(principal, total, 8),
        "interest_payment_ratio": ratio(interest, total, 8),
        "fee_payment_ratio": ratio(fee, total, 8),
    })


def payment_status_flags(payments: DataFrame) -> DataFrame:
    status = F.col("payment_status")
    return payments.withColumns({
        "paid_flag": flag(status == "PAID"),
        "partial_payment_flag": flag(status == "PARTIAL"),
        "payment_failure_flag": flag(status.isin("MISSED", "FAILED")),
        "reversed_payment_flag": flag(status == "REVERSED"),
    })


def payment_overdue(payments: DataFrame, as_of) -> DataFrame:
    """Unpaid, due before ``as_of``, and neither PAID nor REVERSED (false for
    a NULL status)."""
    status = F.col("payment_status")
    return payments.withColumn("overdue_payment_flag", flag(
        F.col("actual_payment_date").isNull()
        & (F.col("scheduled_payment_date") < as_date(as_of))
        & status.isNotNull() & ~status.isin("PAID", "REVERSED")))


def with_payment_metrics(payments: DataFrame, as_of) -> DataFrame:
    """Add calendar, timing, reconciliation, ratios and status flags to staged
    payments."""
    return payment_overdue(payment_status_flags(payment_component_ratios(
        payment_reconciliation(payment_timing(payment_calendar(payments))))), as_of)


def payment_metrics(payment_stg: DataFrame, as_of) -> DataFrame:
    return with_payment_metrics(payment_stg, as_of).select(
        "loan_payment_id", "loan_id", *PAYMENT_METRIC_COLUMNS)


def int_loan_payment(payment_stg: DataFrame, loan_stg: DataFrame,
                     customer_stg: DataFrame, product_stg: DataFrame,
                     branch_stg: DataFrame, as_of) -> DataFrame:
    """The 57-column intermediate payment view: payments of loans whose
    customer, product and branch exist."""
    loans = (loan_stg.drop("created_ts", "updated_ts")
             .withColumnRenamed("days_past_due", "loan_days_past_due"))
    payments = payment_stg.withColumnsRenamed({"created_ts": "payment_created_ts",
                                               "updated_ts": "payment_updated_ts"})
    joined = loan_parties(payments.join(loans, "loan_id", "inner"), customer_stg,
                          product_stg, branch_stg)
    return with_payment_metrics(joined, as_of).select(*INT_PAYMENT_COLUMNS)


def fct_loan_payment(payment_stg: DataFrame, loan_stg: DataFrame,
                     customer_stg: DataFrame, product_stg: DataFrame,
                     branch_stg: DataFrame, as_of) -> DataFrame:
    """The payment fact: 35 columns per payment of a fully known loan."""
    payments = payment_stg.withColumnsRenamed({"created_ts": "payment_created_ts",
                                               "updated_ts": "payment_updated_ts"})
    loans = loan_stg.select("loan_id", "customer_id", "product_id", "branch_id")
    joined = payments.join(loans, "loan_id", "inner")
    return with_payment_metrics(
        joined.join(customer_stg.select("customer_id"), "customer_id", "inner")
        .join(product_stg.select("product_id"), "product_id", "inner")
        .join(branch_stg.select("branch_id"), "branch_id", "inner"), as_of
    ).select(*FCT_PAYMENT_COLUMNS)
