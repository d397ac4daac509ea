"""Per-key summaries that the enriched models join back to their parents.

Each summary aggregates before the join, which keeps the parent's grain and
shrinks the join input. Distinct counts are computed in two levels (first per
(key, member) pair, then per key) instead of with several DISTINCT aggregates:
Spark would otherwise expand every row once per distinct expression, and the
pair-level step spreads a key with very many members over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.logic import nz


def relationship_is_active(as_of) -> F.Column:
    """Active for an account: flag true and not ended before ``as_of``."""
    end = F.col("relationship_end_date")
    return (F.col("active_flag") == F.lit(True)) & (end.isNull() | (end >= as_date(as_of)))


def account_relationship_summary(rel: DataFrame, as_of) -> DataFrame:
    """Per account: linked and active customers, active ownership, start dates."""
    active = relationship_is_active(as_of)
    pairs = (
        rel.groupBy("account_id", "customer_id")
        .agg(
            F.bool_or(F.coalesce(active, F.lit(False))).alias("_active"),
            F.sum(F.when(active, nz(F.col("ownership_percentage"))).otherwise(F.lit(0)))
            .alias("_own"),
            F.min("relationship_start_date").alias("_first"),
            F.max("relationship_start_date").alias("_last"),
        )
    )
    return pairs.groupBy("account_id").agg(
        F.count("customer_id").alias("total_customer_count"),
        F.count(F.when(F.col("_active"), F.col("customer_id"))).alias("active_customer_count"),
        F.sum("_own").cast("decimal(15,2)").alias("active_ownership_percentage"),
        F.min("_first").alias("earliest_relationship_start_date"),
        F.max("_last").alias("latest_relationship_start_date"),
    )


def customer_relationship_summary(rel: DataFrame) -> DataFrame:
    """Per customer: linked and flagged-active accounts, ownership, dates.

    Unlike the account summary, activity here is the flag alone; the end date
    is not consulted.
    """
    pairs = (
        rel.groupBy("customer_id", "account_id")
        .agg(
            F.bool_or(F.coalesce(F.col("active_flag"), F.lit(False))).alias("_active"),
            F.sum(nz(F.col("ownership_percentage"))).alias("_own"),
            F.min("relationship_start_date").alias("_first"),
            F.max("relationship_start_date").alias("_last"),
            F.max("relationship_end_date").alias("_end"),
        )
    )
    return pairs.groupBy("customer_id").agg(
        F.count("account_id").alias("total_account_count"),
        F.count(F.when(F.col("_active"), F.col("account_id"))).alias("active_account_count"),
        F.sum("_own").cast("decimal(15,2)").alias("total_ownership_percentage"),
        F.min("_first").alias("first_relationship_date"),
        F.max("_last").alias("latest_relationship_date"),
        F.max("_end").alias("latest_relationship_end_date"),
    )


PAYMENT_SUMMARY_COUNTS = ("scheduled_payment_count", "paid_payment_count",
                          "partial_payment_count", "failed_payment_count",
                          "reversed_payment_count", "late_payment_count")
PAYMENT_SUMMARY_SUMS = ("total_scheduled_payment_amount", "total_payment_amount",
                        "total_principal_paid", "total_interest_paid",
                        "total_fee_paid")


def loan_payment_summary(payment: DataFrame) -> DataFrame:
    """Per loan over staged payments (repeated rows count each time)."""
    status = F.col("payment_status")

    def money(c: str) -> F.Column:
        return F.sum(nz(F.col(c))).cast("decimal(28,2)")

    return payment.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("scheduled_payment_count"),
        F.count_if(status == "PAID").alias("paid_payment_count"),
        F.count_if(status == "PARTIAL").alias("partial_payment_count"),
        F.count_if(status.isin("MISSED", "FAILED")).alias("failed_payment_count"),
        F.count_if(status == "REVERSED").alias("reversed_payment_count"),
        F.count_if(F.col("actual_payment_date") > F.col("scheduled_payment_date"))
        .alias("late_payment_count"),
        money("scheduled_amount").alias("total_scheduled_payment_amount"),
        money("total_payment_amount").alias("total_payment_amount"),
        money("principal_amount").alias("total_principal_paid"),
        money("interest_amount").alias("total_interest_paid"),
        money("fee_amount").alias("total_fee_paid"),
        F.min("scheduled_payment_date").alias("first_scheduled_payment_date"),
        F.max("scheduled_payment_date").alias("latest_scheduled_payment_date"),
        F.max("actual_payment_date").alias("latest_actual_payment_date"),
    )
