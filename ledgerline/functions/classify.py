"""Business classifications: value lists and banded buckets.

The lists are parameters with the bank's defaults, so a deployment with other
codes can pass its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction type -> reporting category. Types not listed fall into OTHER.
TRANSACTION_CATEGORIES: dict[str, tuple[str, ...]] = {
    "ATM": ("ATM_WITHDRAWAL", "ATM_DEPOSIT"),
    "ACH": ("ACH_CREDIT", "ACH_DEBIT", "PAYROLL"),
    "CARD": ("POS_PURCHASE", "POS_REFUND"),
    "WIRE": ("WIRE_IN", "WIRE_OUT"),
    "TRANSFER": ("TRANSFER", "ONLINE_TRANSFER"),
    "CHECK_DEPOSIT": ("CHECK", "MOBILE_DEPOSIT"),
    "FEE": ("FEE",),
    "INTEREST": ("INTEREST",),
}

# Transaction statuses that mark an exception.
EXCEPTION_STATUSES = ("RETURNED", "REVERSED", "FAILED")


def transaction_category(txn_type: Column,
                         categories: dict[str, tuple[str, ...]] = TRANSACTION_CATEGORIES
                         ) -> Column:
    expr = None
    for category, types in categories.items():
        cond = txn_type.isin(*types)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit("OTHER"))


def activity_status(days_idle: Column) -> Column:
    """Band of days since the last activity; future dates count as recent."""
    return (F.when(days_idle.isNull(), "UNKNOWN")
            .when(days_idle <= 30, "ACTIVE_30_DAYS")
            .when(days_idle <= 90, "ACTIVE_31_90_DAYS")
            .when(days_idle <= 180, "INACTIVE_91_180_DAYS")
            .otherwise("INACTIVE_OVER_180_DAYS"))


def delinquency_bucket(days_past_due: Column) -> Column:
    return (F.when(days_past_due.isNull() | (days_past_due == 0), "CURRENT")
            .when(days_past_due.between(1, 29), "1_29_DAYS")
            .when(days_past_due.between(30, 59), "30_59_DAYS")
            .when(days_past_due.between(60, 89), "60_89_DAYS")
            .when(days_past_due >= 90, "90_PLUS_DAYS")
            .otherwise("UNKNOWN"))


def age_group(age: Column) -> Column:
    return (F.when(age.isNull(), "UNKNOWN")
            .when(age < 18, "MINOR")
            .when(age.between(18, 29), "18-29")
            .when(age.between(30, 44), "30-44")
            .when(age.between(45, 59), "45-59")
            .otherwise("60+"))
