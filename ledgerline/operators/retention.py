"""Customers who stay active, estimated from stored daily summaries.

A summary is a theta sketch of the customers active on a day: a bounded sample of their
hashed ids. Sketches can be united and intersected, so any two periods can be compared
without reading a transaction again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.logic import clean_code

#: Ids kept in a sketch, as a power of two: at most 64 KB a day, standard error 1.1 %.
SIZE = 13


def daily_summaries(transactions: DataFrame, relationships: DataFrame) -> DataFrame:
    """``activity_date`` and the sketch of customers with a posted transaction on it, in
    any account that they have an active relationship with. Transactions are reduced to
    the days of each account before they meet the customers."""
    days = (transactions.where(clean_code(F.col("transaction_status")) == "POSTED")
            .select("account_id", F.col("transaction_date").alias("activity_date")).distinct())
    holders = relationships.where("active_flag").select("account_id", "customer_id").distinct()
    return (days.join(holders, "account_id").groupBy("activity_date")
            .agg(F.theta_sketch_agg("customer_id", SIZE).alias("customers")))


def retained_customers(summaries: DataFrame, period: Column) -> DataFrame:
    """For every two periods, customers active in the first and those active in both.

    ``period`` names the period of an ``activity_date``. Only as many rows meet as there
    are periods.
    """
    periods = (summaries.where(period.isNotNull()).groupBy(period.alias("period"))
               .agg(F.theta_union_agg("customers", SIZE).alias("customers")))
    first = periods.select(F.col("period").alias("first_period"), F.col("customers").alias("before"))
    later = periods.select(F.col("period").alias("later_period"), F.col("customers").alias("after"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return (first.join(later, F.col("first_period") < F.col("later_period"))
            .select("first_period", "later_period", size("before").alias("first_customers"),
                    size(F.theta_intersection("before", "after")).alias("retained_customers")))
