"""Properties of the shared column notation, checked on generated values in
one Spark job per property."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.dates import days_between, months_between
from ledgerline.functions.logic import ratio
from ledgerline.operators.amortization import due_offset_days

cents = st.integers(min_value=-10**12, max_value=10**12)
dates = st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2080, 12, 31))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=200))
def test_ratio_rounds_half_up_exactly(spark, pairs):
    rows = [(D(n) / 100, D(d) / 100) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r.q for r in df.select(ratio(F.col("n"), F.col("d"), 8).alias("q")).collect()]
    want = [None if d == 0 else (n / d).quantize(D("1E-8"), rounding=ROUND_HALF_UP)
            for n, d in rows]
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=200))
def test_calendar_differences(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [(r.days, r.months) for r in df.select(
        days_between(F.col("a"), F.col("b")).alias("days"),
        months_between(F.col("a"), F.col("b")).alias("months")).collect()]
    want = [((b - a).days, 12 * (b.year - a.year) + b.month - a.month) for a, b in pairs]
    assert got == want


def test_due_days_round_half_to_even(spark):
    df = spark.range(1, 601).select(F.col("id").cast("int").alias("k"))
    got = {r.k: r.days for r in df.select("k", due_offset_days(F.col("k")).alias("days")).collect()}
    assert got == {k: round(k * 30.4375) for k in range(1, 601)}
