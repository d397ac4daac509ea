"""Loan arithmetic: level instalments, due schedules, payment allocation
against a running balance, straight-line runoff and full amortization.

Due dates step a mean month of 30.4375 days from origination, rounding half
days to even. Money is kept in exact decimals (or integer cents) and every
amount is rounded half up to the cent, so replays are reproducible on any
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import as_date, days_between, months_between
from ledgerline.functions.logic import clean_code, nz

# Mean length of a month in days (365.25 / 12).
DAYS_PER_MONTH = 30.4375


def due_offset_days(instalment: F.Column) -> F.Column:
    """Days from origination to instalment ``k``: k * 30.4375, halves to even."""
    return F.bround(instalment * F.lit(DAYS_PER_MONTH), 0).cast("int")


def level_payment_unrounded(p: F.Column, annual_rate: F.Column, n: F.Column) -> F.Column:
    """p * r / (1 - (1 + r)^-n), in a form that keeps all digits at small rates."""
    r = annual_rate / 12
    return F.when(r > 0, p * r / -F.expm1(-n * F.log1p(r))).otherwise(p / n)


def level_payment(principal: F.Column, annual_rate: F.Column, term: F.Column) -> F.Column:
    """Level monthly instalment, rounded half up to cents; NULL when the term is
    not positive or an input is NULL."""
    p = principal.cast("double")
    raw = level_payment_unrounded(p, annual_rate.cast("double"), term.cast("double"))
    return F.when((term > 0) & principal.isNotNull() & annual_rate.isNotNull(),
                  F.round(raw, 2).cast("decimal(18,2)"))


def loan_level_payment(loan: DataFrame) -> DataFrame:
    return loan.select("loan_id", level_payment(F.col("original_principal"), F.col("interest_rate"),
                                                F.col("term_months")).alias("monthly_payment"))


def loan_schedule(loan: DataFrame, as_of) -> DataFrame:
    """Instalments due up to ``as_of``: k = 1 .. min(term, max(1, months
    elapsed)); none for a non-positive or missing term."""
    as_of = as_date(as_of)
    due_count = F.least(F.col("term_months"),
                        F.greatest(F.lit(1), months_between(F.col("origination_date"), as_of)))
    return (loan.filter(F.col("term_months") > 0)
            .select("loan_id", "origination_date",
                    level_payment(F.col("original_principal"), F.col("interest_rate"),
                                  F.col("term_months")).alias("scheduled_amount"),
                    F.explode(F.sequence(F.lit(1), due_count)).alias("instalment_number"))
            .select("loan_id", F.col("instalment_number").cast("int"),
                    F.date_add("origination_date", due_offset_days(F.col("instalment_number")))
                    .alias("due_date"),
                    "scheduled_amount"))


def loan_runoff(loan: DataFrame, as_of) -> DataFrame:
    as_of = as_date(as_of)
    orig = F.col("origination_date")
    maturity = F.date_add(orig, due_offset_days(F.col("term_months")))
    span = F.greatest(days_between(orig, maturity), F.lit(1))
    share = F.least(F.greatest(days_between(orig, as_of) / span, F.lit(0.0)), F.lit(0.95))
    return (loan.filter(F.col("term_months") > 0)
            .select("loan_id", maturity.alias("expected_maturity_date"),
                    share.cast("double").alias("elapsed_share"), "original_principal")
            .select("loan_id", "expected_maturity_date", "elapsed_share",
                    F.round(F.col("original_principal").cast("double")
                            * (1 - F.col("elapsed_share")), 2)
                    .cast("decimal(18,2)").alias("straight_line_balance")))


ALLOCATION_SCHEMA = T.StructType([
    T.StructField("loan_payment_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("instalment_number", T.IntegerType()),
    T.StructField("interest_cents", T.LongType()),
    T.StructField("fee_cents", T.LongType()),
    T.StructField("principal_cents", T.LongType()),
    T.StructField("closing_cents", T.LongType()),
])


def _allocate_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk payments sorted by loan, due date and id, carrying each loan's
    balance and instalment count across batches.

    Within a batch the loans advance together: step j handles the j-th
    payment of every loan in the batch at once, in integer cents (rate in
    millionths), so rounding is exact and memory is one batch.
    """
    carry_loan, carry_balance, carry_count = None, 0, 0
    for b in batches:
        if b.empty:
            continue
        loan = b["loan_id"].to_numpy(np.int64)
        starts = np.r_[True, loan[1:] != loan[:-1]]
        group = np.cumsum(starts) - 1
        first_of_group = np.nonzero(starts)[0]
        position = np.arange(len(b)) - first_of_group[group]
        n_groups = len(first_of_group)
        balance = b["principal_cents"].to_numpy(np.int64)[first_of_group].copy()
        count = np.zeros(n_groups, dtype=np.int64)
        if carry_loan is not None and loan[0] == carry_loan:
            balance[0], count[0] = carry_balance, carry_count
        rate = b["rate_e6"].to_numpy(np.int64)
        paid = b["paid_cents"].to_numpy(np.int64)
        fee_in = b["fee_cents"].to_numpy(np.int64)
        missed = b["missed"].to_numpy(bool)
        interest = np.zeros(len(b), dtype=np.int64)
        fee = np.zeros(len(b), dtype=np.int64)
        principal = np.zeros(len(b), dtype=np.int64)
        closing = np.zeros(len(b), dtype=np.int64)
        number = np.zeros(len(b), dtype=np.int64)
        for step in range(int(position.max()) + 1):
            rows = np.nonzero(position == step)[0]
            g = group[rows]
            bal = balance[g]
            live = ~missed[rows]
            i_part = np.where(live, _half_up_div(bal * rate[rows], 12_000_000), 0)
            f_part = np.where(live, fee_in[rows], 0)
            p_part = np.where(live, np.maximum(paid[rows] - i_part - f_part, 0), 0)
            bal = np.maximum(bal - p_part, 0)
            balance[g] = bal
            count[g] += 1
            interest[rows], fee[rows], principal[rows] = i_part, f_part, p_part
            closing[rows], number[rows] = bal, count[g]
        carry_loan, carry_balance, carry_count = loan[-1], balance[-1], count[-1]
        yield pd.DataFrame({
            "loan_payment_id": b["loan_payment_id"], "loan_id": loan,
            "instalment_number": number.astype(np.int32), "interest_cents": interest,
            "fee_cents": fee, "principal_cents": principal, "closing_cents": closing})


def allocate_payments(loan: DataFrame, payment: DataFrame) -> DataFrame:
    """Replay each loan's payments in due order against its running balance.

    Payments (exact repeats once) of known loans are hash-partitioned by loan
    and sorted within each partition by loan, scheduled date and id; each
    task then walks its sorted rows once, carrying the balance. Interest is
    the balance times the monthly rate, rounded half up to cents; the fee and
    interest come out of the amount paid first; the rest reduces the balance,
    never below zero. A MISSED instalment allocates nothing. No loan's
    payments are gathered into one value, so a loan with very many payments
    costs time in one task, not memory. A NULL rate or fee counts as 0.
    """
    rows = (payment.select("loan_payment_id", "loan_id", "scheduled_payment_date",
                    (clean_code(F.col("payment_status")) == "MISSED").alias("missed"),
                    (nz(F.col("total_payment_amount")) * 100).cast("bigint").alias("paid_cents"),
                    (nz(F.col("fee_amount")) * 100).cast("bigint").alias("fee_cents"))
            .distinct())
    loans = loan.select("loan_id",
                        (F.col("original_principal") * 100).cast("bigint").alias("principal_cents"),
                        (nz(F.col("interest_rate")) * 1_000_000).cast("bigint").alias("rate_e6"))
    ordered = (rows.withColumn("missed", F.coalesce(F.col("missed"), F.lit(False)))
               .join(loans, "loan_id", "inner")
               .repartition("loan_id")
               .sortWithinPartitions("loan_id", "scheduled_payment_date", "loan_payment_id"))
    allocated = ordered.mapInPandas(_allocate_sorted, ALLOCATION_SCHEMA)

    def money(c: str) -> F.Column:
        return (F.col(c) / 100).cast("decimal(18,2)")

    return allocated.select(
        "loan_payment_id", "loan_id", "instalment_number",
        money("interest_cents").alias("interest_amount"), money("fee_cents").alias("fee_amount"),
        money("principal_cents").alias("principal_amount"),
        ((F.col("interest_cents") + F.col("fee_cents") + F.col("principal_cents")) / 100)
        .cast("decimal(18,2)").alias("allocated_total"),
        money("closing_cents").alias("closing_balance"))


AMORTIZATION_SCHEMA = (
    "loan_id long, instalment_number int, origination_day long, interest_cents long, "
    "principal_cents long, closing_cents long")


def _half_up_div(num: np.ndarray, den: int) -> np.ndarray:
    """Integer division rounded half up, for non-negative numerators."""
    return (2 * num + den) // (2 * den)


def _amortize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Amortize every loan of a batch at once, in integer cents (rate in
    millionths) so rounding is exact. Each pass steps the loans still open by one
    instalment and hands it on, so a batch never holds more than one row a loan."""
    for b in batches:
        loans, k = b.assign(balance=b["principal_cents"]), 0
        while not loans.empty:
            k += 1
            balance = loans["balance"].to_numpy(np.int64)
            interest = _half_up_div(balance * loans["rate_e6"].to_numpy(np.int64), 12_000_000)
            principal = np.where(loans["term_months"] == k, balance,
                                 np.minimum(loans["level_cents"] - interest, balance))
            closing = balance - principal
            yield pd.DataFrame({
                "loan_id": loans["loan_id"], "instalment_number": np.int32(k),
                "origination_day": loans["origination_day"], "interest_cents": interest,
                "principal_cents": principal, "closing_cents": closing})
            loans = loans.assign(balance=closing)[(closing > 0) & (loans["term_months"] > k)]


def loan_amortization_to_maturity(loan: DataFrame) -> DataFrame:
    """Full level-payment schedule of each loan from origination to payoff.

    The recurrence (interest on the rounded running balance, principal capped
    by the balance, payoff at the last instalment) has no closed form, so each
    task steps all of its loans together with vectorised integer-cent
    arithmetic. The loans are not shuffled: the work stays with the scan.
    """
    eligible = (loan.filter((F.col("term_months") > 0) & (F.col("original_principal") > 0)
                            & F.col("interest_rate").isNotNull())
                .select("loan_id", F.unix_date("origination_date").cast("bigint").alias("origination_day"),
                        "term_months",
                        (F.col("original_principal") * 100).cast("bigint").alias("principal_cents"),
                        (F.col("interest_rate") * 1_000_000).cast("bigint").alias("rate_e6"),
                        (level_payment(F.col("original_principal"), F.col("interest_rate"),
                                       F.col("term_months")) * 100).cast("bigint")
                        .alias("level_cents")))

    def money(cents: F.Column) -> F.Column:
        return (cents / 100).cast("decimal(18,2)")

    return eligible.mapInPandas(_amortize_batches, AMORTIZATION_SCHEMA).select(
        "loan_id", "instalment_number",
        F.date_add(F.date_from_unix_date(F.col("origination_day").cast("int")),
                   due_offset_days(F.col("instalment_number"))).alias("due_date"),
        money(F.col("interest_cents") + F.col("principal_cents")).alias("payment_amount"),
        money(F.col("interest_cents")).alias("interest_amount"),
        money(F.col("principal_cents")).alias("principal_amount"),
        money(F.col("closing_cents")).alias("closing_balance"))
