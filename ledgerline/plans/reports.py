"""Report jobs: each builds the marts it reads and aggregates them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.operators import (amortization, balances, dormancy, duplicates, ownership,
                                  reports, retention, transfers)
from ledgerline.operators.dedupe import collapse_copies
from ledgerline.plans.warehouse import BankWarehouse
from ledgerline.session import run_dir
from ledgerline.sources.tables import RawTables


def delinquency_exposure_by_product_type(spark: SparkSession, data_dir: str,
                                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """How much loan principal is outstanding in each delinquency bucket, by
    product type."""
    return reports.delinquency_exposure_by_product_type(
        BankWarehouse(spark, data_dir, as_of).dim_loan)


def monthly_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_transaction_summary(
        BankWarehouse(spark, data_dir).fct_account_transaction)


def account_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = BankWarehouse(spark, data_dir)
    return reports.account_monthly_flows(wh.transaction_measures, wh.known_accounts)


def branch_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.branch_activity_summary(
        BankWarehouse(spark, data_dir).int_account_transaction)


def customer_portfolio_overview(spark: SparkSession, data_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = BankWarehouse(spark, data_dir, as_of)
    return reports.customer_portfolio_overview(wh.dim_customer, wh.dim_loan)


def loan_vintage_summary(spark: SparkSession, data_dir: str,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.loan_vintage_summary(BankWarehouse(spark, data_dir, as_of).dim_loan)


def payment_collection_monthly(spark: SparkSession, data_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.payment_collection_monthly(
        BankWarehouse(spark, data_dir, as_of).fct_loan_payment)


def overdue_payments_report(spark: SparkSession, data_dir: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.overdue_payments_report(
        BankWarehouse(spark, data_dir, as_of).int_loan_payment, as_of)


def dormant_account_report(spark: SparkSession, data_dir: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.dormant_account_report(BankWarehouse(spark, data_dir, as_of).dim_account)


def overdraft_exception_report(spark: SparkSession, data_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.overdraft_exception_report(
        BankWarehouse(spark, data_dir, as_of).int_account)


def top_merchants_by_spend(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    wh = BankWarehouse(spark, data_dir)
    return reports.top_merchants_by_spend(wh.transaction_measures, wh.known_accounts, top_n)


def payment_reconciliation_breaks(spark: SparkSession, data_dir: str,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.payment_reconciliation_breaks(
        BankWarehouse(spark, data_dir, as_of).fct_loan_payment)


def approx_active_accounts_by_branch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = BankWarehouse(spark, data_dir)
    return reports.approx_active_accounts_by_branch_month(
        wh.transaction_measures, wh.known_accounts, wh.stg_customer_account_relationship)


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles_by_type(
        BankWarehouse(spark, data_dir).fct_account_transaction)


def branch_portfolio_summary(spark: SparkSession, data_dir: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = BankWarehouse(spark, data_dir, as_of)
    return reports.branch_portfolio_summary(wh.stg_branch, wh.int_account, wh.dim_loan)


def deposit_balances_by_product(spark: SparkSession, data_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.deposit_balances_by_product(
        BankWarehouse(spark, data_dir, as_of).int_account)


def customer_segment_summary(spark: SparkSession, data_dir: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_segment_summary(
        BankWarehouse(spark, data_dir, as_of).dim_customer)


def credit_debit_invariant(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.credit_debit_invariant(
        BankWarehouse(spark, data_dir).fct_account_transaction)


def loan_payment_tieout(spark: SparkSession, data_dir: str,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = BankWarehouse(spark, data_dir, as_of)
    return reports.loan_payment_tieout(wh.dim_loan, wh.fct_loan_payment)


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction_id of the raw transaction feed (repeated
    deliveries are identical copies)."""
    return collapse_copies(BankWarehouse(spark, data_dir).raw.transaction)


def dedupe_loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan_payment_id of the raw payment feed (repeated
    deliveries are identical copies)."""
    return collapse_copies(BankWarehouse(spark, data_dir).raw.payment)


def product_performance_summary(spark: SparkSession, data_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deposits, lending and posted transaction volume per product."""
    wh = BankWarehouse(spark, data_dir, as_of)
    return reports.product_performance_summary(wh.int_account, wh.dim_loan,
                                               wh.fct_account_transaction)


def customer_transaction_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly posted flows per customer over the accounts they hold."""
    wh = BankWarehouse(spark, data_dir)
    return reports.customer_transaction_activity(wh.transaction_measures, wh.known_accounts,
                                                 wh.stg_customer_account_relationship)


def loan_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed allocation of each payment beside its recorded split."""
    wh = BankWarehouse(spark, data_dir)
    allocated = amortization.allocate_payments(wh.raw.loan, wh.raw.payment)
    return reports.loan_payment_history(allocated, wh.stg_loan_payment)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, credits, debits and closing balance per statement period."""
    raw = RawTables(spark, data_dir)
    return balances.account_statements(raw.transaction, raw.account)


def average_deposit_balances(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Average daily and closing deposit balances per month, product and branch."""
    raw = RawTables(spark, data_dir)
    return balances.average_deposit_balances(raw["account_balance_snapshot"], raw.account,
                                             raw.product, raw.branch, as_of)


def large_cash_transactions(spark: SparkSession, data_dir: str, threshold=10000) -> DataFrame:
    """Customers whose cash in or out of a day exceeds ``threshold``."""
    raw = RawTables(spark, data_dir)
    return ownership.large_cash_transactions(raw.transaction, raw.relationship, threshold)


def connected_customer_exposure(spark: SparkSession, data_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deposits and loans of each group of customers who share accounts."""
    raw = RawTables(spark, data_dir)
    return ownership.connected_customer_exposure(raw.customer, raw.relationship, raw.account,
                                                 raw.loan, as_of)


def snapshot_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance changes between snapshots that posted transactions don't explain."""
    raw = RawTables(spark, data_dir)
    return balances.snapshot_balance_breaks(raw["account_balance_snapshot"], raw.transaction)


def structured_cash_deposits(spark: SparkSession, data_dir: str, threshold=10000) -> DataFrame:
    """Customers who deposit more than ``threshold`` in cash over seven days, but not in one."""
    raw = RawTables(spark, data_dir)
    return ownership.structured_cash_deposits(raw.transaction, raw.relationship, threshold)


def dormant_account_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts used again after 180 quiet days, with the amounts of their first 30 days."""
    return dormancy.account_reactivations(RawTables(spark, data_dir).transaction)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People held under several customer numbers, in pairs and groups."""
    return duplicates.duplicate_customers(RawTables(spark, data_dir).customer)


def retained_customers(spark: SparkSession, data_dir: str, target_dir: str | None = None
                       ) -> DataFrame:
    """For any two calendar quarters, customers active in the first and in both.

    The daily summaries are stored in ``target_dir`` as ``daily_customers``; other periods
    can be compared from them with ``retention.retained_customers``.
    """
    raw = RawTables(spark, data_dir)
    path = os.path.join(target_dir or run_dir(spark, "retained_customers"), "daily_customers")
    retention.daily_summaries(raw.transaction, raw.relationship).write.parquet(path)
    quarter = F.trunc("activity_date", "quarter")
    return retention.retained_customers(spark.read.parquet(path), quarter).withColumnsRenamed(
        {"first_period": "first_quarter", "later_period": "later_quarter"})


def matched_internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debits paired with the credits they arrived as in the customer's other accounts."""
    raw = RawTables(spark, data_dir)
    return transfers.matched_transfers(raw.transaction, raw.relationship)
