"""The modelled warehouse over one folder of raw tables.

``BankWarehouse`` builds the staged, intermediate and mart models lazily and
once per instance, so a job that needs several of them composes one logical
plan per output and Catalyst prunes what it does not read. ``as_of`` is fixed
per instance: every model of one build agrees on the date.

The module-level functions are the job entry points, one per model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.operators import (accounts, customers, loans, payments,
                                  staging, summaries, transactions)
from ledgerline.sources.tables import RawTables


class BankWarehouse:
    def __init__(self, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 raw: RawTables | None = None):
        self.spark = spark
        self.as_of = as_of
        self.raw = raw or RawTables(spark, data_dir)

    # Staging ---------------------------------------------------------------
    @cached_property
    def stg_branch(self) -> DataFrame:
        return staging.stg_branch(self.raw.branch)

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stg_product(self.raw.product)

    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stg_customer(self.raw.customer)

    @cached_property
    def stg_account(self) -> DataFrame:
        return staging.stg_account(self.raw.account)

    @cached_property
    def stg_customer_account_relationship(self) -> DataFrame:
        return staging.stg_customer_account_relationship(self.raw.relationship)

    @cached_property
    def stg_account_transaction(self) -> DataFrame:
        return staging.stg_account_transaction(self.raw.transaction)

    @cached_property
    def stg_loan(self) -> DataFrame:
        return staging.stg_loan(self.raw.loan)

    @cached_property
    def stg_loan_payment(self) -> DataFrame:
        return staging.stg_loan_payment(self.raw.payment)

    # Summaries and metrics -------------------------------------------------
    @cached_property
    def account_relationship_summary(self) -> DataFrame:
        return summaries.account_relationship_summary(
            self.stg_customer_account_relationship, self.as_of)

    @cached_property
    def customer_relationship_summary(self) -> DataFrame:
        return summaries.customer_relationship_summary(
            self.stg_customer_account_relationship)

    @cached_property
    def loan_payment_summary(self) -> DataFrame:
        return summaries.loan_payment_summary(self.stg_loan_payment)

    @cached_property
    def account_metrics(self) -> DataFrame:
        return accounts.account_metrics(self.stg_account,
                                        self.account_relationship_summary, self.as_of)

    @cached_property
    def loan_metrics(self) -> DataFrame:
        return loans.loan_metrics(self.stg_loan, self.loan_payment_summary, self.as_of)

    @cached_property
    def payment_metrics(self) -> DataFrame:
        return payments.payment_metrics(self.stg_loan_payment, self.as_of)

    # Intermediate ----------------------------------------------------------
    @cached_property
    def int_account(self) -> DataFrame:
        return accounts.int_account(self.stg_account, self.stg_product, self.stg_branch,
                                    self.account_relationship_summary, self.as_of)

    @cached_property
    def int_account_transaction(self) -> DataFrame:
        return transactions.int_account_transaction(
            self.stg_account_transaction, self.stg_account, self.stg_product,
            self.stg_branch)

    @cached_property
    def int_loan(self) -> DataFrame:
        return loans.int_loan(self.stg_loan, self.stg_customer, self.stg_product,
                              self.stg_branch, self.loan_payment_summary, self.as_of)

    @cached_property
    def int_loan_payment(self) -> DataFrame:
        return payments.int_loan_payment(
            self.stg_loan_payment, self.stg_loan, self.stg_customer,
            self.stg_product, self.stg_branch, self.as_of)

    # Marts -----------------------------------------------------------------
    @cached_property
    def dim_account(self) -> DataFrame:
        return accounts.dim_account(self.int_account)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return customers.dim_customer(self.stg_customer, self.stg_branch,
                                      self.customer_relationship_summary, self.as_of)

    @cached_property
    def dim_loan(self) -> DataFrame:
        return loans.dim_loan(self.int_loan)

    @cached_property
    def transaction_measures(self) -> DataFrame:
        """Every staged transaction with its measures, before any join."""
        return transactions.transaction_measures(self.stg_account_transaction)

    @cached_property
    def known_accounts(self) -> DataFrame:
        return transactions.known_accounts(self.stg_account, self.stg_product, self.stg_branch)

    @cached_property
    def fct_account_transaction(self) -> DataFrame:
        return transactions.fct_account_transaction(
            self.stg_account_transaction, self.stg_account, self.stg_product,
            self.stg_branch)

    @cached_property
    def fct_loan_payment(self) -> DataFrame:
        return payments.fct_loan_payment(
            self.stg_loan_payment, self.stg_loan, self.stg_customer,
            self.stg_product, self.stg_branch, self.as_of)

    MARTS = ("dim_customer", "dim_account", "dim_loan",
             "fct_account_transaction", "fct_loan_payment")

    def marts(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.MARTS}

    STAGED = ("stg_branch", "stg_product", "stg_customer", "stg_account",
              "stg_customer_account_relationship", "stg_account_transaction",
              "stg_loan", "stg_loan_payment")
    INTERMEDIATE = ("int_account", "int_account_transaction", "int_loan",
                    "int_loan_payment")

    def publish_views(self) -> list[str]:
        """Expose the staged and intermediate models to SQL as temporary views,
        without storing them."""
        names = list(self.STAGED + self.INTERMEDIATE)
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
        return names


def _model(name: str):
    def job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
        return getattr(BankWarehouse(spark, data_dir, as_of), name)
    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"The ``{name}`` model over the raw tables in ``data_dir``."
    return job


stg_branch = _model("stg_branch")
stg_product = _model("stg_product")
stg_customer = _model("stg_customer")
stg_account = _model("stg_account")
stg_customer_account_relationship = _model("stg_customer_account_relationship")
stg_account_transaction = _model("stg_account_transaction")
stg_loan = _model("stg_loan")
stg_loan_payment = _model("stg_loan_payment")
account_relationship_summary = _model("account_relationship_summary")
customer_relationship_summary = _model("customer_relationship_summary")
loan_payment_summary = _model("loan_payment_summary")
account_metrics = _model("account_metrics")
loan_metrics = _model("loan_metrics")
payment_metrics = _model("payment_metrics")
int_account = _model("int_account")
int_account_transaction = _model("int_account_transaction")
int_loan = _model("int_loan")
int_loan_payment = _model("int_loan_payment")
dim_account = _model("dim_account")
dim_customer = _model("dim_customer")
dim_loan = _model("dim_loan")
fct_account_transaction = _model("fct_account_transaction")
fct_loan_payment = _model("fct_loan_payment")
