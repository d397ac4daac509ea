"""Staging: light cleaning of each raw table, row for row.

No staging step filters, removes duplicates or turns blank strings into NULL;
they trim spaces, normalise code case and rename a few columns. Customer and
branch statuses keep their raw spelling on purpose: the marts test them
exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.logic import clean_code, trim_spaces


def stg_branch(branch: DataFrame) -> DataFrame:
    return branch.select(
        "branch_id",
        trim_spaces(F.col("branch_name")).alias("branch_name"),
        trim_spaces(F.col("city")).alias("city"),
        trim_spaces(F.col("state_code")).alias("state"),
        F.col("postal_code").alias("zip_code"),
        "open_date",
        "branch_status",
    )


def stg_product(product: DataFrame) -> DataFrame:
    return product.select(
        "product_id",
        clean_code(F.col("product_code")).alias("product_code"),
        trim_spaces(F.col("product_name")).alias("product_name"),
        clean_code(F.col("product_category")).alias("product_category"),
        clean_code(F.col("product_type")).alias("product_type"),
        "interest_bearing_flag", "secured_flag", "active_flag",
        "effective_date", "expiration_date", "created_ts", "updated_ts",
    )


def stg_customer(customer: DataFrame) -> DataFrame:
    return customer.select(
        "customer_id",
        trim_spaces(F.col("first_name")).alias("first_name"),
        trim_spaces(F.col("last_name")).alias("last_name"),
        F.lower(trim_spaces(F.col("email_address"))).alias("email"),
        trim_spaces(F.col("phone_number")).alias("phone_number"),
        F.date_format("date_of_birth", "yyyy-MM-dd").alias("date_of_birth"),
        F.to_date("created_ts").alias("created_date"),
        F.col("primary_branch_id").alias("branch_id"),
        "customer_status",
    )


def stg_account(account: DataFrame) -> DataFrame:
    return account.select(
        "account_id",
        trim_spaces(F.col("account_number")).alias("account_number"),
        "product_id", "branch_id",
        clean_code(F.col("account_status")).alias("account_status"),
        "open_date", "close_date", "current_balance", "available_balance",
        "interest_rate", "overdraft_limit", "last_activity_date",
        trim_spaces(F.col("statement_cycle")).alias("statement_cycle"),
        "created_ts", "updated_ts",
    )


def stg_customer_account_relationship(rel: DataFrame) -> DataFrame:
    return rel.select(
        "relationship_id", "customer_id", "account_id", "relationship_type",
        "ownership_percentage", "relationship_start_date",
        "relationship_end_date", "active_flag", "created_ts", "updated_ts",
    )


def stg_account_transaction(txn: DataFrame) -> DataFrame:
    return txn.select(
        "transaction_id", "account_id", "transaction_date", "posted_ts",
        clean_code(F.col("transaction_type")).alias("transaction_type"),
        clean_code(F.col("transaction_channel")).alias("transaction_channel"),
        clean_code(F.col("debit_credit_indicator")).alias("debit_credit_indicator"),
        "amount", "signed_amount",
        trim_spaces(F.col("description")).alias("transaction_description"),
        clean_code(F.col("merchant_name")).alias("merchant_name"),
        "branch_id",
        trim_spaces(F.col("reference_number")).alias("reference_number"),
        clean_code(F.col("transaction_status")).alias("transaction_status"),
        "created_ts",
    )


def stg_loan(loan: DataFrame) -> DataFrame:
    return loan.select(
        "loan_id",
        trim_spaces(F.col("loan_number")).alias("loan_number"),
        "customer_id", "product_id", "branch_id",
        clean_code(F.col("loan_status")).alias("loan_status"),
        "origination_date", "maturity_date", "original_principal",
        "current_principal_balance", "interest_rate", "term_months",
        clean_code(F.col("payment_frequency")).alias("payment_frequency"),
        "next_payment_date", "days_past_due",
        clean_code(F.col("collateral_type")).alias("collateral_type"),
        "created_ts", "updated_ts",
    )


def stg_loan_payment(payment: DataFrame) -> DataFrame:
    return payment.select(
        "loan_payment_id", "loan_id", "scheduled_payment_date",
        "actual_payment_date", "scheduled_amount", "total_payment_amount",
        "principal_amount", "interest_amount", "fee_amount",
        clean_code(F.col("payment_status")).alias("payment_status"),
        clean_code(F.col("payment_method")).alias("payment_method"),
        "created_ts", "updated_ts",
    )


STAGERS = {
    "branch": stg_branch,
    "product": stg_product,
    "bank_customer": stg_customer,
    "account": stg_account,
    "customer_account_relationship": stg_customer_account_relationship,
    "account_transaction": stg_account_transaction,
    "loan": stg_loan,
    "loan_payment": stg_loan_payment,
}
