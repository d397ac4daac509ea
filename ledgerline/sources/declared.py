"""Declared schemas of the eight landed banking extracts.

Each table lists its columns in source-file order with their Spark types, the
columns the source system declares required, the maximum length in characters
of every string column, and the number of digits allowed in the first-column id.
Loading, schema validation and the raw-table checks all read from here, so a
change to the declared schema is made in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
STR = T.StringType()
MONEY = T.DecimalType(18, 2)
MONEY15 = T.DecimalType(15, 2)
RATE = T.DecimalType(9, 6)
PCT = T.DecimalType(5, 2)


@dataclass(frozen=True)
class DeclaredTable:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...]
    max_lengths: dict[str, int]
    id_digits: int
    audit_columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


BRANCH = DeclaredTable(
    name="branch",
    columns=(
        ("branch_id", LONG), ("branch_code", STR), ("branch_name", STR),
        ("region_name", STR), ("address_line_1", STR), ("city", STR),
        ("state_code", STR), ("postal_code", STR), ("open_date", DATE),
        ("close_date", DATE), ("branch_status", STR), ("created_ts", TS),
        ("updated_ts", TS),
    ),
    required=("branch_id", "branch_code", "branch_name"),
    max_lengths={
        "branch_code": 10, "branch_name": 100, "region_name": 50,
        "address_line_1": 150, "city": 100, "state_code": 2,
        "postal_code": 10, "branch_status": 20,
    },
    id_digits=10,
    audit_columns=("created_ts", "updated_ts"),
)

PRODUCT = DeclaredTable(
    name="product",
    columns=(
        ("product_id", LONG), ("product_code", STR), ("product_name", STR),
        ("product_category", STR), ("product_type", STR),
        ("interest_bearing_flag", BOOL), ("secured_flag", BOOL),
        ("active_flag", BOOL), ("effective_date", DATE),
        ("expiration_date", DATE), ("created_ts", TS), ("updated_ts", TS),
    ),
    required=("product_id", "product_code", "product_name", "product_category",
              "product_type"),
    max_lengths={"product_code": 20, "product_name": 100,
                 "product_category": 20, "product_type": 50},
    id_digits=10,
    audit_columns=("created_ts", "updated_ts"),
)

BANK_CUSTOMER = DeclaredTable(
    name="bank_customer",
    columns=(
        ("customer_id", LONG), ("customer_number", STR), ("customer_type", STR),
        ("first_name", STR), ("last_name", STR), ("business_name", STR),
        ("date_of_birth", DATE), ("tax_id_last_four", STR),
        ("phone_number", STR), ("email_address", STR), ("address_line_1", STR),
        ("city", STR), ("state_code", STR), ("postal_code", STR),
        ("annual_income", MONEY15), ("risk_rating", STR),
        ("customer_since_date", DATE), ("primary_branch_id", LONG),
        ("customer_status", STR), ("created_ts", TS), ("updated_ts", TS),
    ),
    required=("customer_id", "customer_number", "customer_type"),
    max_lengths={
        "customer_number": 20, "customer_type": 20, "first_name": 100,
        "last_name": 100, "business_name": 200, "tax_id_last_four": 4,
        "phone_number": 25, "email_address": 200, "address_line_1": 150,
        "city": 100, "state_code": 2, "postal_code": 10, "risk_rating": 20,
        "customer_status": 20,
    },
    id_digits=12,
    audit_columns=("created_ts", "updated_ts"),
)

ACCOUNT = DeclaredTable(
    name="account",
    columns=(
        ("account_id", LONG), ("account_number", STR), ("product_id", LONG),
        ("branch_id", LONG), ("account_status", STR), ("open_date", DATE),
        ("close_date", DATE), ("current_balance", MONEY),
        ("available_balance", MONEY), ("interest_rate", RATE),
        ("overdraft_limit", MONEY15), ("last_activity_date", DATE),
        ("statement_cycle", STR), ("created_ts", TS), ("updated_ts", TS),
    ),
    required=("account_id", "account_number", "product_id", "branch_id",
              "account_status", "open_date"),
    max_lengths={"account_number": 20, "account_status": 20,
                 "statement_cycle": 10},
    id_digits=12,
    audit_columns=("created_ts", "updated_ts"),
)

RELATIONSHIP = DeclaredTable(
    name="customer_account_relationship",
    columns=(
        ("relationship_id", LONG), ("customer_id", LONG), ("account_id", LONG),
        ("relationship_type", STR), ("ownership_percentage", PCT),
        ("relationship_start_date", DATE), ("relationship_end_date", DATE),
        ("active_flag", BOOL), ("created_ts", TS), ("updated_ts", TS),
    ),
    required=("relationship_id", "customer_id", "account_id",
              "relationship_type", "relationship_start_date", "active_flag"),
    max_lengths={"relationship_type": 30},
    id_digits=15,
    audit_columns=("created_ts", "updated_ts"),
)

ACCOUNT_TRANSACTION = DeclaredTable(
    name="account_transaction",
    columns=(
        ("transaction_id", LONG), ("account_id", LONG),
        ("transaction_date", DATE), ("posted_ts", TS),
        ("transaction_type", STR), ("transaction_channel", STR),
        ("debit_credit_indicator", STR), ("amount", MONEY),
        ("signed_amount", MONEY), ("description", STR),
        ("merchant_name", STR), ("branch_id", LONG),
        ("reference_number", STR), ("transaction_status", STR),
        ("created_ts", TS),
    ),
    required=("transaction_id", "account_id", "transaction_date",
              "transaction_type", "debit_credit_indicator", "amount",
              "signed_amount", "transaction_status"),
    max_lengths={
        "transaction_type": 30, "transaction_channel": 30,
        "debit_credit_indicator": 10, "description": 500,
        "merchant_name": 200, "reference_number": 50,
        "transaction_status": 20,
    },
    id_digits=18,
    audit_columns=("created_ts",),
)

LOAN = DeclaredTable(
    name="loan",
    columns=(
        ("loan_id", LONG), ("loan_number", STR), ("customer_id", LONG),
        ("product_id", LONG), ("branch_id", LONG), ("loan_status", STR),
        ("origination_date", DATE), ("maturity_date", DATE),
        ("original_principal", MONEY), ("current_principal_balance", MONEY),
        ("interest_rate", RATE), ("term_months", INT),
        ("payment_frequency", STR), ("next_payment_date", DATE),
        ("days_past_due", INT), ("collateral_type", STR),
        ("created_ts", TS), ("updated_ts", TS),
    ),
    required=("loan_id", "loan_number", "customer_id", "product_id",
              "branch_id", "loan_status", "origination_date", "maturity_date",
              "original_principal", "current_principal_balance",
              "interest_rate", "term_months"),
    max_lengths={"loan_number": 20, "loan_status": 20,
                 "payment_frequency": 20, "collateral_type": 50},
    id_digits=12,
    audit_columns=("created_ts", "updated_ts"),
)

LOAN_PAYMENT = DeclaredTable(
    name="loan_payment",
    columns=(
        ("loan_payment_id", LONG), ("loan_id", LONG),
        ("scheduled_payment_date", DATE), ("actual_payment_date", DATE),
        ("scheduled_amount", MONEY), ("total_payment_amount", MONEY),
        ("principal_amount", MONEY), ("interest_amount", MONEY),
        ("fee_amount", MONEY), ("payment_status", STR),
        ("payment_method", STR), ("created_ts", TS), ("updated_ts", TS),
    ),
    required=("loan_payment_id", "loan_id", "scheduled_payment_date",
              "payment_status"),
    max_lengths={"payment_status": 20, "payment_method": 20},
    id_digits=18,
    audit_columns=("created_ts", "updated_ts"),
)

ACCOUNT_BALANCE_SNAPSHOT = DeclaredTable(
    name="account_balance_snapshot",
    columns=(
        ("balance_snapshot_id", LONG), ("account_id", LONG),
        ("snapshot_date", DATE), ("current_balance", MONEY), ("created_ts", TS),
    ),
    required=("balance_snapshot_id", "account_id", "snapshot_date", "created_ts"),
    max_lengths={},
    id_digits=18,
    audit_columns=("created_ts",),
)

LOAN_SNAPSHOT = DeclaredTable(
    name="loan_snapshot",
    columns=(
        ("loan_snapshot_id", LONG), ("loan_id", LONG), ("snapshot_date", DATE),
        ("loan_status", STR), ("current_principal_balance", MONEY),
        ("days_past_due", INT), ("created_ts", TS),
    ),
    required=("loan_snapshot_id", "loan_id", "snapshot_date", "loan_status",
              "current_principal_balance", "created_ts"),
    max_lengths={"loan_status": 20},
    id_digits=18,
    audit_columns=("created_ts",),
)

# The eight tables in load order: parents before children.
TABLES: dict[str, DeclaredTable] = {
    t.name: t
    for t in (BRANCH, PRODUCT, BANK_CUSTOMER, ACCOUNT, RELATIONSHIP,
              ACCOUNT_TRANSACTION, LOAN, LOAN_PAYMENT)
}

# Periodic snapshots kept beside the raw tables; the loader does not take them.
SNAPSHOTS: dict[str, DeclaredTable] = {
    t.name: t for t in (ACCOUNT_BALANCE_SNAPSHOT, LOAN_SNAPSHOT)
}

# Foreign keys: (child table, child column, parent table). Each points at the
# parent's first column.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("bank_customer", "primary_branch_id", "branch"),
    ("account", "branch_id", "branch"),
    ("account_transaction", "branch_id", "branch"),
    ("loan", "branch_id", "branch"),
    ("account", "product_id", "product"),
    ("loan", "product_id", "product"),
    ("customer_account_relationship", "customer_id", "bank_customer"),
    ("loan", "customer_id", "bank_customer"),
    ("customer_account_relationship", "account_id", "account"),
    ("account_transaction", "account_id", "account"),
    ("loan_payment", "loan_id", "loan"),
)

# Business keys declared unique besides each table's first column.
BUSINESS_KEYS: tuple[tuple[str, str], ...] = (
    ("branch", "branch_code"),
    ("product", "product_code"),
    ("bank_customer", "customer_number"),
    ("account", "account_number"),
    ("loan", "loan_number"),
)
