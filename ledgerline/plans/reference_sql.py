"""Reference SQL: independent DuckDB statements of what the jobs return.

Each statement reads the raw tables registered as views under their own
names. Shared definitions (the staged models, the enriched models and marts,
the business-rule results) are common table expressions kept in their own
files in ``sql/``; a job's file holds its final SELECT. A job without a file
of its own is one of the shared models and selects it whole. The tests
compare each job with its reference statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_SHARED = ("staged_models", "enriched_models", "rule_results")

# Models defined in the shared files and selected whole.
SHARED_MODELS = (
    "stg_branch", "stg_product", "stg_customer", "stg_account",
    "stg_customer_account_relationship", "stg_account_transaction", "stg_loan",
    "stg_loan_payment", "account_relationship_summary", "customer_relationship_summary",
    "loan_payment_summary", "int_account", "int_account_transaction", "int_loan",
    "int_loan_payment", "dim_account", "dim_customer", "dim_loan", "fct_account_transaction",
    "fct_loan_payment",
)

# Models whose shared definition carries extra columns; the job keeps these.
_MODEL_COLUMNS = {
    "account_metrics": None,
    "loan_metrics": None,
    "payment_metrics": (
        "loan_payment_id, loan_id, scheduled_payment_month, actual_payment_month, "
        "scheduled_payment_year, scheduled_payment_month_number, payment_days_from_due_date, "
        "late_payment_flag, early_payment_flag, on_time_payment_flag, payment_variance_amount, "
        "calculated_payment_amount, payment_allocation_variance, principal_payment_ratio, "
        "interest_payment_ratio, fee_payment_ratio, paid_flag, partial_payment_flag, "
        "payment_failure_flag, reversed_payment_flag, overdue_payment_flag"),
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    if path.exists():
        return path.read_text()
    if name in SHARED_MODELS:
        return f"SELECT * FROM {name}"
    if name in _MODEL_COLUMNS:
        return f"SELECT {_MODEL_COLUMNS[name] or '*'} FROM {name}"
    return None


def reference_sql(name: str) -> str | None:
    """The full DuckDB statement for job ``name``, or None when it has none."""
    body = _body(name)
    if body is None:
        return None
    return "WITH " + ",\n".join(_read(s).strip() for s in _SHARED) + "\n" + body


def reference_queries() -> dict[str, str]:
    names = set(SHARED_MODELS) | set(_MODEL_COLUMNS) | {
        p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SHARED}
    return {n: reference_sql(n) for n in sorted(names)}
