"""The declared data tests over the staged models and the marts.

Four kinds of test, all ignoring NULLs except not_null itself:

* ``not_null``: rows whose column is NULL;
* ``unique``: distinct non-NULL values held by more than one row;
* ``accepted_values``: distinct non-NULL values outside the list (exact
  comparison; booleans and integers by value);
* ``relationships``: child rows whose non-NULL key has no parent key.

Tests of one kind on one model share one pass; all relationship tests share
one anti join. All tests form one
union, so a run reports every test, passing or not.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.operators.checks import union_all
from ledgerline.plans.concurrent import run_together
from ledgerline.plans.marts import read_mart
from ledgerline.plans.warehouse import BankWarehouse
from ledgerline.session import stored

BOOL = (True, False)

# (model, column, test, argument). The argument is the accepted list, or the
# (parent model, parent column) of a relationship.
DECLARED_TESTS: tuple[tuple[str, str, str, object], ...] = (
    ("stg_branch", "branch_id", "unique", None),
    ("stg_branch", "branch_id", "not_null", None),
    ("stg_customer", "customer_id", "unique", None),
    ("stg_customer", "customer_id", "not_null", None),
    ("stg_customer", "branch_id", "relationships", ("stg_branch", "branch_id")),
    ("stg_customer", "customer_status", "accepted_values", ("ACTIVE", "INACTIVE", "DECEASED")),
    ("stg_customer_account_relationship", "relationship_id", "unique", None),
    ("stg_customer_account_relationship", "relationship_id", "not_null", None),
    ("stg_customer_account_relationship", "customer_id", "not_null", None),
    ("stg_customer_account_relationship", "account_id", "not_null", None),
    ("stg_customer_account_relationship", "customer_id", "relationships",
     ("stg_customer", "customer_id")),
    ("stg_customer_account_relationship", "account_id", "relationships",
     ("stg_account", "account_id")),
    ("stg_account", "account_id", "unique", None),
    ("stg_account", "account_number", "unique", None),
    ("stg_account", "account_id", "not_null", None),
    ("stg_account", "account_number", "not_null", None),
    ("stg_account", "product_id", "not_null", None),
    ("stg_account", "branch_id", "not_null", None),
    ("stg_account", "account_status", "not_null", None),
    ("stg_account", "open_date", "not_null", None),
    ("stg_account", "branch_id", "relationships", ("stg_branch", "branch_id")),
    ("stg_account", "account_status", "accepted_values",
     ("ACTIVE", "CLOSED", "DORMANT", "FROZEN", "CHARGED_OFF")),
    ("dim_customer", "customer_id", "unique", None),
    ("dim_customer", "customer_id", "not_null", None),
    ("dim_customer", "customer_status", "not_null", None),
    ("dim_customer", "total_account_count", "not_null", None),
    ("dim_customer", "active_account_count", "not_null", None),
    ("dim_customer", "customer_tenure_days", "not_null", None),
    ("dim_customer", "branch_id", "relationships", ("stg_branch", "branch_id")),
    ("dim_customer", "age_group", "accepted_values",
     ("UNKNOWN", "MINOR", "18-29", "30-44", "45-59", "60+")),
    ("dim_customer", "active_customer_flag", "accepted_values", BOOL),
    ("dim_customer", "multi_account_customer_flag", "accepted_values", BOOL),
    ("dim_loan", "loan_id", "not_null", None),
    ("dim_loan", "loan_number", "not_null", None),
    ("dim_loan", "customer_id", "not_null", None),
    ("dim_loan", "product_id", "not_null", None),
    ("dim_loan", "branch_id", "not_null", None),
    ("dim_loan", "loan_status", "not_null", None),
    ("dim_loan", "delinquency_bucket", "not_null", None),
    ("dim_loan", "active_loan_flag", "not_null", None),
    ("dim_loan", "delinquent_flag", "not_null", None),
    ("dim_loan", "loan_id", "unique", None),
    ("dim_loan", "loan_number", "unique", None),
    ("dim_loan", "delinquency_bucket", "accepted_values",
     ("CURRENT", "1_29_DAYS", "30_59_DAYS", "60_89_DAYS", "90_PLUS_DAYS", "UNKNOWN")),
    ("dim_loan", "active_loan_flag", "accepted_values", BOOL),
    ("dim_loan", "delinquent_flag", "accepted_values", BOOL),
    ("fct_loan_payment", "loan_payment_id", "not_null", None),
    ("fct_loan_payment", "loan_id", "not_null", None),
    ("fct_loan_payment", "scheduled_payment_date", "not_null", None),
    ("fct_loan_payment", "payment_status", "not_null", None),
    ("fct_loan_payment", "late_payment_flag", "not_null", None),
    ("fct_loan_payment", "overdue_payment_flag", "not_null", None),
    ("fct_loan_payment", "loan_payment_id", "unique", None),
    ("fct_loan_payment", "loan_id", "relationships", ("dim_loan", "loan_id")),
    ("fct_loan_payment", "late_payment_flag", "accepted_values", BOOL),
    ("fct_loan_payment", "overdue_payment_flag", "accepted_values", BOOL),
    ("dim_account", "account_id", "not_null", None),
    ("dim_account", "account_number", "not_null", None),
    ("dim_account", "interest_bearing_flag", "not_null", None),
    ("dim_account", "secured_flag", "not_null", None),
    ("dim_account", "product_active_flag", "not_null", None),
    ("dim_account", "account_status", "not_null", None),
    ("dim_account", "open_date", "not_null", None),
    ("dim_account", "total_customer_count", "not_null", None),
    ("dim_account", "active_customer_count", "not_null", None),
    ("dim_account", "active_ownership_percentage", "not_null", None),
    ("dim_account", "joint_account_flag", "not_null", None),
    ("dim_account", "account_age_days", "not_null", None),
    ("dim_account", "account_age_months", "not_null", None),
    ("dim_account", "open_account_flag", "not_null", None),
    ("dim_account", "negative_balance_flag", "not_null", None),
    ("dim_account", "overdraft_limit_exceeded_flag", "not_null", None),
    ("dim_account", "account_id", "unique", None),
    ("dim_account", "interest_bearing_flag", "accepted_values", BOOL),
    ("dim_account", "secured_flag", "accepted_values", BOOL),
    ("dim_account", "product_active_flag", "accepted_values", BOOL),
    ("dim_account", "joint_account_flag", "accepted_values", BOOL),
    ("dim_account", "open_account_flag", "accepted_values", BOOL),
    ("dim_account", "negative_balance_flag", "accepted_values", BOOL),
    ("dim_account", "overdraft_limit_exceeded_flag", "accepted_values", BOOL),
    ("dim_account", "branch_id", "relationships", ("stg_branch", "branch_id")),
    ("fct_account_transaction", "transaction_id", "not_null", None),
    ("fct_account_transaction", "account_id", "not_null", None),
    ("fct_account_transaction", "transaction_date", "not_null", None),
    ("fct_account_transaction", "weekend_flag", "not_null", None),
    ("fct_account_transaction", "debit_credit_indicator", "not_null", None),
    ("fct_account_transaction", "transaction_status", "not_null", None),
    ("fct_account_transaction", "amount", "not_null", None),
    ("fct_account_transaction", "credit_transaction_count", "not_null", None),
    ("fct_account_transaction", "debit_transaction_count", "not_null", None),
    ("fct_account_transaction", "posted_flag", "not_null", None),
    ("fct_account_transaction", "exception_transaction_flag", "not_null", None),
    ("fct_account_transaction", "fee_transaction_flag", "not_null", None),
    ("fct_account_transaction", "transaction_id", "unique", None),
    ("fct_account_transaction", "account_id", "relationships", ("dim_account", "account_id")),
    ("fct_account_transaction", "weekend_flag", "accepted_values", BOOL),
    ("fct_account_transaction", "debit_credit_indicator", "accepted_values", ("DEBIT", "CREDIT")),
    ("fct_account_transaction", "credit_transaction_count", "accepted_values", (0, 1)),
    ("fct_account_transaction", "debit_transaction_count", "accepted_values", (0, 1)),
    ("fct_account_transaction", "posted_flag", "accepted_values", BOOL),
    ("fct_account_transaction", "exception_transaction_flag", "accepted_values", BOOL),
    ("fct_account_transaction", "fee_transaction_flag", "accepted_values", BOOL),
)


def _stacked(df: DataFrame, columns: list[str], cast: str) -> DataFrame:
    """(column_name, value) pairs of ``columns``, one per row and column, NULL
    values left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs)).filter(F.col("value").isNotNull()))


def run_data_tests(models: dict[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """Evaluate ``tests`` over ``models`` (name -> DataFrame); one row per test.

    Per model, the not_null tests are one aggregate, the accepted_values tests
    one pass over stacked (column, offending value) pairs, and the unique tests
    one grouping of stacked (column, value) pairs. All relationship tests
    together are one anti join of stacked (test, key) pairs against the
    parents' keys. No step expands rows once per distinct aggregate.
    """
    spark = next(iter(models.values())).sparkSession
    not_null: dict[str, list[str]] = {}
    accepted: dict[str, list[tuple[str, tuple]]] = {}
    unique: dict[str, list[str]] = {}
    links: list[tuple[int, str, str, str, str]] = []
    for model, column, test, arg in tests:
        if test == "not_null":
            not_null.setdefault(model, []).append(column)
        elif test == "accepted_values":
            accepted.setdefault(model, []).append((column, arg))
        elif test == "unique":
            unique.setdefault(model, []).append(column)
        elif test == "relationships":
            links.append((len(links), model, column, *arg))
        else:
            raise ValueError(f"unknown test kind {test!r}")

    frames = []
    for model, columns in not_null.items():
        one_row = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}")
                                      for i, c in enumerate(columns)])
        # One stack expression turns the counts into one row per test.
        rows = ", ".join(f"'{model}', '{c}', 'not_null', CAST(_{i} AS BIGINT)"
                         for i, c in enumerate(columns))
        frames.append(one_row.selectExpr(
            f"stack({len(columns)}, {rows}) AS (model, column_name, test, failures)"))

    # Values outside their lists are rare; only they are stacked and counted,
    # so the check is one filtered pass, not one distinct aggregate per column.
    declared_values = spark.createDataFrame(
        [(m, c, "accepted_values") for m, items in accepted.items() for c, _ in items],
        "model string, column_name string, test string")
    outside = union_all([
        models[m].select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
                            F.col(c).cast("string")).alias("value"))
            for c, allowed in items])))
        .filter(F.col("value").isNotNull()).distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
        .withColumn("model", F.lit(m))
        for m, items in accepted.items()])
    frames.append(declared_values.join(outside, ["model", "column_name"], "left")
                  .select("model", "column_name", "test",
                          F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))

    declared = spark.createDataFrame(
        [(m, c, "unique") for m, cols in unique.items() for c in cols],
        "model string, column_name string, test string")
    repeated = union_all([
        _stacked(models[m], cols, "string").groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
        .withColumn("model", F.lit(m))
        for m, cols in unique.items()])
    frames.append(declared.join(repeated, ["model", "column_name"], "left")
                  .select("model", "column_name", "test",
                          F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))

    if links:
        link_tests = spark.createDataFrame(
            [(i, m, c) for i, m, c, _, _ in links], "test_id int, model string, column_name string")
        children = union_all([models[m].select(F.lit(i).alias("test_id"),
                                               F.col(c).cast("bigint").alias("key"))
                              for i, m, c, _, _ in links]).filter(F.col("key").isNotNull())
        parents = union_all([models[pm].select(F.lit(i).alias("test_id"),
                                               F.col(pc).cast("bigint").alias("key"))
                             for i, _, _, pm, pc in links])
        missing = (children.join(parents, ["test_id", "key"], "left_anti")
                   .groupBy("test_id").agg(F.count(F.lit(1)).alias("failures")))
        frames.append(link_tests.join(missing, "test_id", "left").select(
            "model", "column_name", F.lit("relationships").alias("test"),
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    return union_all(frames).withColumn("passed", F.col("failures") == 0)


def data_test_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  marts_dir: str | None = None) -> DataFrame:
    """Run all declared tests over the staged models and marts built from the
    raw tables in ``data_dir``.

    With ``marts_dir`` (the folder ``build_marts`` stored into), the marts are
    read from there. Otherwise the tested columns of each mart are computed and
    stored once, so that the tests don't repeat its joins. Staged models are
    lazy views over the raw tables.
    """
    wh = BankWarehouse(spark, data_dir, as_of)
    tested = {(m, c) for m, c, _, _ in DECLARED_TESTS} | {
        a for _, _, t, a in DECLARED_TESTS if t == "relationships"}
    columns = {m: sorted(c for n, c in tested if n == m) for m, _ in tested}
    models = {m: getattr(wh, m).select(columns[m]) for m in columns}
    marts = [m for m in columns if m in BankWarehouse.MARTS]
    if marts_dir:
        models |= {m: read_mart(spark, marts_dir, m, columns[m]) for m in marts}
    else:
        models |= run_together({m: partial(stored, models[m], m) for m in marts})
    return run_data_tests(models)
