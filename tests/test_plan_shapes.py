"""Physical plans stay on the JVM and avoid shapes that break at scale: no
Python evaluation in the models, no Cartesian products, no unpartitioned
window, and the large feeds are never shuffled just to meet a small table."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import reports, warehouse
from tests.conftest import data_root

MODELS = ["int_account", "int_account_transaction", "int_loan", "int_loan_payment",
          "dim_account", "dim_customer", "dim_loan", "fct_account_transaction",
          "fct_loan_payment"]
REPORTS = ["monthly_transaction_summary", "account_monthly_flows", "top_merchants_by_spend",
           "approx_active_accounts_by_branch_month", "branch_portfolio_summary"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS + REPORTS)
def test_plan_shape(spark, name):
    data_dir = os.path.join(data_root(), "sf0.01")
    job = getattr(warehouse, name, None) or getattr(reports, name)
    plan = plan_text(job(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["fct_account_transaction", "int_account_transaction",
                                  "fct_loan_payment", "int_loan_payment"])
def test_facts_join_small_tables_without_shuffling_the_feed(spark, name):
    data_dir = os.path.join(data_root(), "sf0.01")
    plan = plan_text(getattr(warehouse, name)(spark, data_dir))
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["account_monthly_flows", "top_merchants_by_spend",
                                  "approx_active_accounts_by_branch_month",
                                  "customer_transaction_activity"])
def test_busy_accounts_are_summed_before_any_join(spark, name):
    """Without broadcasts, transactions must pass an aggregate before a join."""
    conf = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "-1")
    try:
        plan = plan_text(getattr(reports, name)(spark, os.path.join(data_root(), "sf0.01")))
    finally:
        spark.conf.set(conf, before)
    for scan in [i for i in range(len(plan)) if plan.startswith("account_transaction.parquet", i)]:
        join = plan.rfind("SortMergeJoin", 0, scan)
        assert join >= 0 and "HashAggregate" in plan[join:scan]


@pytest.mark.parametrize("name", ["account_monthly_flows", "top_merchants_by_spend",
                                  "customer_transaction_activity"])
def test_small_account_tables_dont_draw_joins_below_the_sums(spark, name):
    plan = plan_text(getattr(reports, name)(spark, os.path.join(data_root(), "sf0.01")))
    scan = plan.index("account_transaction.parquet")
    join = plan.rfind("BroadcastHashJoin", 0, scan)
    assert join >= 0 and "HashAggregate" in plan[join:scan]
