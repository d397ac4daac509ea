"""Portfolio and activity reports over the marts.

Reports aggregate the marts after they are built. Where a report must count a
transaction or payment once although the feed delivered it twice, it first
collapses the copies by their id (a shuffle on a uniformly spread key), then
aggregates; aggregations run partially on the map side, so one very busy
account or branch does not funnel its raw rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, days_between
from ledgerline.functions.logic import nz, trim_spaces


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast("decimal(28,2)")


def _money_sum_nz(col: str) -> F.Column:
    return F.sum(nz(F.col(col))).cast("decimal(28,2)")


def delinquency_exposure_by_product_type(dim_loan: DataFrame) -> DataFrame:
    """Outstanding principal, loans and late payments per product type and
    delinquency bucket."""
    return dim_loan.groupBy("product_type", "delinquency_bucket").agg(
        F.count(F.lit(1)).alias("loan_count"),
        _money_sum("current_principal_balance").alias("outstanding_principal"),
        F.sum("late_payment_count").cast("bigint").alias("late_payment_count"),
        F.count_if("delinquent_flag").alias("delinquent_loan_count"),
    )


def monthly_transaction_summary(fct_txn: DataFrame) -> DataFrame:
    return fct_txn.groupBy("transaction_month", "transaction_category",
                           "transaction_channel", "transaction_status").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum("credit_amount").alias("credit_amount"),
        _money_sum("debit_amount").alias("debit_amount"),
        _money_sum("signed_amount").alias("net_amount"),
        F.count_if("posted_flag").alias("posted_count"),
    )


def distinct_transactions(fct_txn: DataFrame) -> DataFrame:
    """One fact row per transaction_id: repeated deliveries are identical
    copies, so whole-row distinct collapses them with a hash aggregate."""
    return fct_txn.distinct()


def _of_known_accounts(sums: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``sums`` whose account is ``known``.

    An inner join with different accounts, because Spark moves a semi join below the
    aggregation that made the sums: every transaction would then meet the accounts.
    """
    return sums.join(known.select("account_id").distinct(), "account_id")


def account_monthly_flows(txn: DataFrame, known: DataFrame) -> DataFrame:
    """Posted flows per account and month over transactions with their
    measures (``txn``), for the ``known`` accounts.

    Transactions are summed to account-months before they meet the accounts,
    so a busy account is a few rows of that join.
    """
    posted = distinct_transactions(
        txn.filter(F.col("posted_flag")).select(
            "transaction_id", "account_id", "transaction_month", "credit_amount",
            "debit_amount", "signed_amount"))
    flows = posted.groupBy("account_id", "transaction_month").agg(
        _money_sum("credit_amount").alias("credit_amount"),
        _money_sum("debit_amount").alias("debit_amount"),
        _money_sum("signed_amount").alias("net_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return _of_known_accounts(flows, known)


def branch_activity_summary(int_txn: DataFrame) -> DataFrame:
    rows = int_txn.filter(F.col("transaction_branch_id").isNotNull())
    return rows.groupBy("transaction_branch_id", "transaction_year").agg(
        F.max("transaction_branch_name").alias("transaction_branch_name"),
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum("amount").alias("total_amount"),
        F.count_if(~F.col("transaction_branch_id").eqNullSafe(F.col("account_branch_id")))
        .alias("away_count"),
    )


def _loans_by(dim_loan: DataFrame, key: str) -> DataFrame:
    return dim_loan.groupBy(key).agg(
        F.count(F.lit(1)).alias("loan_count"),
        _money_sum("current_principal_balance").alias("outstanding_principal"),
        F.count_if("delinquent_flag").alias("delinquent_loan_count"),
        F.sum(F.when(F.col("delinquent_flag"), F.col("current_principal_balance"))
              .otherwise(F.lit(0))).cast("decimal(28,2)").alias("delinquent_principal"),
    )


def customer_portfolio_overview(dim_customer: DataFrame, dim_loan: DataFrame) -> DataFrame:
    loans = _loans_by(dim_loan, "customer_id").drop("delinquent_principal")
    return (dim_customer.select("customer_id", "customer_name", "active_account_count",
                                "active_customer_flag")
            .join(loans, "customer_id", "left")
            .withColumns({
                "loan_count": F.coalesce("loan_count", F.lit(0)).cast("bigint"),
                "outstanding_principal": F.coalesce(
                    "outstanding_principal", F.lit(0)).cast("decimal(28,2)"),
                "delinquent_loan_count": F.coalesce(
                    "delinquent_loan_count", F.lit(0)).cast("bigint"),
            }))


def loan_vintage_summary(dim_loan: DataFrame) -> DataFrame:
    return (dim_loan.withColumn("origination_year", F.year("origination_date"))
            .groupBy("origination_year", "product_type").agg(
                F.count(F.lit(1)).alias("loan_count"),
                _money_sum("original_principal").alias("original_principal"),
                _money_sum("current_principal_balance").alias("outstanding_principal"),
                F.count_if("charged_off_flag").alias("charged_off_count"),
                F.count_if("paid_off_flag").alias("paid_off_count"),
            ))


def payment_collection_monthly(fct_payment: DataFrame) -> DataFrame:
    return fct_payment.groupBy("scheduled_payment_month").agg(
        F.count(F.lit(1)).alias("payment_count"),
        _money_sum_nz("scheduled_amount").alias("scheduled_amount"),
        _money_sum_nz("total_payment_amount").alias("collected_amount"),
        F.count_if("paid_flag").alias("paid_count"),
        F.count_if("late_payment_flag").alias("late_count"),
        F.count_if("payment_failure_flag").alias("failure_count"),
        F.count_if("overdue_payment_flag").alias("overdue_count"),
    )


def overdue_payments_report(int_payment: DataFrame, as_of) -> DataFrame:
    overdue = int_payment.filter(F.col("overdue_payment_flag"))
    return overdue.select(
        "loan_payment_id", "loan_id", "loan_number", "customer_id",
        "customer_name", "scheduled_payment_date",
        days_between(F.col("scheduled_payment_date"), as_date(as_of)).alias("days_overdue"),
        "scheduled_amount", "payment_status").distinct()


def dormant_account_report(dim_account: DataFrame) -> DataFrame:
    return (dim_account
            .filter(F.col("open_account_flag")
                    & F.col("account_activity_status").isin("INACTIVE_OVER_180_DAYS", "UNKNOWN"))
            .select("account_id", "account_number", "product_code", "branch_name",
                    "account_status", "last_activity_date", "days_since_last_activity",
                    "account_activity_status", "active_customer_count"))


def overdraft_exception_report(int_account: DataFrame) -> DataFrame:
    return (int_account.filter(F.col("overdraft_limit_exceeded_flag"))
            .select("account_id", "account_number", "branch_name", "account_status",
                    "current_balance", "overdraft_limit",
                    (-(F.col("current_balance") + F.col("overdraft_limit")))
                    .cast("decimal(18,2)").alias("excess_amount")))


def top_merchants_by_spend(txn: DataFrame, known: DataFrame, top_n: int = 10) -> DataFrame:
    """Per year, the ``top_n`` merchants by posted card spend of ``known`` accounts.

    Spend is summed per merchant and account before it meets the accounts.
    The rank filter lets Spark keep only a per-partition top-n of each year
    before the shuffle that ranks a year's merchants together.
    """
    spend = distinct_transactions(
        txn.filter(F.col("posted_flag") & F.col("merchant_name").isNotNull()
                       & (F.col("debit_credit_indicator") == "DEBIT"))
        .select("transaction_id", "transaction_year", "merchant_name", "account_id",
                "debit_amount"))
    by_account = (spend.withColumn("merchant", F.upper(trim_spaces(F.col("merchant_name"))))
                  .groupBy("transaction_year", "merchant", "account_id").agg(
                      _money_sum("debit_amount").alias("spend"), F.count(F.lit(1)).alias("n")))
    merchants = (_of_known_accounts(by_account, known)
                 .groupBy("transaction_year", "merchant").agg(
                     _money_sum("spend").alias("total_spend"),
                     F.sum("n").alias("transaction_count"),
                     F.count(F.lit(1)).alias("account_count")))
    order = Window.partitionBy("transaction_year").orderBy(
        F.col("total_spend").desc(), F.col("merchant").asc())
    return (merchants.withColumn("spend_rank", F.row_number().over(order))
            .filter(F.col("spend_rank") <= top_n)
            .select("transaction_year", "merchant", "spend_rank", "total_spend",
                    "transaction_count", "account_count"))


def payment_reconciliation_breaks(fct_payment: DataFrame) -> DataFrame:
    breaks = fct_payment.filter((F.col("payment_allocation_variance") != 0)
                                | (F.col("payment_variance_amount") != 0))
    return (breaks.select("loan_payment_id", "loan_id", "payment_status", "total_payment_amount",
                          "calculated_payment_amount", "payment_allocation_variance",
                          "payment_variance_amount",
                          (F.col("payment_allocation_variance") != 0).alias("allocation_break"))
            .distinct())


def approx_active_accounts_by_branch_month(txn: DataFrame, known: DataFrame, rel: DataFrame,
                                           rsd: float = 0.01) -> DataFrame:
    """Accounts and linked customers transacting per home branch and month.

    Transactions are first reduced to distinct account-months; the joins to
    accounts (for the branch) and relationships then touch these instead of
    every transaction, and counting them gives the accounts exactly. Customers are estimated with a
    HyperLogLog sketch (relative error ``rsd``) per group; groups are branch
    by month, which does not grow with the data, so sketch memory is bounded.
    """
    keys = ["account_branch_id", "transaction_month"]
    active = (txn.select("transaction_month", "account_id").distinct()
              .join(known, "account_id").select(*keys, "account_id"))
    accounts = active.groupBy(*keys).agg(F.count(F.lit(1)).alias("approx_accounts"))
    # Kept apart from the account count: one aggregate mixing a distinct count
    # with the sketch would carry a sketch per account.
    customers = (active.join(rel.select("account_id", "customer_id"), "account_id", "left")
                 .groupBy(*keys).agg(
                     F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))
    return accounts.join(customers, keys, "inner").select(*keys, "approx_accounts",
                                                          "approx_customers")


def approx_amount_quantiles_by_type(fct_txn: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of posted amounts per type and
    year, from mergeable quantile sketches (relative rank error 1/accuracy)."""
    posted = distinct_transactions(
        fct_txn.filter(F.col("posted_flag"))
        .select("transaction_id", "transaction_type", "transaction_year", "amount"))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (posted.groupBy("transaction_type", "transaction_year")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("transaction_count"))
            .select("transaction_type", "transaction_year",
                    *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                      for i, name in enumerate(("p25", "p50", "p75", "p99"))],
                    "transaction_count"))


def branch_portfolio_summary(branch_stg: DataFrame, int_account: DataFrame,
                             dim_loan: DataFrame) -> DataFrame:
    deposits = (int_account.filter(F.col("open_account_flag"))
                .groupBy("branch_id").agg(
                    F.count(F.lit(1)).alias("open_account_count"),
                    _money_sum_nz("current_balance").alias("deposit_balance")))
    loans = _loans_by(dim_loan, "branch_id").drop("delinquent_loan_count")
    zero = {c: F.coalesce(c, F.lit(0)).cast("bigint")
            for c in ("open_account_count", "loan_count")}
    zero_money = {c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)")
                  for c in ("deposit_balance", "outstanding_principal", "delinquent_principal")}
    return (branch_stg.select("branch_id", "branch_name", "branch_status")
            .join(deposits, "branch_id", "left")
            .join(loans, "branch_id", "left")
            .withColumns({**zero, **zero_money})
            .select("branch_id", "branch_name", "branch_status", "open_account_count",
                    "deposit_balance", "loan_count", "outstanding_principal",
                    "delinquent_principal"))


def deposit_balances_by_product(int_account: DataFrame) -> DataFrame:
    return int_account.groupBy("product_code", "account_status", "product_category",
                               "product_type").agg(
        F.count(F.lit(1)).alias("account_count"),
        _money_sum_nz("current_balance").alias("current_balance"),
        _money_sum_nz("available_balance").alias("available_balance"),
        F.count_if("negative_balance_flag").alias("negative_balance_count"),
        F.count_if("joint_account_flag").alias("joint_account_count"),
    )


def customer_segment_summary(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.groupBy("branch_id", "age_group").agg(
        F.max("branch_name").alias("branch_name"),
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if("active_customer_flag").alias("active_customer_count"),
        F.count_if("multi_account_customer_flag").alias("multi_account_customer_count"),
        F.avg("customer_tenure_days").cast("double").alias("avg_tenure_days"),
    )


def credit_debit_invariant(fct_txn: DataFrame) -> DataFrame:
    """Fact rows (one per transaction) where credit minus debit is not the
    signed amount."""
    rows = distinct_transactions(fct_txn.select(
        "transaction_id", "debit_credit_indicator", "amount", "signed_amount",
        "credit_amount", "debit_amount"))
    return rows.filter(~(F.col("credit_amount") - F.col("debit_amount"))
                       .eqNullSafe(F.col("signed_amount")))


def loan_payment_tieout(dim_loan: DataFrame, fct_payment: DataFrame) -> DataFrame:
    facts = fct_payment.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        _money_sum_nz("total_payment_amount").alias("fact_total_paid"))
    return (dim_loan.select("loan_id",
                            F.col("scheduled_payment_count").alias("dim_scheduled_count"),
                            F.col("total_payment_amount").alias("dim_total_paid"))
            .join(facts, "loan_id", "left")
            .withColumns({
                "payment_rows": F.coalesce("payment_rows", F.lit(0)).cast("bigint"),
                "fact_total_paid": F.coalesce("fact_total_paid", F.lit(0)).cast("decimal(28,2)"),
            })
            .withColumn("matches", (F.col("payment_rows") == F.col("dim_scheduled_count"))
                        & (F.col("fact_total_paid") == F.col("dim_total_paid")))
            .select("loan_id", "payment_rows", "dim_scheduled_count", "fact_total_paid",
                    "dim_total_paid", "matches"))


def product_performance_summary(int_account: DataFrame, dim_loan: DataFrame,
                                fct_txn: DataFrame) -> DataFrame:
    """Per product: open deposit accounts and balances, loans with outstanding
    and delinquent principal, and posted transaction volume on the product's
    accounts (each delivered transaction once).

    Each side is aggregated to one row per product before the joins, so the
    joins touch one row per product.
    """
    deposits = (int_account.filter(F.col("open_account_flag"))
                .groupBy("product_id").agg(
                    F.count(F.lit(1)).alias("open_account_count"),
                    _money_sum_nz("current_balance").alias("deposit_balance")))
    lending = _loans_by(dim_loan, "product_id").drop("delinquent_loan_count")
    activity = (distinct_transactions(
        fct_txn.filter(F.col("posted_flag")).select("transaction_id", "product_id", "amount"))
        .groupBy("product_id").agg(
            F.count(F.lit(1)).alias("posted_transaction_count"),
            _money_sum("amount").alias("posted_transaction_amount")))
    products = (int_account.select("product_id", "product_code", "product_category",
                                   "product_type")
                .unionByName(dim_loan.select("product_id", "product_code", "product_category",
                                             "product_type"))
                .distinct())
    counts = ("open_account_count", "loan_count", "posted_transaction_count")
    money = ("deposit_balance", "outstanding_principal", "delinquent_principal",
             "posted_transaction_amount")
    return (products.join(deposits, "product_id", "left")
            .join(lending, "product_id", "left")
            .join(activity, "product_id", "left")
            .withColumns({**{c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts},
                          **{c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in money}})
            .select("product_id", "product_code", "product_category", "product_type",
                    "open_account_count", "deposit_balance", "loan_count",
                    "outstanding_principal", "delinquent_principal",
                    "posted_transaction_count", "posted_transaction_amount"))


def customer_transaction_activity(txn: DataFrame, known: DataFrame,
                                  rel: DataFrame) -> DataFrame:
    """Per customer and month, posted credits, debits, net flow and
    transactions over the accounts the customer holds (relationship flagged
    active); a joint account's activity counts once for each holder.

    Transactions are reduced to one row per account and month first, so the
    many-to-many join to holders touches account-months, not transactions.
    """
    flows = account_monthly_flows(txn, known)
    holders = (rel.filter(F.col("active_flag") == F.lit(True))
               .select("customer_id", "account_id").distinct())
    return (flows.join(holders, "account_id", "inner")
            .groupBy("customer_id", "transaction_month").agg(
                F.count(F.lit(1)).alias("account_count"),
                _money_sum("credit_amount").alias("credit_amount"),
                _money_sum("debit_amount").alias("debit_amount"),
                _money_sum("net_amount").alias("net_amount"),
                F.sum("transaction_count").cast("bigint").alias("transaction_count")))


def loan_payment_history(allocated: DataFrame, payment: DataFrame) -> DataFrame:
    """Each replayed payment next to its recorded principal, interest and fee
    (NULL as 0), with the recorded-minus-replayed differences."""
    recorded = payment.select(
        "loan_payment_id", "scheduled_payment_date", "payment_status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(f"recorded_{c}")
          for c in ("principal_amount", "interest_amount", "fee_amount")]).distinct()
    joined = allocated.join(recorded, "loan_payment_id", "inner")
    return joined.select(
        "loan_payment_id", "loan_id", "instalment_number", "scheduled_payment_date",
        "payment_status", "recorded_principal_amount", "principal_amount",
        "recorded_interest_amount", "interest_amount", "recorded_fee_amount", "fee_amount",
        (F.col("recorded_principal_amount") - F.col("principal_amount")).cast("decimal(18,2)")
        .alias("principal_difference"),
        (F.col("recorded_interest_amount") - F.col("interest_amount")).cast("decimal(18,2)")
        .alias("interest_difference"),
        "closing_balance")
