"""Business rules over the raw tables, and what is built from their results.

Every rule describes a violation; a rule whose inputs are NULL is not broken.
Text is compared exactly as stored, because the rules run before cleaning.
A rule set for one table evaluates all its row-level rules in one pass: each
row yields an array of the rules it breaks, which is exploded and made
distinct (exact repeated rows give one result). Rules that need another row
(duplicate keys) or another table (missing parents) add a boolean column
through an aggregate or a join first.

Each result row is (table_name, record_id, rule, category, severity).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.logic import nz
from ledgerline.operators.checks import missing_values, union_all

ERROR = "error"
WARN = "warn"

CATEGORIES = ("completeness", "uniqueness", "validity", "consistency",
              "referential_integrity", "timeliness")

RULE_TABLES = ("branch", "product", "bank_customer", "account",
               "customer_account_relationship", "account_transaction", "loan",
               "loan_payment")

OWNER_TYPES = ("PRIMARY_OWNER", "JOINT_OWNER", "TRUSTEE")


@dataclass(frozen=True)
class Rule:
    name: str
    category: str
    broken: F.Column
    severity: str = ERROR


def evaluate(df: DataFrame, table: str, key: str, rules: list[Rule]) -> DataFrame:
    """Results of ``rules`` over ``df``: one row per distinct id and broken
    rule."""
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(r.broken, F.lit(False)),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.category).alias("category"),
                        F.lit(r.severity).alias("severity")))
        for r in rules]))
    return (df.select(F.col(key).alias("record_id"), F.explode(hits).alias("h"))
            .select(F.lit(table).alias("table_name"), "record_id", "h.rule",
                    "h.category", "h.severity")
            .distinct())


def with_shared_flag(df: DataFrame, column: str, flag_name: str) -> DataFrame:
    """Flag rows whose non-NULL ``column`` value is held by more than one row.

    Counting per value is a partial aggregate, so a value shared by very many
    rows does not gather them in one task before the count.
    """
    shared = (df.filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count_distinct(df.columns[0]).alias("_n"))
              .filter(F.col("_n") > 1)
              .select(column, F.lit(True).alias(flag_name)))
    return df.join(shared, column, "left")


def with_parent_flag(df: DataFrame, column: str, parent_keys: DataFrame,
                     flag_name: str) -> DataFrame:
    """Flag rows whose ``column`` value exists among ``parent_keys`` (a
    one-column frame). Rows with a NULL value get NULL.

    Only the values without a parent, found from the different values, are
    joined back to the rows: a few keys, however busy any one value is. Rows without
    a value match none of them, and are spread over the tasks by their first column.
    """
    missing = (missing_values(df, column, parent_keys, parent_keys.columns[0])
               .select(column, F.lit(False).alias(flag_name), F.xxhash64(column).alias("_apart")))
    apart = F.xxhash64(column)
    apart = F.when(F.col(column).isNull(), F.xxhash64(df.columns[0])).otherwise(apart)
    return (df.withColumn("_apart", apart).join(missing, [column, "_apart"], "left")
            .select(*df.columns, flag_name)
            .withColumn(flag_name, F.when(F.col(column).isNotNull(),
                                          F.coalesce(F.col(flag_name), F.lit(True)))))


def rules_branch(branch: DataFrame) -> DataFrame:
    b = with_shared_flag(branch, "branch_code", "_dup")
    status, close, open_ = F.col("branch_status"), F.col("close_date"), F.col("open_date")
    return evaluate(b, "branch", "branch_id", [
        Rule("duplicate_branch_code", "uniqueness", F.col("_dup")),
        Rule("active_with_close_date", "consistency", (status == "ACTIVE") & close.isNotNull()),
        Rule("closed_without_close_date", "completeness", (status == "CLOSED") & close.isNull()),
        Rule("close_before_open", "timeliness", close < open_),
    ])


def rules_product(product: DataFrame) -> DataFrame:
    p = with_shared_flag(product, "product_code", "_dup")
    cat = F.col("product_category")
    return evaluate(p, "product", "product_id", [
        Rule("duplicate_product_code", "uniqueness", F.col("_dup")),
        Rule("invalid_product_category", "validity", ~cat.isin("DEPOSIT", "LOAN")),
        Rule("secured_deposit", "consistency", (cat == "DEPOSIT") & (F.col("secured_flag") == F.lit(True))),
        Rule("expires_before_effective", "timeliness",
             F.col("expiration_date") < F.col("effective_date")),
    ])


def rules_customer(customer: DataFrame, as_of) -> DataFrame:
    c = with_shared_flag(customer, "customer_number", "_dup")
    ctype = F.col("customer_type")
    individual = ctype == "INDIVIDUAL"
    since, dob = F.col("customer_since_date"), F.col("date_of_birth")
    return evaluate(c, "bank_customer", "customer_id", [
        Rule("duplicate_customer_number", "uniqueness", F.col("_dup")),
        Rule("invalid_customer_type", "validity", ~ctype.isin("INDIVIDUAL", "BUSINESS")),
        Rule("individual_missing_fields", "completeness",
             individual & (F.col("first_name").isNull() | F.col("last_name").isNull()
                           | dob.isNull())),
        Rule("business_missing_name", "completeness",
             (ctype == "BUSINESS") & F.col("business_name").isNull()),
        Rule("minor_at_start", "consistency", individual & (since < F.add_months(dob, 216))),
        Rule("since_in_future", "timeliness", since > as_date(as_of)),
        Rule("negative_income", "validity", F.col("annual_income") < 0),
        Rule("invalid_risk_rating", "validity", ~F.col("risk_rating").isin("LOW", "MEDIUM", "HIGH")),
    ])


def rules_account(account: DataFrame, product: DataFrame, branch: DataFrame,
                  as_of) -> DataFrame:
    deposits = product.filter(F.col("product_category") == "DEPOSIT").select("product_id")
    a = with_shared_flag(account, "account_number", "_dup")
    a = with_parent_flag(a, "product_id", deposits, "_deposit")
    a = with_parent_flag(a, "branch_id", branch.select("branch_id"), "_branch")
    status, close, open_ = F.col("account_status"), F.col("close_date"), F.col("open_date")
    return evaluate(a, "account", "account_id", [
        Rule("duplicate_account_number", "uniqueness", F.col("_dup")),
        Rule("no_deposit_product", "referential_integrity", ~F.col("_deposit")),
        Rule("unknown_branch", "referential_integrity", ~F.col("_branch")),
        Rule("open_in_future", "timeliness", open_ > as_date(as_of)),
        Rule("close_before_open", "timeliness", close < open_),
        Rule("closed_without_close_date", "completeness", (status == "CLOSED") & close.isNull()),
        Rule("active_with_close_date", "consistency", (status == "ACTIVE") & close.isNotNull()),
        Rule("negative_interest_rate", "validity", F.col("interest_rate") < 0),
        Rule("negative_overdraft_limit", "validity", F.col("overdraft_limit") < 0),
    ])


def rules_relationship(rel: DataFrame) -> DataFrame:
    end = F.col("relationship_end_date")
    return evaluate(rel, "customer_account_relationship", "relationship_id", [
        Rule("invalid_relationship_type", "validity",
             ~F.col("relationship_type").isin("PRIMARY_OWNER", "JOINT_OWNER",
                                              "AUTHORIZED_SIGNER", "TRUSTEE", "BENEFICIARY")),
        Rule("end_before_start", "timeliness", end < F.col("relationship_start_date")),
        Rule("inactive_without_end_date", "completeness",
             (F.col("active_flag") == F.lit(False)) & end.isNull(), WARN),
    ])


def active_owner_rows(rel: DataFrame, as_of) -> DataFrame:
    """Relationship rows of an active owner: an owning role, flag true, not
    ended before ``as_of``."""
    end = F.col("relationship_end_date")
    return rel.filter(F.col("relationship_type").isin(*OWNER_TYPES)
                      & (F.col("active_flag") == F.lit(True))
                      & (end.isNull() | (end >= as_date(as_of))))


def _account_result(df: DataFrame, rule: str, severity: str) -> DataFrame:
    return df.select(F.lit("account").alias("table_name"),
                     F.col("account_id").alias("record_id"), F.lit(rule).alias("rule"),
                     F.lit("consistency").alias("category"), F.lit(severity).alias("severity"))


def accounts_without_owner(account: DataFrame, rel: DataFrame, as_of) -> DataFrame:
    owners = active_owner_rows(rel, as_of).select("account_id")
    active = account.filter(F.col("account_status") == "ACTIVE").select("account_id")
    return _account_result(active.join(owners, "account_id", "left_anti").distinct(),
                           "no_active_owner", ERROR)


def ownership_not_100(rel: DataFrame, as_of) -> DataFrame:
    sums = (active_owner_rows(rel, as_of).groupBy("account_id").agg(
        F.sum(nz(F.col("ownership_percentage"))).alias("_total"),
        F.count("ownership_percentage").alias("_known")))
    off = sums.filter((F.col("_known") > 0) & (F.col("_total") != F.lit(100)))
    return _account_result(off, "ownership_not_100", WARN)


def rules_transaction(txn: DataFrame, account: DataFrame, branch: DataFrame) -> DataFrame:
    t = with_parent_flag(txn, "account_id", account.select("account_id"), "_account")
    t = with_parent_flag(t, "branch_id", branch.select("branch_id"), "_branch")
    ind, signed, status = (F.col("debit_credit_indicator"), F.col("signed_amount"),
                           F.col("transaction_status"))
    return evaluate(t, "account_transaction", "transaction_id", [
        Rule("unknown_account", "referential_integrity", ~F.col("_account")),
        Rule("negative_amount", "validity", F.col("amount") < 0),
        Rule("sign_mismatch", "consistency",
             ((ind == "CREDIT") & (signed < 0)) | ((ind == "DEBIT") & (signed > 0))),
        Rule("invalid_transaction_status", "validity",
             ~status.isin("POSTED", "PENDING", "REVERSED", "REJECTED")),
        Rule("posted_without_timestamp", "completeness",
             (status == "POSTED") & F.col("posted_ts").isNull()),
        Rule("branch_channel_without_branch", "referential_integrity",
             (F.col("transaction_channel") == "BRANCH")
             & (F.col("branch_id").isNull() | ~F.col("_branch")), WARN),
        Rule("posted_before_transaction", "timeliness",
             F.to_date("posted_ts") < F.col("transaction_date"), WARN),
    ])


def rules_loan(loan: DataFrame, product: DataFrame, customer: DataFrame,
               branch: DataFrame) -> DataFrame:
    loan_products = product.filter(F.col("product_category") == "LOAN").select("product_id")
    secured = product.select("product_id", F.col("secured_flag").alias("_secured")).dropDuplicates(
        ["product_id"])
    l_ = with_shared_flag(loan, "loan_number", "_dup")
    l_ = with_parent_flag(l_, "product_id", loan_products, "_loan_product")
    l_ = with_parent_flag(l_, "customer_id", customer.select("customer_id"), "_customer")
    l_ = with_parent_flag(l_, "branch_id", branch.select("branch_id"), "_branch")
    l_ = l_.join(secured, "product_id", "left")
    status, balance, dpd = (F.col("loan_status"), F.col("current_principal_balance"),
                            F.col("days_past_due"))
    collateral = F.col("collateral_type")
    return evaluate(l_, "loan", "loan_id", [
        Rule("duplicate_loan_number", "uniqueness", F.col("_dup")),
        Rule("no_loan_product", "referential_integrity", ~F.col("_loan_product")),
        Rule("unknown_customer", "referential_integrity", ~F.col("_customer")),
        Rule("unknown_branch", "referential_integrity", ~F.col("_branch")),
        Rule("maturity_not_after_origination", "timeliness",
             F.col("origination_date") >= F.col("maturity_date")),
        Rule("non_positive_principal", "validity", F.col("original_principal") <= 0),
        Rule("negative_balance", "validity", balance < 0),
        Rule("negative_interest_rate", "validity", F.col("interest_rate") < 0),
        Rule("non_positive_term", "validity", F.col("term_months") <= 0),
        Rule("balance_above_principal", "consistency", balance > F.col("original_principal"), WARN),
        Rule("paid_off_with_balance", "consistency", (status == "PAID_OFF") & (balance > 0)),
        Rule("current_past_due", "consistency", (status == "CURRENT") & (dpd > 0), WARN),
        Rule("delinquent_not_past_due", "consistency", (status == "DELINQUENT") & (dpd <= 0)),
        Rule("unsecured_collateral_mismatch", "consistency",
             (F.col("_secured") == F.lit(False)) & collateral.isNotNull()
             & (collateral != "UNSECURED"), WARN),
    ])


def rules_loan_payment(payment: DataFrame, loan: DataFrame) -> DataFrame:
    p = with_parent_flag(payment, "loan_id", loan.select("loan_id"), "_loan")
    total, status = F.col("total_payment_amount"), F.col("payment_status")
    components = nz(F.col("principal_amount")) + nz(F.col("interest_amount")) + nz(F.col("fee_amount"))
    return evaluate(p, "loan_payment", "loan_payment_id", [
        Rule("unknown_loan", "referential_integrity", ~F.col("_loan")),
        Rule("negative_scheduled_amount", "validity", F.col("scheduled_amount") < 0),
        Rule("negative_total", "validity", total < 0, WARN),
        Rule("components_not_sum", "consistency", total.isNotNull() & (components != total)),
        Rule("paid_without_actual_date", "completeness",
             (status == "PAID") & F.col("actual_payment_date").isNull()),
        Rule("missed_with_payment", "consistency", (status == "MISSED") & (total > 0), WARN),
        Rule("invalid_payment_status", "validity",
             ~status.isin("SCHEDULED", "PAID", "PARTIAL", "LATE", "MISSED", "REVERSED")),
    ])


def all_rule_results(raw: dict[str, DataFrame], as_of) -> DataFrame:
    """The union of every rule set's results."""
    return union_all([
        rules_branch(raw["branch"]),
        rules_product(raw["product"]),
        rules_customer(raw["bank_customer"], as_of),
        rules_account(raw["account"], raw["product"], raw["branch"], as_of),
        rules_relationship(raw["customer_account_relationship"]),
        accounts_without_owner(raw["account"], raw["customer_account_relationship"], as_of),
        ownership_not_100(raw["customer_account_relationship"], as_of),
        rules_transaction(raw["account_transaction"], raw["account"], raw["branch"]),
        rules_loan(raw["loan"], raw["product"], raw["bank_customer"], raw["branch"]),
        rules_loan_payment(raw["loan_payment"], raw["loan"]),
    ])


def quarantine_labels(violations: DataFrame) -> DataFrame:
    """Per violating row id: its failed rules in ascending order, and whether
    any of them is an error (the row is quarantined)."""
    return violations.groupBy("table_name", "record_id").agg(
        F.sort_array(F.collect_set("rule")).alias("failed_rules"),
        F.bool_or(F.col("severity") == ERROR).alias("quarantined"))


def quality_scorecard(violations: DataFrame, grid: DataFrame) -> DataFrame:
    """Violations and distinct records per table and category; ``grid`` holds
    every (table_name, category) pair to report, so empty cells show 0."""
    per_record = violations.groupBy("table_name", "category", "record_id").agg(
        F.count(F.lit(1)).alias("_n"))
    counts = per_record.groupBy("table_name", "category").agg(
        F.sum("_n").alias("violations"), F.count("record_id").alias("records"))
    return (grid.join(counts, ["table_name", "category"], "left")
            .select("table_name", "category",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def scorecard_grid(spark) -> DataFrame:
    """Every raw table paired with every quality category."""
    return spark.createDataFrame([(t, c) for t in RULE_TABLES for c in CATEGORIES],
                                 "table_name string, category string")
