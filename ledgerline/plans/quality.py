"""Data-quality jobs over the raw tables: declared-schema and key checks,
business rules, quarantine and the quality scorecard."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.operators import checks, rules
from ledgerline.plans.concurrent import run_together
from ledgerline.session import run_dir
from ledgerline.sources.declared import TABLES
from ledgerline.sources.tables import RawTables


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = RawTables(spark, data_dir)
    return {name: tables[name] for name in TABLES}


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_required_columns(_raw(spark, data_dir))


def check_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_declared_keys(_raw(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_accepted_values(_raw(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_raw(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.foreign_key_orphans(_raw(spark, data_dir))


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_non_empty(_raw(spark, data_dir))


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.schema_violations(_raw(spark, data_dir))


def rules_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.rules_branch(raw["branch"])


def rules_product(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.rules_product(raw["product"])


def rules_customer(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.rules_customer(raw["bank_customer"], as_of)


def rules_account(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.rules_account(raw["account"], raw["product"], raw["branch"], as_of)


def rules_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.rules_relationship(raw["customer_account_relationship"])


def accounts_without_owner(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.accounts_without_owner(raw["account"], raw["customer_account_relationship"],
                                        as_of)


def ownership_not_100(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.ownership_not_100(raw["customer_account_relationship"], as_of)


def rules_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.rules_transaction(raw["account_transaction"], raw["account"], raw["branch"])


def rules_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.rules_loan(raw["loan"], raw["product"], raw["bank_customer"], raw["branch"])


def rules_loan_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rules.rules_loan_payment(raw["loan_payment"], raw["loan"])


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            target_dir: str | None = None) -> DataFrame:
    """Store quarantined rows with their labels apart from valid rows, and
    return the labels of every row that breaks a rule.

    Written under ``target_dir`` (by default a new folder in the shared
    checkpoint folder) as ``split_rows`` lays it out.
    """
    target = target_dir or run_dir(spark, "quarantine_invalid_rows")
    raw = _raw(spark, data_dir)
    labels = _store_labels(spark, rules.all_rule_results(raw, as_of), target)
    split_rows(raw, labels, target)
    return labels


def quality_scorecard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    violations = rules.all_rule_results(_raw(spark, data_dir), as_of)
    return rules.quality_scorecard(violations, rules.scorecard_grid(spark))


def _store_labels(spark: SparkSession, violations: DataFrame, target: str) -> DataFrame:
    path = os.path.join(target, "quarantine_labels")
    rules.quarantine_labels(violations).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_rows(raw: dict[str, DataFrame], labels: DataFrame,
               target: str) -> dict[str, tuple[int, int]]:
    """Store every raw table split into valid and quarantined rows; returns the
    rows checked and quarantined per table.

    ``rows/<table>`` is partitioned by ``row_state``: ``valid`` rows, and
    ``quarantined`` ones with their failed rules. Each part is written on its own,
    because Spark sorts all rows of a task to write several parts at once.
    """
    def store(name: str, state: str):
        decl = TABLES[name]

        def job() -> int:
            bad = (labels.filter((F.col("table_name") == name) & F.col("quarantined"))
                   .select(F.col("record_id").alias(decl.key), "failed_rules"))
            if state == "quarantined":
                rows = raw[name].join(bad, decl.key)
            else:
                rows = (raw[name].join(bad, decl.key, "left_anti")
                        .withColumn("failed_rules", F.lit(None).cast("array<string>")))
            count = Observation()
            (rows.observe(count, F.count(F.lit(1)).alias("rows"))
             .write.mode("overwrite")
             .parquet(os.path.join(target, "rows", name, f"row_state={state}")))
            return count.get["rows"]
        return job

    written = run_together({(name, state): store(name, state)
                            for name in TABLES for state in ("valid", "quarantined")})
    held = {name: written[name, "quarantined"] for name in TABLES}
    return {name: (written[name, "valid"] + held[name], held[name]) for name in TABLES}


def quality_rules_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      target_dir: str | None = None) -> DataFrame:
    """Evaluate every business rule, store the results and split each raw
    table into valid and quarantined rows.

    Written under ``target_dir`` (a new folder in the shared checkpoint folder
    by default): ``violations``, ``quarantine_labels``, ``scorecard``, and the
    rows as ``split_rows`` lays them out. The rule results are written once and
    read back, so the split does not recompute the rules.
    Returns rows checked, quarantined and valid per table.
    """
    target = target_dir or run_dir(spark, "quality_rules_run")
    raw = _raw(spark, data_dir)
    rules.all_rule_results(raw, as_of).write.mode("overwrite").parquet(
        os.path.join(target, "violations"))
    violations = spark.read.parquet(os.path.join(target, "violations"))
    labels = run_together({
        "labels": lambda: _store_labels(spark, violations, target),
        "scorecard": lambda: rules.quality_scorecard(
            violations, rules.scorecard_grid(spark)).write.mode("overwrite").parquet(
            os.path.join(target, "scorecard")),
    })["labels"]
    summary = [(name, rows, held, rows - held)
               for name, (rows, held) in split_rows(raw, labels, target).items()]
    return spark.createDataFrame(
        summary, "table_name string, rows_checked bigint, quarantined_rows bigint, "
                 "valid_rows bigint")
