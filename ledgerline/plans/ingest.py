"""Ingestion jobs: landed extracts into typed raw tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.profile import profile_table
from ledgerline.session import run_dir
from ledgerline.sources import loading
from ledgerline.sources.declared import TABLES
from ledgerline.sources.tables import read_table


def load_raw_tables(spark: SparkSession, landing_dir: str, raw_dir: str | None = None,
                    checkpoint_dir: str | None = None) -> DataFrame:
    """Load the extracts landed in ``landing_dir`` into raw tables.

    Without explicit folders, the raw tables and the load checkpoint go to a
    new folder under the shared checkpoint folder; pass the same folders again
    to resume a load, which skips extracts already taken.
    """
    base = None if raw_dir and checkpoint_dir else run_dir(spark, "load_raw_tables")
    return loading.load_raw_tables(
        spark, landing_dir, raw_dir or os.path.join(base, "raw"),
        checkpoint_dir or os.path.join(base, "checkpoints"))


def load_csv_extracts(spark: SparkSession, landing_dir: str, raw_dir: str | None = None,
                      checkpoint_dir: str | None = None, tables=tuple(TABLES)) -> DataFrame:
    """Load CSV extracts whose date format and compression are not stated, and profile
    the tables: rows, filled and distinct values, and the range of dates, per column.

    A line with too many or too few fields, or a value that doesn't fit its type, is an
    error that names the tables concerned. They are left as they were; the others are
    loaded. Rows that break the declared rules are loaded, to be checked later.
    """
    base = None if raw_dir and checkpoint_dir else run_dir(spark, "load_csv_extracts")
    raw_dir = raw_dir or os.path.join(base, "raw")
    report = loading.load_raw_tables(
        spark, landing_dir, raw_dir, checkpoint_dir or os.path.join(base, "checkpoints"),
        tables, "csv", declared_rules=False)
    rejected = [f"{r.table_name} ({r.violations})" for r in report.collect() if not r.loaded]
    if rejected:
        raise ValueError(f"extracts with malformed rows: {', '.join(rejected)}")
    return reduce(DataFrame.union, [
        profile_table(read_table(spark, raw_dir, name), name) for name in tables])
