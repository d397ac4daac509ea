"""Readers for the raw banking tables.

Every table is read with its declared schema (never inferred), so column
pruning and filter pushdown reach the Parquet scan and a drifted file fails
loudly instead of changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.declared import SNAPSHOTS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the raw or snapshot tables stored as Parquet under ``data_dir``:
    a file ``<name>.parquet`` or a folder of that name (a load folder adds a
    ``load_batch`` partition column, which is not part of the table)."""
    decl = (TABLES | SNAPSHOTS)[name]
    return (spark.read.schema(decl.schema).parquet(table_path(data_dir, name))
            .select(*decl.column_names))


class RawTables:
    """Lazy handles on the raw and snapshot tables of one data folder.

    Attribute access returns a DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def branch(self) -> DataFrame:
        return self["branch"]

    @property
    def product(self) -> DataFrame:
        return self["product"]

    @property
    def customer(self) -> DataFrame:
        return self["bank_customer"]

    @property
    def account(self) -> DataFrame:
        return self["account"]

    @property
    def relationship(self) -> DataFrame:
        return self["customer_account_relationship"]

    @property
    def transaction(self) -> DataFrame:
        return self["account_transaction"]

    @property
    def loan(self) -> DataFrame:
        return self["loan"]

    @property
    def payment(self) -> DataFrame:
        return self["loan_payment"]
