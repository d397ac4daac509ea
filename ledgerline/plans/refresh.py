"""Bringing stored marts up to date after a load, without building them anew.

A load brings late, new and corrected rows; a row replaces all earlier ones with its id.
The years of a fact that a load can concern are those of its rows, of the rows that they
replace, and of all facts whose account or loan now leads elsewhere. Only these years are
computed again, and only those whose rows differ from the stored ones are written. The
dimensions hold a row per customer, account or loan, and are compared whole.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.functions.logic import nz
from ledgerline.plans.concurrent import run_together
from ledgerline.plans.marts import MART_PARTITIONS
from ledgerline.plans.warehouse import BankWarehouse
from ledgerline.session import stored
from ledgerline.sources.declared import TABLES
from ledgerline.sources.loading import read_if_present
from ledgerline.sources.tables import RawTables, table_path


@dataclass(frozen=True)
class Fact:
    """Where a fact's rows come from, and what of their parent reaches them."""

    table: str
    dated: str
    parent: str
    parent_columns: tuple[str, ...]
    amount: Column
    branch: str


def _facts() -> dict[str, Fact]:
    posted = F.when(F.col("posted_flag"), F.col("signed_amount"))
    return {
        "fct_account_transaction": Fact("account_transaction", "transaction_date", "account",
                                        ("product_id", "branch_id"), posted, "account_branch_id"),
        "fct_loan_payment": Fact("loan_payment", "scheduled_payment_date", "loan",
                                 ("customer_id", "product_id", "branch_id"),
                                 F.col("total_payment_amount"), "branch_id"),
    }


#: What a parent's columns refer to; rows whose parent refers to nothing are in no fact.
REFERENCES = {"product_id": "product", "branch_id": "branch", "customer_id": "bank_customer"}


class MergedTables(RawTables):
    """The raw tables of a folder after a load: its rows replace those with the same id.

    ``loaded`` holds the load's rows of each table that it brings.
    """

    def __init__(self, spark: SparkSession, data_dir: str, load_dir: str):
        super().__init__(spark, data_dir)
        self.before = RawTables(spark, data_dir)
        self.loaded: dict[str, DataFrame] = {}
        for name, decl in TABLES.items():
            rows = read_if_present(spark.read.format("parquet").schema(decl.schema),
                                   table_path(load_dir, name))
            if rows is not None:
                self.loaded[name] = rows.select(*decl.column_names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.loaded:
            return self.before[name]
        key = TABLES[name].key
        return (self.before[name].join(self.loaded[name].select(key), key, "left_anti")
                .select(*TABLES[name].column_names).union(self.loaded[name]))


def changed_parents(raw: MergedTables, fact: Fact) -> DataFrame:
    """Keys of accounts or loans that facts now find elsewhere, or no longer or newly."""
    key = TABLES[fact.parent].key

    def known(tables: RawTables) -> DataFrame:
        rows = tables[fact.parent].select(key, *fact.parent_columns)
        for column in fact.parent_columns:
            rows = rows.join(tables[REFERENCES[column]].select(column), column, "left_semi")
        return rows.select(key, *fact.parent_columns).distinct()

    states = known(raw.before).withColumn("now", F.lit(0)).union(
        known(raw).withColumn("now", F.lit(1)))
    return (states.groupBy(key, *fact.parent_columns).agg(F.sum("now").alias("now"),
                                                          F.count(F.lit(1)).alias("states"))
            .where("states = 1").select(key).distinct())


def concerned_years(raw: MergedTables, fact: Fact) -> list[int | None]:
    """Years of the fact in which a row may have to be added, changed or removed."""
    key, year = TABLES[fact.table].key, F.year(fact.dated).alias("year")
    concerned = []
    if fact.table in raw.loaded:
        loaded = raw.loaded[fact.table]
        concerned += [loaded.select(year), raw.before[fact.table].join(
            loaded.select(key), key, "left_semi").select(year)]
    if raw.loaded.keys() & {fact.parent, *(REFERENCES[c] for c in fact.parent_columns)}:
        parents = changed_parents(raw, fact)
        concerned.append(raw[fact.table].select(TABLES[fact.parent].key, fact.dated).join(
            parents, parents.columns, "left_semi").select(year))
    return [r.year for r in reduce(DataFrame.union, concerned).distinct().collect()] \
        if concerned else []


def _within(rows: DataFrame, dated: str, years: list[int | None]) -> DataFrame:
    known = sorted(y for y in years if y is not None)
    wanted = F.year(dated).isin(known)
    if None in years:
        return rows.where(wanted | F.col(dated).isNull())
    if known:  # bounds that the scan can use to skip whole files and row groups
        wanted &= F.col(dated).between(dt.date(known[0], 1, 1), dt.date(known[-1], 12, 31))
    return rows.where(wanted)


def _digests(rows: DataFrame, year: Column) -> dict[int | None, tuple]:
    """What tells the rows of one year from others, whatever their order."""
    columns = sorted(rows.columns)
    found = rows.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("sum"),
        F.bit_xor(F.xxhash64(F.lit(1), *columns)).alias("xor")).collect()
    return {r.year: (r.rows, r.sum, r.xor) for r in found}


def refresh_mart(spark: SparkSession, name: str, wh: BankWarehouse, target_dir: str) -> set:
    """Bring one mart up to date; returns the years written (0 for a dimension).

    New rows are stored apart before they are compared, and a year's files are replaced
    when all of its new ones are complete. Other years keep their files.
    """
    path, partition = os.path.join(target_dir, name), MART_PARTITIONS.get(name)
    fresh = getattr(wh, name)
    held = spark.read.schema(fresh.schema).parquet(path)
    year = F.lit(0)
    if partition:
        fact, year = _facts()[name], F.col(partition)
        years = concerned_years(wh.raw, fact)
        if not years:
            return set()
        fresh, held = (_within(rows, fact.dated, years) for rows in (fresh, held))
        if None not in years:
            held = held.where(year.isin(years))  # reads only these years' folders
    fresh = stored(fresh, "refreshed")
    new, old = _digests(fresh, year), _digests(held, year)
    changed = {y for y in new.keys() | old.keys() if new.get(y) != old.get(y)}
    if not partition:
        if changed:
            fresh.write.mode("overwrite").parquet(path)
        return changed
    if filled := changed & new.keys():
        rows = fresh.where(F.coalesce(year, F.lit(-1)).isin([-1 if y is None else y for y in filled]))
        (rows.hint("rebalance", partition).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
    for gone in changed - new.keys():
        folder = "__HIVE_DEFAULT_PARTITION__" if gone is None else gone
        (fresh.drop(partition).limit(0).write.mode("overwrite")
         .parquet(os.path.join(path, f"{partition}={folder}")))
    return changed


def incremental_mart_refresh(spark: SparkSession, data_dir: str, load_dir: str, target_dir: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh the marts that ``build_marts`` stored in ``target_dir`` from ``data_dir``
    with the rows in ``load_dir``, and sum them up per mart, year and branch.

    ``as_of`` must be that of the stored marts. ``rewritten_flag`` tells whether the refresh
    added, changed or removed any row of the mart and year; dimensions have year 0.
    """
    wh = BankWarehouse(spark, data_dir, as_of, MergedTables(spark, data_dir, load_dir))
    written = run_together({
        name: (lambda name=name: refresh_mart(spark, name, wh, target_dir)) for name in wh.MARTS})
    parts = []
    for name in wh.MARTS:
        rows, fact = spark.read.parquet(os.path.join(target_dir, name)), _facts().get(name)
        year = F.col(MART_PARTITIONS[name]) if fact else F.lit(0)
        parts.append(
            rows.groupBy(year.cast("int").alias("mart_year"),
                         F.col(fact.branch if fact else "branch_id").alias("branch_id"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 nz(F.sum(fact.amount if fact else F.lit(0))).cast("decimal(28,2)").alias("amount"))
            .select(F.lit(name).alias("mart_name"), "*",
                    F.coalesce(F.col("mart_year").isin(sorted(written[name] - {None})),
                               F.lit(None in written[name])).alias("rewritten_flag")))
    return reduce(DataFrame.union, parts)
