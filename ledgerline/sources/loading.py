"""Loading landed extracts into typed raw tables.

All files of a table that no earlier run has loaded are read together with the
declared schema, whatever their number, parts and file times, and validated in
one pass (all required columns present, strings within their declared lengths,
ids within their digits). They are appended only when no row breaks the
declared schema; otherwise the table stays as it was and its files stay pending
for the next run. Only a missing extract counts as nothing to load; an
unreadable file is an error.

The files taken are recorded after the append. The append's folder,
``load_batch=n`` of ``<raw_dir>/<table>.parquet``, follows from that record, so
a load repeated after a failure replaces its own output instead of adding it
twice. The models read ``<raw_dir>`` like any folder of raw tables.
"""

from __future__ import annotations

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.checks import violating_rows
from ledgerline.sources import csv
from ledgerline.sources.declared import TABLES, DeclaredTable
from ledgerline.sources.tables import read_table, table_path

TABLES_AT_ONCE = 4


def extract_pattern(landing_dir: str, table: str, fmt: str = "parquet") -> str:
    """Files of one table's extracts: ``<table>.<fmt>`` itself, or files
    whose name starts with it (``<table>.csv.gz``, ``<table>.parquet.2``, a
    folder of parts)."""
    return os.path.join(landing_dir, f"{table}.{fmt}*")


def with_audit_defaults(df: DataFrame, decl: DeclaredTable, present: set[str]) -> DataFrame:
    """Audit timestamps absent from the extract take the load time; explicit
    NULLs in a present column stay NULL."""
    missing = {c: F.localtimestamp() for c in decl.audit_columns if c not in present}
    return df.withColumns(missing) if missing else df


def read_if_present(reader, path: str) -> DataFrame | None:
    """What ``reader`` loads from ``path``, or None where nothing has that path."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def landed_files(spark: SparkSession, pattern: str) -> list[str]:
    """Every file under ``pattern``; their contents are not read."""
    found = read_if_present(spark.read.format("binaryFile").option("recursiveFileLookup", "true"),
                            pattern)
    return [] if found is None else sorted(r.path for r in found.select("path").collect())


def _extract_of(path: str, table: str, fmt: str) -> str:
    """The extract a file belongs to: itself, or the folder of parts it lies in."""
    start = path.rindex(f"/{table}.{fmt}") + 1
    return path[:start] + path[start:].split("/")[0]


def _read_extracts(spark: SparkSession, files: list[str], decl: DeclaredTable, fmt: str,
                   csv_opts: dict) -> DataFrame:
    """All rows of ``files`` in declared columns, plus the corrupt-row mark.

    Which audit columns are absent is decided for each extract by itself, and so is the
    format of CSV extracts unless ``csv_opts`` gives it.
    """
    extracts = defaultdict(list)
    for path in files:
        extracts[_extract_of(path, decl.name, fmt)].append(path)
    detected = csv.detect_options(spark, extracts, decl) if fmt == "csv" and not csv_opts else {}
    alike = defaultdict(list)
    for extract, parts in extracts.items():
        if fmt == "csv":
            present = decl.column_names[:csv.header_width(spark, parts[:1])]
        else:
            present = spark.read.parquet(parts[0]).columns
        alike[tuple(present), tuple(detected.get(extract, csv_opts).items())] += parts
    frames = []
    for (present, options), parts in alike.items():
        if fmt == "csv":
            rows = csv.typed_extract(
                spark.read.schema(csv.csv_read_schema(decl, len(present)))
                .options(**csv.csv_options(**dict(options))).csv(parts), decl)
        else:
            rows = (spark.read.schema(decl.schema).parquet(*parts)
                    .withColumn(csv.CORRUPT, F.lit(None).cast("string")))
        frames.append(with_audit_defaults(rows, decl, set(present))
                      .select(*decl.column_names, csv.CORRUPT))
    return reduce(DataFrame.unionByName, frames)


def load_table(spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint_dir: str,
               decl: DeclaredTable, fmt: str = "parquet",
               csv_opts: dict | None = None, declared_rules: bool = True) -> tuple[int, int]:
    """Load one table's new files; returns the rows read and those in violation."""
    record = os.path.join(checkpoint_dir, decl.name, "loaded_files")
    taken = read_if_present(
        spark.read.format("parquet").schema("path string, load_batch int"), record)
    known = [] if taken is None else taken.collect()
    files = sorted(set(landed_files(spark, extract_pattern(landing_dir, decl.name, fmt)))
                   - {r.path for r in known})
    if not files:
        return 0, 0
    rows = _read_extracts(spark, files, decl, fmt, csv_opts or {})
    broken = F.col(csv.CORRUPT).isNotNull()
    if declared_rules:
        broken |= violating_rows(rows, decl)
    # The hash needs every column; a CSV value that nothing needs is not parsed.
    read, bad, _ = rows.agg(F.count(F.lit(1)), F.count_if(broken),
                            F.max(F.xxhash64(*decl.column_names))).first()
    if bad:
        return read, bad
    batch = f"load_batch={max((r.load_batch for r in known), default=-1) + 1}"
    if read:
        (rows.drop(csv.CORRUPT).write.mode("overwrite")
         .parquet(os.path.join(table_path(raw_dir, decl.name), batch)))
    (spark.createDataFrame([(path,) for path in files], "path string").coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(record, batch)))
    return read, 0


def load_raw_tables(spark: SparkSession, landing_dir: str, raw_dir: str,
                    checkpoint_dir: str, tables=tuple(TABLES), fmt: str = "parquet",
                    declared_rules: bool = True, **csv_opts) -> DataFrame:
    """Load every table's new extracts; one report row per table.

    ``fmt`` is ``parquet`` or ``csv`` (``csv_opts``: ``multi_line``, ``date_format``,
    ``timestamp_format``; without any, each extract's format is found from its values).
    A malformed CSV row (wrong field count, unparseable value) is a violation like a
    broken declared rule; without ``declared_rules`` only malformed rows are.
    rows_read and violations describe the extracts that no earlier run has
    loaded; rows_loaded is what was appended (0 for a rejected table).
    """
    def load(name: str) -> tuple[int, int]:
        return load_table(spark, landing_dir, raw_dir, checkpoint_dir, TABLES[name], fmt, csv_opts,
                          declared_rules)

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        counts = list(pool.map(load, tables))
    return spark.createDataFrame(
        [(name, read, bad, bad == 0, 0 if bad else read)
         for name, (read, bad) in zip(tables, counts)],
        "table_name string, rows_read bigint, violations bigint, loaded boolean, "
        "rows_loaded bigint")


def read_loaded_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """A raw table as loaded, in declared column order (the same as
    ``read_table``: the models read a load folder like any data folder)."""
    return read_table(spark, raw_dir, table)


def create_raw_tables(spark: SparkSession, raw_dir: str, tables=tuple(TABLES)) -> DataFrame:
    """Replace each raw table under ``raw_dir`` with an empty one laid out as
    the loader writes it (partitioned by ``load_batch``), and list them:
    table name, path and number of declared columns."""
    listed = []
    for name in tables:
        decl = TABLES[name]
        path = table_path(raw_dir, name)
        schema = T.StructType(decl.schema.fields + [T.StructField("load_batch", T.LongType())])
        (spark.createDataFrame([], schema).write.mode("overwrite")
         .partitionBy("load_batch").parquet(path))
        listed.append((name, path, len(decl.columns)))
    return spark.createDataFrame(listed, "table_name string, path string, columns int")
