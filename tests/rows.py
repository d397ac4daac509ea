"""Builders of small raw tables for tests: every column defaults to NULL and
a test names only the values it cares about. All values are made up."""

from __future__ import annotations

from ledgerline.sources.declared import SNAPSHOTS, TABLES


def raw_frame(spark, table: str, rows: list[dict]):
    decl = (TABLES | SNAPSHOTS)[table]
    data = [tuple(r.get(c) for c in decl.column_names) for r in rows]
    return spark.createDataFrame(data, decl.schema)
