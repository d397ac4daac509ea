"""Collapse repeated deliveries of feed rows.

The transaction and payment feeds may deliver a row more than once; copies are
identical, so any one of them stands for the row. Deduplication shuffles on
the row id, which spreads evenly even when one account dominates the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per set of identical rows.

    For a feed whose repeated deliveries are identical copies this is one row
    per id. It groups on whole rows without aggregation buffers, so Spark
    hashes instead of sorting (keeping the first of each id would need
    buffers for every text column, which forces a sort-based aggregate).
    """
    return df.distinct()


def dedupe_by_id(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """One row per distinct id (the first column unless named), even when
    rows sharing an id differ; columns and their order unchanged."""
    key = id_column or df.columns[0]
    return df.dropDuplicates([key])
