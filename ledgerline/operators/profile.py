"""What the columns of a table hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_table(rows: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, filled values, exact distinct values, and the earliest
    and latest date or time.

    Values are counted as (column, value) pairs, first within each task, so a column of
    few values sends few rows and one value that fills a column is no burden.
    """
    time = T.TimestampNTZType()

    def bound(function, field: T.StructField) -> Column:
        dated = isinstance(field.dataType, (T.DateType, T.TimestampNTZType))
        return function(F.col(field.name)).cast(time) if dated else F.lit(None).cast(time)

    columns = rows.agg(F.array(*[F.struct(
        F.lit(place).alias("place"), F.lit(field.name).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"), F.count(field.name).alias("filled_count"),
        bound(F.min, field).alias("earliest"), bound(F.max, field).alias("latest"))
        for place, field in enumerate(rows.schema)]).alias("columns"))
    values = (rows.select(F.explode(F.array(*[F.struct(
        F.lit(place).alias("place"), F.col(field.name).cast("string").alias("value"))
        for place, field in enumerate(rows.schema)])).alias("pair")).select("pair.*")
        .where("value is not null")
        .distinct().groupBy("place").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (columns.select(F.inline("columns")).join(values, "place", "left")
            .select(F.lit(name).alias("table_name"), "column_name", "row_count", "filled_count",
                    F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
                    "earliest", "latest"))
