"""Data checks over raw tables: required columns, declared keys, accepted
values, foreign keys, emptiness and declared-schema violations.

A check returns what fails (or a count per checked item), so an empty result
or zero counts mean a pass. Each check over one table is a single scan with
one aggregate; the results of all tables are unioned into one report, which
Spark runs as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.declared import (BUSINESS_KEYS, FOREIGN_KEYS, TABLES,
                                         DeclaredTable)

# Allowed values of the raw status and type columns, compared exactly.
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("bank_customer", "customer_type", ("INDIVIDUAL", "BUSINESS")),
    ("bank_customer", "customer_status", ("ACTIVE", "INACTIVE", "DECEASED")),
    ("bank_customer", "risk_rating", ("LOW", "MEDIUM", "HIGH")),
    ("account", "account_status", ("ACTIVE", "CLOSED", "DORMANT", "FROZEN", "CHARGED_OFF")),
    ("customer_account_relationship", "relationship_type",
     ("PRIMARY_OWNER", "JOINT_OWNER", "AUTHORIZED_SIGNER", "TRUSTEE", "BENEFICIARY")),
    ("account_transaction", "transaction_status", ("POSTED", "PENDING", "REVERSED", "REJECTED")),
    ("account_transaction", "debit_credit_indicator", ("DEBIT", "CREDIT")),
    ("loan_payment", "payment_status",
     ("SCHEDULED", "PAID", "PARTIAL", "LATE", "MISSED", "REVERSED")),
    ("product", "product_category", ("DEPOSIT", "LOAN")),
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, pairing frames in a balanced tree: each union
    re-checks the plan below it, so a balanced tree checks far less than a
    left-deep chain when many frames are combined."""
    frames = list(frames)
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
                  for i in range(0, len(frames), 2)]
    return frames[0]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their
    row counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def check_values_in(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values`` (exact comparison),
    with their row counts."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame,
                       parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal ``parent_key``."""
    return orphans(child, column, parent, parent_key)


def _unpivot_counts(table: str, counts: DataFrame, columns: list[str],
                    value_name: str) -> DataFrame:
    """Turn a one-row frame of per-column counts into one row per column."""
    return counts.unpivot([], columns, "column_name", value_name).select(
        F.lit(table).alias("table_name"), "column_name",
        F.col(value_name).cast("bigint").alias(value_name))


def check_required_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL rows of every declared-required column."""
    frames = []
    for name, decl in TABLES.items():
        counts = raw[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in decl.required])
        frames.append(_unpivot_counts(name, counts, list(decl.required), "null_rows"))
    return union_all(frames)


def key_profile(df: DataFrame, table: str, column: str) -> DataFrame:
    """NULL rows, repeated values and the rows holding them, for one key."""
    per_value = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.col("_v").isNotNull() & (F.col("_n") > 1)
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
        F.count_if(dup).alias("duplicate_values"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("duplicate_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
             "null_rows", "duplicate_values", "duplicate_rows")


def check_declared_keys(raw: dict[str, DataFrame]) -> DataFrame:
    keys = [(name, decl.key) for name, decl in TABLES.items()] + list(BUSINESS_KEYS)
    return union_all([key_profile(raw[t], t, c) for t, c in keys])


def check_accepted_values(raw: dict[str, DataFrame],
                          rules=ACCEPTED_VALUES) -> DataFrame:
    frames = []
    for table, column, allowed in rules:
        c = F.col(column)
        frames.append(
            raw[table].filter(c.isNotNull() & ~c.isin(*allowed))
            .groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "rows"))
    return union_all(frames)


def missing_values(child: DataFrame, column: str, parent: DataFrame,
                   parent_key: str) -> DataFrame:
    """Non-NULL values of ``column`` without an equal parent key, with their rows.

    The child's values are counted before they meet the parent, so a value that
    very many rows share is one row of the join. The result is usually tiny; its
    own shuffle lets Spark see that, and broadcast it to what it is joined with.
    """
    counted = (child.filter(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("rows")))
    return (counted.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
            .repartition(column))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no equal parent key."""
    missing = missing_values(child, column, parent, parent_key).select(column)
    return child.join(missing, column, "left_semi")


def check_foreign_keys(raw: dict[str, DataFrame], fks=FOREIGN_KEYS) -> DataFrame:
    frames = []
    for table, column, parent in fks:
        missing = missing_values(raw[table], column, raw[parent], TABLES[parent].key)
        frames.append(missing.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_values"))
    return union_all(frames)


def foreign_key_orphans(raw: dict[str, DataFrame], fks=FOREIGN_KEYS) -> DataFrame:
    """Each orphan row once, whatever its copies."""
    frames = []
    for table, column, parent in fks:
        key = TABLES[table].key
        missing = missing_values(raw[table], column, raw[parent], TABLES[parent].key)
        rows = raw[table].select(F.col(key).alias("record_id"), F.col(column).alias(
            "missing_value")).filter("missing_value IS NOT NULL")
        found = rows.join(missing.select(F.col(column).alias("missing_value")), "missing_value",
                          "left_semi")
        frames.append(found.distinct().select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            "record_id", "missing_value"))
    return union_all(frames)


def check_non_empty(raw: dict[str, DataFrame]) -> DataFrame:
    frames = [raw[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in TABLES]
    return union_all(frames).withColumn("empty", F.col("row_count") == 0)


def violation_array(decl: DeclaredTable) -> F.Column:
    """Per row, the declared-schema violations as an array of
    (column_name, violation) structs; empty for a conforming row."""
    def v(cond: F.Column, column: str, kind: str) -> F.Column:
        return F.when(cond, F.struct(F.lit(column).alias("column_name"),
                                     F.lit(kind).alias("violation")))

    items = [v(F.col(c).isNull(), c, "null_required") for c in decl.required]
    items += [v(F.length(F.col(c)) > n, c, "too_long") for c, n in decl.max_lengths.items()]
    items.append(v(F.abs(F.col(decl.key)) >= F.lit(10 ** decl.id_digits), decl.key,
                   "too_many_digits"))
    return F.array_compact(F.array(*items))


def violating_rows(df: DataFrame, decl: DeclaredTable) -> F.Column:
    return F.size(violation_array(decl)) > 0


def schema_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Each raw row and column that breaks its declared schema (repeated rows
    once)."""
    frames = []
    for name, decl in TABLES.items():
        df = raw[name]
        frames.append(
            df.select(F.col(decl.key).alias("record_id"),
                      F.explode(violation_array(decl)).alias("v"))
            .select(F.lit(name).alias("table_name"), "record_id",
                    "v.column_name", "v.violation")
            .distinct())
    return union_all(frames)


SCHEMA_VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violation", T.StringType()),
])


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """``df`` unchanged, except that evaluating it fails on the first row
    breaking the declared schema of ``table`` (required column NULL, string
    too long, id with too many digits), naming the table, row id and rule."""
    decl = TABLES[table]
    found = violation_array(decl)
    message = F.concat(F.lit(f"{table} row "), F.coalesce(F.col(decl.key).cast("string"),
                                                          F.lit("without id")),
                       F.lit(" breaks its declared schema: "),
                       F.concat_ws(", ", F.transform(found, lambda v: F.concat(
                           v["column_name"], F.lit(" "), v["violation"]))))
    # A filter predicate, not a dropped column: the optimizer would prune a
    # column nothing reads, and the check with it.
    return df.filter(F.when(F.size(found) > 0, F.raise_error(message)).otherwise(F.lit(True)))
