"""Typed reading of CSV extracts.

Extracts are UTF-8, comma separated, with one header line and optional double
quotes (a doubled quote inside quotes is a literal quote). Compression is
detected from the file extension. Columns bind by position to the declared
schema; no type is inferred. How an extract writes its dates, and whether line
breaks stand inside its quotes, can be found out from all of its values.

* An empty field, quoted or not, is NULL.
* Ids are read as decimals and then made integers, because some writers emit
  whole numbers as ``3.0``; a non-integral id is a malformed row.
* A row with the wrong number of fields or a value that does not parse as its
  type is kept with its raw text in ``_corrupt_record`` instead of failing
  the read or being dropped, so a loader can reject the extract as a whole.
  The parser reads every column of every row (no column pruning), so a
  surplus field is seen even when a query needs few columns.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.declared import TABLES, DeclaredTable

CORRUPT = "_corrupt_record"
_ID_READ_TYPE = T.DecimalType(38, 10)

#: How extracts write dates. An extract that fits several is read by the first of them.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MMM-yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
TIME_OF_DAY = " HH:mm:ss[.SSSSSS]"


def csv_read_schema(decl: DeclaredTable, n_columns: int | None = None) -> T.StructType:
    """Read schema of the first ``n_columns`` declared columns (all by
    default): an extract may leave out trailing audit columns."""
    columns = decl.columns[:n_columns] if n_columns else decl.columns
    fields = [T.StructField(c, _ID_READ_TYPE if isinstance(t, T.LongType) else t, True)
              for c, t in columns]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])


def csv_options(multi_line: bool = False, date_format: str | None = None,
                timestamp_format: str | None = None, line_end: str | None = None
                ) -> dict[str, str]:
    options = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
               "encoding": "UTF-8", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": CORRUPT, "multiLine": str(multi_line).lower(),
               "enforceSchema": "true", "columnPruning": "false"}
    if line_end:  # else the parser makes all line ends inside quotes alike
        options["lineSep"] = line_end
    if date_format:
        options["dateFormat"] = date_format
    if timestamp_format:
        options["timestampNTZFormat"] = timestamp_format
    return options


def typed_extract(df: DataFrame, decl: DeclaredTable) -> DataFrame:
    """Declared types from a CSV read: empty strings to NULL, decimal-read ids
    to integers, and non-integral ids recorded as corrupt rows."""
    out, bad_id = [], None
    for name, dtype in decl.columns:
        if name not in df.columns:
            continue
        c = F.col(name)
        if isinstance(dtype, T.LongType):
            fractional = c.isNotNull() & (c != F.floor(c))
            bad_id = fractional if bad_id is None else (bad_id | fractional)
            out.append(F.when(~fractional, c.cast("long")).alias(name))
        elif isinstance(dtype, T.StringType):
            out.append(F.when(c != "", c).alias(name))
        else:
            out.append(c)
    corrupt = F.col(CORRUPT)
    if bad_id is not None:
        corrupt = F.coalesce(corrupt, F.when(bad_id, F.lit("non-integral id")))
    return df.select(*out, corrupt.alias(CORRUPT))


def header_width(spark: SparkSession, paths) -> int:
    """Number of fields in the extracts' header line."""
    return len(spark.read.option("header", "true").csv(paths).limit(0).columns)


def read_typed_csv(spark: SparkSession, paths, table: str, multi_line: bool = False,
                   date_format: str | None = None,
                   timestamp_format: str | None = None) -> DataFrame:
    """Read CSV extracts of ``table`` with its declared schema (as many
    leading columns as the header has) plus the ``_corrupt_record`` column
    (NULL for a well-formed row)."""
    decl = TABLES[table]
    df = (spark.read.schema(csv_read_schema(decl, header_width(spark, paths)))
          .options(**csv_options(multi_line, date_format, timestamp_format)).csv(paths))
    return typed_extract(df, decl)


def _by_file(rows: DataFrame, **measures) -> dict[str, dict]:
    found = rows.groupBy("file").agg(*[c.alias(name) for name, c in measures.items()]).collect()
    return {unquote(r.file): r.asDict() for r in found}


def detect_options(spark: SparkSession, extracts: dict[str, list[str]],
                   decl: DeclaredTable) -> dict[str, dict]:
    """``csv_options`` arguments for each extract, given the files it consists of.

    A quote that a line leaves open means line breaks inside fields; such files can't be
    split among tasks, so others are not read that way. The date format is the one that
    most of an extract's dates fit, so one value settles what others leave open, and a
    few damaged ones don't change it. Only a row for each file comes to the driver.
    """
    files = [path for paths in extracts.values() for path in paths]
    file = F.col("_metadata.file_path").alias("file")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = _by_file(spark.read.text(files).select(file, (quotes % 2 == 1).alias("open")),
                     multi_line=F.bool_or("open"))
    dated = [c for c, t in decl.columns if isinstance(t, (T.DateType, T.TimestampNTZType))]
    text = T.StructType([T.StructField(c, T.StringType()) for c in decl.column_names])
    fits = {}
    for multi_line in (False, True):
        alike = [f for f in files if lines.get(f, {}).get("multi_line", False) == multi_line]
        if not alike:
            continue
        options = csv_options(multi_line) | {"columnPruning": "true"}
        # Extracts hold few different days, so each is parsed once and weighed by its rows.
        days = (spark.read.schema(text).options(**options).csv(alike)
                .select(file, F.explode(F.array(*dated)).alias("value"))
                .groupBy("file", F.substring_index("value", " ", 1).alias("day"))
                .agg(F.count(F.lit(1)).alias("rows")))
        fits |= _by_file(days, **{
            f: F.coalesce(F.sum(F.when(F.try_to_timestamp("day", F.lit(f)).isNotNull(),
                                       F.col("rows"))), F.lit(0)) for f in DATE_FORMATS})
    chosen = {}
    for extract, paths in extracts.items():
        count = lambda f: sum(fits[path][f] for path in paths if path in fits)
        date_format = max(DATE_FORMATS, key=count)
        chosen[extract] = {"date_format": date_format,
                           "timestamp_format": date_format + TIME_OF_DAY}
        if any(lines.get(path, {}).get("multi_line") for path in paths):
            header = spark.read.text(paths[0], lineSep="\n").first()
            chosen[extract] |= {"multi_line": True,
                                "line_end": "\r\n" if header.value.endswith("\r") else "\n"}
    return chosen
