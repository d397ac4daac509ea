"""The corpus pipeline: from raw documents to token counts, stage by stage.

Each stage takes the documents that the one before it kept, and all but the
last return the same columns. ``run`` applies them to the ``documents`` table;
every stage's result is stored in the cluster's shared folder before the next
one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_pairs, mixing, near_duplicates, quality_rules, secrets
from ledgerline.llm.textual import table
from ledgerline.session import stored

NEAR_PERCENT = 80  # of their word 5-grams that near copies share


def _numbered(docs: DataFrame) -> DataFrame:
    """Stored documents with a ``_row`` of their own, as ids may be NULL or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality_rules.fit_quality(docs, table(spark, data_dir, "labels"))
    measured = quality_rules.quality_measures(docs, model, F.col("text"))
    return (docs.select(F.struct("*").alias("document"), measured.alias("measured"))
            .where(quality_rules.is_kept(F.col("measured"))).select("document.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest doc_id.

    Texts without words are no copies of each other; of these, one row is kept for
    each doc_id, and every row without one.
    """
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(
        rows.select(F.col("_row").alias("doc_id"), "text"), NEAR_PERCENT).select(
        F.col("doc_id").alias("_row"), "n_shingles", "component_id")
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = (rows.select("_row", "doc_id").join(groups, "_row")
            .groupBy(F.when(~by_id, F.col("component_id")), F.when(by_id, F.col("doc_id")))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
                 .alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    formats = secrets.infer_formats(docs)
    return docs.withColumn("text", secrets.redact_secrets(docs, formats, F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    rows = _numbered(docs)
    copies = (mixing.mix_sources(rows, row="_row").where("copies > 0")
              .select("_row", F.expr("sequence(1, copies)").alias("_copies")))
    return rows.join(copies, "_row").withColumn("_copy", F.explode("_copies")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Count and fingerprint the tokens of each document of the mix."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.token_digests(docs, byte_pairs.read_ranks(path), F.col("text"))
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
