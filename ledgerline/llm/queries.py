"""The operators over whole tables of a corpus: ``documents``, ``embeddings``
and ``labels`` in ``data_dir``. Each function returns one row per document (or
per found neighbour) with what the operator decided."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (byte_pairs, language, mixing, near_duplicates, neighbours, quality_rules,
                            repeated_passages, secrets, site_quality, token_counts, toxicity)
from ledgerline.llm.textual import table


def _fold(folds: int):
    """A document's fold, from the checksum of its id written in decimal."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds per kind, a digest of the fixed patterns' spans, and all spans."""
    documents = table(spark, data_dir, "documents")
    found = secrets.scan_secrets(documents, secrets.infer_formats(documents), F.col("text"))
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def judge_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document given its text, source and language section."""
    documents = table(spark, data_dir, "documents")
    model = quality_rules.fit_quality(documents, table(spark, data_dir, "labels"))
    return site_quality.site_quality(documents, model, F.col("source"), F.col("lang"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; every fifth fold is held out of the labels."""
    documents = table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = toxicity.fit_toxicity(documents, documents.where(~held_out),
                                  table(spark, data_dir, "labels"))
    score = toxicity.score_toxicity(documents, model, F.col("text"))
    return (documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; every fourth fold is held out."""
    documents = table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model = language.fit_languages(documents.where(~held_out))
    predicted = language.predict_language(documents, model, F.col("text"))
    return (documents.select("doc_id", held_out.alias("held_out"), predicted.alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted measures of each document and whether the rules keep it."""
    documents = table(spark, data_dir, "documents")
    model = quality_rules.fit_quality(documents, table(spark, data_dir, "labels"))
    measured = quality_rules.quality_measures(documents, model, F.col("text"))
    m = F.col("m")
    return (documents.select("doc_id", measured.alias("m"))
            .select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                    "m.n_repeat_words", quality_rules.base_failed(m).alias("base_failed"),
                    quality_rules.is_kept(m).alias("kept"), "m.p_good"))


def encode_byte_pairs(spark: SparkSession, data_dir: str,
                      ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the decoded bytes."""
    documents = table(spark, data_dir, "documents")
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.token_digests(documents, byte_pairs.read_ranks(path), F.col("text"))
    return documents.select("doc_id", tokens.alias("t")).select("doc_id", "t.*")


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.measure_lengths(table(spark, data_dir, "documents"), path, limit)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from each document, next to its source's target."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = neighbours.usable_vectors(table(spark, data_dir, "embeddings"))
    return neighbours.nearest_vectors(vectors.where("id % 50 = 0"), vectors)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to repeated passages, and a digest of the rest."""
    left = repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
