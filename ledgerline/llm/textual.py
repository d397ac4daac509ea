"""Helpers shared by the text operators: words, hashed n-grams, labelled samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20  # characters hashed at once, so that long texts need no more memory
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def split_words(text: str) -> list[bytes]:
    """Maximal runs of characters other than space and U+0009 to U+000D, as UTF-8."""
    return text.encode("utf-8").split()


def character_grams(text: str, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Buckets in [0, 2**bits) of all character n-grams of the whole text."""
    longest = max(sizes)
    for start in range(0, len(text), CHUNK):
        piece = text[start:start + CHUNK + longest - 1]
        points = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32)
        rolling = np.full(len(points), 0x165667B1, dtype=np.uint32)
        for size in range(1, longest + 1):
            count = min(len(points) - size + 1, CHUNK)
            if count <= 0:
                break
            rolling = (rolling[:len(points) - size + 1] ^ points[size - 1:]) * MIX[size % 4]
            rolling ^= rolling >> np.uint32(15)
            if size in sizes:
                yield ((rolling[:count] * MIX[0]) >> np.uint32(32 - bits)).astype(np.int32)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents.

    The rows with the smallest hashed ids are taken, so reruns agree and the
    sample does not depend on how the tables are stored. Only these ids and
    labels are broadcast.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"))
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("long").alias("doc_id"),
                      F.col(label).cast("int").alias("label"))
              .orderBy(key, "doc_id", "label").limit(rows))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
