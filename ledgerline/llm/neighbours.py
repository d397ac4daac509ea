"""Nearest vectors by multiprobe p-stable hashing.

A table projects unit vectors on random Gaussian directions and cuts each line
into equal steps; the steps name a vector's bucket. A query visits its own
bucket and those that its near neighbours most likely fell into: buckets a step
away, in order of the query's squared distance to the borders crossed. All
vectors met in any table are reranked by exact cosine. A query that meets fewer
than it wants, as in a small table, is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored

TABLES = 4
DIRECTIONS = 5
STEP = 0.25  # in units of the length of a vector; 64 dimensions spread about 1/8
PROBES = 60
BLOCK = 20_000  # vectors, or queries, that meet in one group
SPARE = 7  # more than the possible ties at the last place

MOVES = np.array(list(product((-1, 0, 1), repeat=DIRECTIONS)))
PLACES = 4096 ** np.arange(DIRECTIONS)


def _projected(vectors: np.ndarray, table: int) -> np.ndarray:
    """Positions on the table's directions, in steps."""
    rng = np.random.default_rng((table, vectors.shape[1]))
    directions = rng.normal(size=(vectors.shape[1], DIRECTIONS))
    directions /= np.linalg.norm(directions, axis=0)
    scale = STEP * 8 / np.sqrt(vectors.shape[1])
    return (vectors @ directions) / scale + rng.uniform(0, 1, DIRECTIONS)


def probes(positions: np.ndarray, count: int) -> np.ndarray:
    """For each row the buckets to visit, likeliest first."""
    steps = np.floor(positions)
    inside = positions - steps
    crossed = np.where(MOVES == 1, (1 - inside)[:, None, :],
                       np.where(MOVES == -1, inside[:, None, :], 0.0))
    nearest = np.argsort((crossed ** 2).sum(axis=2), axis=1, kind="stable")[:, :count]
    return ((steps[:, None, :] + MOVES[nearest] + 2048).astype(np.int64) * PLACES).sum(axis=2)


def _hashed(count: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(group["vector"]).astype(np.float64)
                units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                for table in range(TABLES):
                    buckets = probes(_projected(units, table), count)
                    for column in buckets.T:
                        yield pd.DataFrame({"hashing": size * TABLES + table, "bucket": column,
                                            "id": group["id"], "vector": group["vector"]})
    return rows


def cosines(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines in double precision, each row computed alike wherever it stands."""
    return (others * one).sum(axis=1) / (np.sqrt((others * others).sum(axis=1))
                                         * np.sqrt((one * one).sum()))


def _closest(wanted: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            ids = vectors["id"].to_numpy()
            all_vectors = np.stack(vectors["vector"]).astype(np.float64)
            units = all_vectors / np.linalg.norm(all_vectors, axis=1, keepdims=True)
            asked = np.stack(queries["vector"]).astype(np.float64)
            short = min(len(ids), wanted + SPARE)
            for at in range(0, len(asked), 256):
                near = np.argpartition(-(asked[at:at + 256] @ units.T), short - 1, axis=1)
                for query, one, some in zip(queries["id"].iloc[at:at + 256], asked[at:], near):
                    some = some[:short][ids[some[:short]] != query]
                    scores = cosines(one, all_vectors[some])
                    best = np.lexsort((ids[some], -scores))[:wanted]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[some][best],
                                               "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []})
    return search


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, vector) without vectors that are NULL, zero or hold NULL, NaN or infinity."""
    vector = F.col("embedding").cast("array<float>")
    return (embeddings.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
            .where("id is not null and vector is not null").where(
                F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, wanted: int = 5) -> DataFrame:
    """Each query's ``wanted`` nearest vectors found: query_id, rank, vec_id, score.

    Both tables come from ``usable_vectors``. A query never finds its own id;
    equal cosines go to the smaller id. Where there are fewer other vectors, a query
    gets them all. Of equal vectors only the smallest ids
    can be among the nearest, so the others are not hashed. Full buckets are cut
    into blocks, and every block of queries meets every block of vectors.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    first = (vectors.withColumn("copy", F.row_number().over(copies))
             .where(F.col("copy") <= wanted + 1).drop("copy"))
    row = "hashing long, bucket long, id long, vector array<float>"
    held = stored(first.mapInPandas(_hashed(1), row), "vector-buckets")
    asked = stored(queries.mapInPandas(_hashed(PROBES), row), "vector-probes")
    key = ["hashing", "bucket"]
    blocks = lambda rows, name: rows.groupBy(key).agg(
        F.ceil(F.count("*") / BLOCK).alias(name))
    grid = stored(blocks(held, "held_blocks").join(blocks(asked, "asked_blocks"), key), "blocks")

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(grid, key)
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.col(f"{other}_blocks") - 1)))
                .select(*key, "held", "asked", "id", "vector"))

    cells, found = [*key, "held", "asked"], "query_id long, vec_id long, score double"
    met = stored(placed(asked, "asked", "held").groupBy(cells)
                 .cogroup(placed(held, "held", "asked").groupBy(cells))
                 .applyInPandas(_closest(wanted), found).distinct(), "neighbours")
    enough = met.groupBy("query_id").count().where(F.col("count") >= wanted)
    lacking = stored(queries.join(enough, F.col("id") == F.col("query_id"), "left_anti"), "lacking")
    if not lacking.isEmpty():
        met = met.union(_compared_with_all(lacking, first, wanted, found)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score"))


def _compared_with_all(queries: DataFrame, vectors: DataFrame, wanted: int, found: str) -> DataFrame:
    """The nearest of all vectors; every block of queries meets every block of vectors."""
    blocks = {"asked": -(-queries.count() // BLOCK), "held": -(-vectors.count() // BLOCK) or 1}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select(
            F.col("id").alias("id"), F.col("vector").alias("vector"), F.size("vector").alias("size"),
            F.pmod(F.xxhash64("id"), F.lit(blocks[own])).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other))

    key = ["size", "asked", "held"]
    return (dealt(queries, "asked", "held").groupBy(key)
            .cogroup(dealt(vectors, "held", "asked").groupBy(key))
            .applyInPandas(_closest(wanted), found))
