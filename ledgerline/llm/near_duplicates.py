"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of word 5-grams. Documents with equal sets are one from
the start. The others' signatures are sorted in several orders, each starting at
another place of the signature. Documents that share the shortest prefix that
counts, in any order, form a region. Links are confirmed on the full sets, and
linked documents form components.

In small regions all documents are compared with each other. Crowded ones take
two steps. First each document meets the nearest ones and the first document of
each deeper prefix, which joins most groups of like documents. Regions that then
still hold several components are compared whole, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.key_filter import build_filter, may_hold
from ledgerline.operators.components import connected_components
from ledgerline.session import stored

WORDS = 5
LINK_PERCENT = 85

HASHES = 64
ORDERS = 16
LEAST_PREFIX, MOST_PREFIX = 4, 8
CROWD = 16  # documents of a region that are all compared at once
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 1 << 19  # of a crowded region, in one block
COLUMNS = 2048  # shingles that are counted at once between two blocks
CHUNK = 1 << 14

_rng = np.random.default_rng(5)
FACTORS = _rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
PREFIXES = (np.arange(ORDERS)[:, None] * (HASHES // ORDERS) + np.arange(LEAST_PREFIX)) % HASHES


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the different word 5-grams, A-Z in lower case.

    With fewer words the whole sequence is the only one; without words none is.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    keys = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(WORDS, len(keys))
    count = len(keys) - size + 1
    mixed = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ keys[i:count + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), CHUNK):
        values = short[at:at + CHUNK, None] * FACTORS
        values ^= values >> np.uint32(15)
        least = np.minimum(least, (values * FACTORS[::-1] + SHIFTS).min(axis=0))
    return least


def _sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        hashes = shingles(text)
        rows.append((len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(),
                     signature(hashes).astype(">u4").tobytes() if len(hashes) else b""))
    return pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])


def _in_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each signature once per order, cut to the longest prefix that is used."""
    step = 4 * (HASHES // ORDERS)
    for batch in batches:
        for order in range(ORDERS):
            yield pd.DataFrame({
                "forest": order, "doc": batch["doc"],
                "prefix": [(s[order * step:] + s[:order * step])[:4 * MOST_PREFIX]
                           for s in batch["signature"]]})


def _neighbours(orders: np.ndarray, keys: np.ndarray, docs: np.ndarray) -> set[tuple[int, int]]:
    """Pairs to compare among sorted rows."""
    same = (keys[1:] == keys[:-1]) & (orders[1:] == orders[:-1])[:, None]
    shared = np.concatenate([[0], np.cumprod(same, axis=1).sum(axis=1)])
    pairs = set()
    run: list[int] = []
    heads: list[int] = []
    for at in np.flatnonzero(shared >= LEAST_PREFIX).tolist():
        if not run or run[-1] != at - 1:
            run, heads = [at - 1], [at - 1] * (MOST_PREFIX + 1)
        depth = int(shared[at])
        others = run if len(run) < CROWD else {*run[-2:], *heads[LEAST_PREFIX:depth + 1]}
        for other in others:
            a, b = int(docs[other]), int(docs[at])
            pairs.add((a, b) if a < b else (b, a))
        heads[depth + 1:] = [at] * (MOST_PREFIX - depth)
        run.append(at)
        if len(run) > 4 * CROWD:
            del run[:2 * CROWD]
    return pairs


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of a sorted partition, and its outer rows for pairs across borders.

    Rows are taken in stretches; each begins with the last rows of the one before.
    """
    kept, first = None, True
    for batch in batches:
        if not len(batch):
            continue
        if first:
            yield _outer(batch.head(CROWD))
            first = False
        stretch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        keys = np.frombuffer(b"".join(stretch["prefix"]), dtype=">u4").reshape(-1, MOST_PREFIX)
        pairs = _neighbours(stretch["forest"].to_numpy(), keys, stretch["doc"].to_numpy())
        yield pd.DataFrame(sorted(pairs), columns=["a", "b"], dtype="int64").assign(
            forest=-1, prefix=b"")
        kept = stretch.tail(CROWD)
    if kept is not None:
        yield _outer(kept)


def _outer(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"a": rows["doc"], "b": rows["doc"], "forest": rows["forest"],
                         "prefix": rows["prefix"]})


def candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Different pairs (a, b), a < b, that are neighbours in some order.

    The orders are range-sorted over all partitions together, so that a crowd of
    similar documents is spread out like any other rows.
    """
    walked = "a long, b long, forest int, prefix binary"
    rows = (sketches.select(F.col("doc_id").alias("doc"), "signature")
            .mapInPandas(_in_orders, "forest int, doc long, prefix binary"))
    found = stored(rows.repartitionByRange("forest", "prefix", "doc")
                   .sortWithinPartitions("forest", "prefix", "doc")
                   .mapInPandas(_walk, walked), "neighbours")
    # At most 32 rows for each partition of the sorted orders.
    borders = (found.where("forest >= 0").select("forest", F.col("a").alias("doc"), "prefix")
               .distinct().coalesce(1).sortWithinPartitions("forest", "prefix", "doc")
               .mapInPandas(_walk, walked))
    return (found.union(borders).where("forest < 0 and a != b").select("a", "b").distinct())


def _linked(percent: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["a_set"], batch["b_set"]):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]
    return links


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(
        _linked(percent), "a long, b long")


def _sets_of(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``pairs``, and of some others.

    The ids go to the texts as a filter of bounded size; no text is shuffled.
    """
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = texts.sparkSession.sparkContext.broadcast(
        build_filter(members.select(F.xxhash64("doc_id").alias("key")), "key"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            some = batch[may_hold(wanted.value, batch["key"].to_numpy())]
            yield pd.DataFrame({"doc_id": some["doc_id"],
                                "shingles": [shingles(text).tobytes() for text in some["text"]]})

    return (texts.select("doc_id", F.xxhash64("doc_id").alias("key"), "text")
            .mapInPandas(sets, "doc_id long, shingles binary"))


def _regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document once per order, with a hash of the order and its shortest prefix."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"]), dtype=">u4").reshape(-1, HASHES)
        keys = np.tile(np.arange(ORDERS, dtype=np.uint64), (len(values), 1))
        for places in PREFIXES.T:
            keys = (keys ^ values[:, places]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        rows = batch[["doc_id", "root", "n_shingles"]]
        yield rows.loc[rows.index.repeat(ORDERS)].assign(region=keys.ravel().view(np.int64))


def _overlaps(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many shingles each of the ``first`` sets shares with each of the ``second``."""
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1
    owner, shingle = owner[shared[shingle]], (np.cumsum(shared) - 1)[shingle[shared[shingle]]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    both = np.zeros((len(first), len(second)), dtype=np.float64)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(shingle, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held[owner[a:b], shingle[a:b] - start] = 1
        both += held[first] @ held[second].T
    return both


def _joining(percent: int):
    def links(cell: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks that suffice to join all components they connect."""
        found = []
        docs, block = cell["doc_id"].to_numpy(), cell["block"].to_numpy()
        component = pd.factorize(cell["root"])[0]
        if component.any():
            sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
            sizes = np.array([len(s) for s in sets])
            first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
            both = _overlaps(sets, first, second)
            linked = 100 * both >= percent * (sizes[first][:, None] + sizes[second] - both)
            for one, row in zip(first, linked):
                near = second[row]
                for other, at in zip(*np.unique(component[near], return_index=True)):
                    if other != component[one]:
                        found.append((docs[one], docs[near[at]]))
                        component[component == other] = component[one]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def crowd_links(distinct: DataFrame, roots: DataFrame, sets: DataFrame,
                percent: int) -> DataFrame | None:
    """Links between components that meet in crowded regions; None if none meet.

    A region is cut into blocks, and every pair of blocks is a group of its own.
    """
    rooted = (distinct.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("doc_id", F.coalesce("root", "doc_id").alias("root"), "n_shingles",
                      "signature"))
    members = rooted.mapInPandas(_regions, "doc_id long, root long, n_shingles long, region long")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS),
                        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    crowds = stored(members.groupBy("region").agg(
        F.count("*").alias("documents"), blocks.alias("blocks"),
        F.min("root").alias("least"), F.max("root").alias("most"))
        .where((F.col("documents") > CROWD) & (F.col("least") != F.col("most")))
        .select("region", "blocks"), "crowds")
    if crowds.isEmpty():
        return None
    wanted = distinct.sparkSession.sparkContext.broadcast(build_filter(crowds, "region"))

    def crowded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _regions(batches):
            yield rows[may_hold(wanted.value, rows["region"].to_numpy())]

    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (rooted.mapInPandas(crowded, members.schema).join(crowds, "region")
            .join(sets, "doc_id")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
            .withColumn("other", other)
            .groupBy("region", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
            .applyInPandas(_joining(percent), "a long, b long"))


def near_duplicates(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each document.

    Two documents are linked if they share ``percent`` of all 5-grams in either.
    ``component_id`` is the smallest doc_id that links lead to; that document is
    kept. NULL and empty texts, and texts of blanks, are linked with nothing.

    First each document is compared with the smallest of its candidates. Other
    pairs matter only if they would connect two components, and only those are
    compared after that, crowded regions last.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = F.pandas_udf(_sketch, "n_shingles long, set_key binary, signature binary")
    sketches = stored(texts.select("doc_id", sketch("text").alias("s"))
                      .select("doc_id", "s.*"), "sketches")
    filled = sketches.where("n_shingles > 0")
    distinct = stored(filled.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "sets")
    pairs = stored(candidate_pairs(distinct), "pairs")

    sets = stored(_sets_of(texts, pairs), "shingles")
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(confirm_links(nearest, sets, percent), "confirmed")
    roots = connected_components(links)
    root = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
    open_pairs = (pairs.join(nearest, ["a", "b"], "left_anti")
                  .join(root("a"), "a", "left").join(root("b"), "b", "left")
                  .where("a_root is null or b_root is null or a_root != b_root").select("a", "b"))
    more = stored(confirm_links(open_pairs, sets, percent), "confirmed")
    if not more.isEmpty():
        links = links.union(more)
        roots = connected_components(links)
    crowded = crowd_links(distinct, roots, sets, percent)
    if crowded is not None:
        roots = connected_components(links.union(stored(crowded, "confirmed")))

    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    joined = roots.join(smallest, "root").select(F.col("node").alias("first_id"), "component_id")
    groups = (distinct.select("set_key", F.col("doc_id").alias("first_id"))
              .join(joined, "first_id", "left")
              .select("set_key", F.coalesce("component_id", "first_id").alias("component_id")))
    placed = sketches.select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(groups, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         (component == F.col("doc_id")).alias("kept"))
