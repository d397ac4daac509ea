"""Removing passages that a corpus holds more than once.

Any run of ``WINDOW`` words that also starts elsewhere is a repeat. To find
repeats without comparing all windows, each window is named by the smallest
hash among the word 8-grams inside it; equal windows get equal names, and
neighbours mostly share one, so a document has far fewer names than windows.
Stretches whose name occurs again are brought together by name. There the
recurring passages are confirmed, compiled into Aho-Corasick automata, one per
shard of names, and all stretches of the shard are streamed through to locate
every occurrence.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.key_filter import build_filter, may_hold
from ledgerline.session import stored

WINDOW = 35
GRAM = 8
SHARD = 4_000  # stretches whose passages share one automaton
CROWD = 20_000  # occurrences from which a name is dealt to several tasks
MOST_CROWDS = 100_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, by doubling."""
    out, done = None, 0
    part, length = words, 1
    while size:
        if size & 1:
            if out is None:
                out = part
            else:
                count = min(len(out), len(part) - done)
                out = out[:max(count, 0)] + part[done:done + max(count, 0)] * _power(done)
            done += length
        size >>= 1
        if size:
            count = max(len(part) - length, 0)
            part = part[:count] + part[length:length + count] * _power(length)
            length *= 2
    out = (out ^ (out >> np.uint64(31))) * FACTOR
    return out ^ (out >> np.uint64(29))


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), exponent, 1 << 64))


def hashed_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def stretches(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names, first windows, ends of windows, and how often a name's 8-gram occurs here."""
    if len(words) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    grams = run_hashes(hashed_words(words), GRAM)
    least, reach, span = grams, 1, WINDOW - GRAM + 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    names = np.minimum(least[:len(grams) - span + 1], least[span - reach:])
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    known, times = np.unique(grams, return_counts=True)
    here = times[np.searchsorted(known, names[first])]
    return (names[first].view(np.int64), first, np.append(first[1:], len(names)), here)


def _names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [stretches((text or "").encode("utf-8").split()) for text in batch["text"]]
        yield pd.DataFrame({"name": np.concatenate([p[0] for p in parts]),
                            "times": np.concatenate([p[3] for p in parts])})


def _shard_hits(texts: dict[str, list[tuple[int, int]]], split: bool) -> pd.DataFrame:
    """Located passages of a shard: doc_id, start and end in words.

    If occurrences of these names also lie in other shards (``split``), the
    shard's different windows are listed too, with their hash and whether they
    repeat here, so that repeats across shards can be told.
    """
    segments = list(texts)
    words = [segment.encode("utf-8").split() for segment in segments]
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths)
    windows = run_hashes(hashed_words([w for group in words for w in group]), WINDOW)
    owner = np.repeat(np.arange(len(segments)), lengths)[:len(windows)]
    whole = np.arange(len(windows)) + WINDOW <= ends[owner]
    at = np.flatnonzero(whole)
    _, first, which = np.unique(windows[at], return_index=True, return_inverse=True)
    copies = np.array([len(texts[s]) for s in segments])
    times = np.bincount(which, copies[owner[at]])
    again = np.zeros(len(windows) + 1, dtype=bool)
    again[at] = times[which] > 1

    automaton = ahocorasick.Automaton()
    starts = ends - lengths
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again]).astype(np.int8)))
    for begin, end in zip(edges[::2], edges[1::2]):
        while begin < end:  # a run of repeats may go on into the next stretch
            k = owner[begin]
            stop = min(end, ends[k] - WINDOW + 1)
            passage = words[k][begin - starts[k]:stop - starts[k] + WINDOW - 1]
            text = f" {b' '.join(passage).decode('utf-8')} "
            automaton.add_word(text, len(passage))
            begin = max(stop, ends[k]) if stop < end else end
    found = []
    if len(automaton):
        automaton.make_automaton()
        for segment in segments:
            spans: list[list[int]] = []
            for last, size in automaton.iter(f" {segment} "):
                end = segment.count(" ", 0, last) + (last > len(segment))
                spans.append([end - size, end])
            merged: list[list[int]] = []
            for start, end in sorted(spans):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            found += [(doc_id, offset + start, offset + end, 0, 0)
                      for doc_id, offset in texts[segment] for start, end in merged]
    if split:
        for position, n in zip(at[first], times):
            k = owner[position]
            doc_id, offset = texts[segments[k]][0]
            start = offset + int(position - starts[k])
            found.append((doc_id, start, start + WINDOW, int(windows[position].view(np.int64)),
                          min(int(n), 2)))
    return pd.DataFrame(found, columns=["doc_id", "start", "end", "window", "times"])


def _locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shards of whole names from rows sorted by name; crowded names are split."""
    texts: dict[str, list[tuple[int, int]]] = defaultdict(list)
    held, last, split = 0, None, False
    for batch in batches:
        for name, crowded, doc_id, start, text in batch.itertuples(index=False, name=None):
            turn = name != last
            if held and ((held >= SHARD and turn) or held >= 4 * SHARD or (turn and split)
                         or (turn and crowded)):
                cut = not turn
                yield _shard_hits(texts, split or cut)
                texts, held = defaultdict(list), 0
                split = cut
            elif turn:
                split = False if not held else split
            split = split or bool(crowded)
            texts[text].append((doc_id, start))
            held, last = held + 1, name
    if held:
        yield _shard_hits(texts, split)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, start, end): words covered by windows that also start elsewhere.

    ``documents`` has doc_id and text. Spans may overlap. All occurrences are
    listed, the first one too.
    """
    session = documents.sparkSession.sparkContext
    counted = stored(documents.select("text").mapInPandas(_names, "name long, times long")
                     .groupBy("name").agg(F.sum("times").alias("times")).where("times > 1"),
                     "passage-names")
    total = counted.agg(F.sum("times")).first()[0] or 0
    crowds = counted.where(F.col("times") > max(CROWD, total // MOST_CROWDS)).toPandas()
    recurring = session.broadcast((build_filter(counted, "name"), dict(
        zip(crowds["name"], -(-crowds["times"] // CROWD)))))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, parts = recurring.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = (text or "").encode("utf-8").split()
                names, first, last, _ = stretches(words)
                for k in np.flatnonzero(may_hold(known, names)).tolist():
                    name, start = int(names[k]), int(first[k])
                    share = parts.get(name, 0)
                    rows.append((name, share > 0, doc_id % share if share else 0, doc_id, start,
                                 b" ".join(words[start:last[k] + WINDOW - 1]).decode("utf-8")))
            yield pd.DataFrame(rows, columns=["name", "crowded", "part", "doc_id", "start", "text"])

    gathered = (documents.select("doc_id", "text").mapInPandas(
        segments, "name long, crowded boolean, part long, doc_id long, start long, text string")
        .repartition("name", "part").sortWithinPartitions("name", "part")
        .select("name", "crowded", "doc_id", "start", "text"))
    hits = stored(gathered.mapInPandas(
        _locate, "doc_id long, start long, end long, window long, times int"), "passages")
    listed = hits.where("times > 0")
    shared = listed.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1")
    across = listed.join(shared, "window").select("doc_id", "start", "end")
    return hits.where("times = 0").select("doc_id", "start", "end").union(across)


def _without_spans(frame: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for text, starts, ends in zip(frame["text"], frame["starts"], frame["ends"]):
        words = (text or "").encode("utf-8").split()
        gone = np.zeros(len(words) + 1, dtype=np.int64)
        if starts is not None:
            np.add.at(gone, np.asarray(starts, dtype=np.int64), 1)
            np.add.at(gone, np.asarray(ends, dtype=np.int64), -1)
        keep = np.cumsum(gone)[:-1] == 0
        kept = b" ".join([w for w, k in zip(words, keep.tolist()) if k])
        rows.append((len(words), len(words) - int(keep.sum()), kept.decode("utf-8")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text, the other words joined by spaces.

    Whether a window repeats is judged on the documents as given. NULL and
    empty texts have no words; texts under 35 words lose none.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(texts).distinct().groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    remove = F.pandas_udf(_without_spans, "n_words long, n_removed long, kept_text string")
    return (texts.join(spans, "doc_id", "left")
            .select("doc_id", remove(F.struct("text", F.col("spans.start").alias("starts"),
                                              F.col("spans.end").alias("ends"))).alias("r"))
            .select("doc_id", "r.*"))
