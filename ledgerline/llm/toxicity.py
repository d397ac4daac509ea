"""Toxicity of disguised text: decode it first, then score what it says.

Spellings such as ``1d10t``, ``stuuupid``, ``s c u m`` or ``you.fool`` are read as
noise on top of ordinary words. A character model, counted over all texts, says
which letters are likely after the three before them; a Viterbi search through the
lattice of readings that each character may have restores the words and the borders
between them. The restored words and their beginnings are looked up in evidence
learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import nlargest
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textual import CHUNK, labelled_sample

#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log-weights of the kinds of noise; lookalikes are rarely mere separators.
SUBSTITUTED, DROPPED, IGNORED = -1.0, -1.5, -8.0

SYMBOLS = 28  # 0: no letter, 1 to 26: a to z, 27: any other letter
CONTEXTS = SYMBOLS ** 3  # the last three symbols, as one number
LETTERS = np.array([0 if not chr(c).isalpha() else c - 96 if 97 <= c <= 122 else 27
                    for c in range(0x250)] + [27], dtype=np.int64)
BEAM = 64  # readings of a word's beginning that are followed up

SPACED = re.compile(r"(?<![^\s(\"'])(?:[^\s.\-_*][ .\-_*]){2,}[^\s.\-_*](?![^\s.,;:!?)\"'])")
STRETCHED = re.compile(r"(.)\1{2,}")
DISGUISED = re.compile(r"[ -@\[-`{-~]|([^\W\d_])\1").search
EDGES = ".,;:!?\"'()[]{}"
CACHED_WORDS = 500_000

EVIDENCE = 4.0  # pseudo-documents at the labels' overall share
MIN_WORDS_PER_BEGINNING = 3


def _stretches(texts: Iterable[str | None]) -> Iterator[str]:
    """All texts in order, joined by spaces, about CHUNK characters at a time."""
    held, size = [], 0
    for text in texts:
        for start in range(0, len(text or ""), CHUNK):
            held.append(text[start:start + CHUNK])
            size += len(held[-1])
            if size >= CHUNK:
                yield " ".join(held)
                held, size = [], 0
    yield " ".join(held)


def _count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(CONTEXTS * SYMBOLS, dtype=np.int64)
    for stretch in _stretches(text for batch in batches for text in batch["text"]):
        points = np.frombuffer(f"   {stretch.lower()} ".encode("utf-32-le"), dtype=np.uint32)
        codes = LETTERS[np.minimum(points, 0x250)]
        places = ((codes[:-3] * SYMBOLS + codes[1:-2]) * SYMBOLS + codes[2:-1]) * SYMBOLS
        counts += np.bincount(places + codes[3:], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"sequence": seen, "n": counts[seen]})


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after the three before it, over all texts.

    The entry for a symbol stands at ``context * SYMBOLS + symbol``. Rare contexts
    lean on shorter ones.
    """
    rows = (documents.select("text").mapInPandas(_count_sequences, "sequence int, n long")
            .groupBy("sequence").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(CONTEXTS * SYMBOLS)
    counts[rows["sequence"]] = rows["n"]
    counts = counts.reshape((SYMBOLS,) * 4)
    share = np.full(SYMBOLS, 1 / SYMBOLS)
    for shorter in (counts.sum((0, 1, 2)), counts.sum((0, 1)), counts.sum(0), counts):
        share = (shorter + 10 * share) / (shorter.sum(-1, keepdims=True) + 10)
    return np.log(share).ravel()


@lru_cache(maxsize=10_000)
def readings(char: str, repeated: bool) -> list[tuple[str, int, float]]:
    """What a character may stand for: a letter, a word border (a space) or nothing,
    each with its symbol and log-weight."""
    kept = char.isalpha() or char > "\x7f"
    letters = [(char, 0.0)] if kept else [(x, SUBSTITUTED) for x in LOOKALIKES.get(char, "")]
    found = [(x, int(LETTERS[min(ord(x), 0x250)]), weight) for x, weight in letters]
    if not letters:
        found.append((" ", 0, DROPPED))
    if repeated or not kept:
        found.append(("", 0, IGNORED if letters and not repeated else DROPPED))
    return found


def restore(word: str, model: memoryview) -> list[str]:
    """The likeliest lower-case words behind ``word``, a word or a spelled-out run.

    Each character is kept, read as a letter it resembles or as a word border, or
    dropped where it repeats its neighbour or is no letter. Time grows with the
    word's length, not faster.
    """
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    before = ""
    for char in STRETCHED.sub(r"\1\1", word):
        following: dict[int, tuple[float, tuple | None]] = {}
        for context, (score, path) in best.items():
            for letter, code, weight in readings(char, char == before):
                total, state = score + weight, context
                if letter:
                    place = context * SYMBOLS + code
                    total, state = total + model[place], place % CONTEXTS
                if state not in following or total > following[state][0]:
                    following[state] = (total, (path, letter) if letter else path)
        if len(following) > BEAM:
            following = dict(nlargest(BEAM, following.items(), key=lambda item: item[1][0]))
        best, before = following, char
    _, (_, path) = max(best.items(), key=lambda item: item[1][0] + model[item[0] * SYMBOLS])
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters)).split()


def plain_words(text: str, model: memoryview,
                cache: dict[str, tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Each word as it is written, then what it says without its disguise.

    Spelled-out runs come last. Words of letters only, none of them doubled, have no
    second reading.
    """
    text = text.lower()
    out = []
    for word in [*text.split(), *(run[0] for run in SPACED.finditer(text))]:
        known = cache.get(word)
        if known is None:
            bare = word.strip(EDGES)
            known = (bare,)
            if DISGUISED(bare) and any(map(str.isalpha, bare)):
                known += tuple(restore(word.rstrip(".,;:?\"')"), model))
            if len(cache) >= CACHED_WORDS:
                cache.clear()
            cache[word] = known
        out.append(known)
    return out


def clues(word: str) -> list[str]:
    """The word and its beginnings, as they are looked up in the evidence."""
    return [f"={word}", *[word[:size] for size in (4, 5, 6) if len(word) >= size]]


@dataclass
class ToxicityModel:
    """``shares``: of the documents with a clue, the smoothed share that is toxic."""

    letters: np.ndarray
    shares: dict[str, float]
    prior: float


def fit_toxicity(documents: DataFrame, labelled: DataFrame, labels: DataFrame,
                 rows: int = 12_000) -> ToxicityModel:
    """Letters are counted over all ``documents``; evidence over at most ``rows``
    labelled ones from ``labelled``.

    A clue's toxic documents are counted by the words before it: contexts that
    copies of a document share count once. A beginning is a clue only if several
    words have it, and its most frequent word, a clue by itself, doesn't count for
    it. Without labels every text gets 0.
    """
    letters = fit_character_model(documents)
    shared = documents.sparkSession.sparkContext.broadcast(letters)
    sample = labelled_sample(labelled, labels, "toxic", rows).where("text != ''")

    def toxic_clues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = plain_words(text, memoryview(shared.value), cache)
                found = {(clue, crc32(before[0].encode()), crc32(word.encode()))
                         for before, said in zip([("",), *words], words)
                         for word in said for clue in clues(word)}
                yield pd.DataFrame(found, columns=["clue", "context", "word"]
                                   ).assign(doc_id=doc_id)

    whole = F.col("clue").startswith("=")
    counted = (sample.where("label = 1").select("doc_id", "text")
               .mapInPandas(toxic_clues, "clue string, context long, word long, doc_id long")
               .groupBy("clue", "context")
               .agg(F.min("doc_id").alias("doc_id"), F.min("word").alias("word"))
               .groupBy("clue", "word").agg(F.collect_set("doc_id").alias("docs"))
               .groupBy("clue").agg(F.array_sort(F.collect_list(
                   F.struct(F.size("docs").alias("n"), "docs"))).alias("words"))
               .where(whole | (F.size("words") >= MIN_WORDS_PER_BEGINNING))
               .withColumn("words", F.when(whole, F.col("words")).otherwise(
                   F.slice("words", F.lit(1), F.size("words") - 1)))
               .select("clue", F.size(F.array_distinct(F.flatten("words.docs"))).alias("n"))
               .where("n > 1")
               .toPandas())
    candidates = documents.sparkSession.sparkContext.broadcast(set(counted["clue"]))

    def clean_clues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, tuple[str, ...]] = {}
        total: Counter[str] = Counter({"": 0})
        for batch in batches:
            for text in batch["text"]:
                total[""] += 1
                said = set(plain_words(text, memoryview(shared.value), cache))
                total.update({clue for words in said for word in words
                              for clue in clues(word)} & candidates.value)
        yield pd.DataFrame(total.items(), columns=["clue", "n"])

    clean = dict(sample.where("label = 0").select("text")
                 .mapInPandas(clean_clues, "clue string, n long")
                 .groupBy("clue").agg(F.sum("n")).toPandas().itertuples(index=False, name=None))
    n_toxic, n_clean = sample.where("label = 1").count(), clean.get("", 0)
    prior = n_toxic / max(n_toxic + n_clean, 1)
    shares = {clue: (n + EVIDENCE * prior) / (n + clean.get(clue, 0) + EVIDENCE)
              for clue, n in zip(counted["clue"], counted["n"])}
    return ToxicityModel(letters, {c: float(p) for c, p in shares.items() if p > prior}, prior)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """The strongest evidence among a text's restored words, from 0 to 1.

    Texts without evidence, NULL and empty ones get half the labels' toxic share.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted, cache, known = shared.value, {}, {}
        floor = fitted.prior / 2

        letters = memoryview(fitted.letters)

        def evidence(words: tuple[str, ...]) -> float:
            if words not in known:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                known[words] = max(fitted.shares.get(clue, floor)
                                   for word in words for clue in clues(word))
            return known[words]

        for texts in batches:
            yield texts.map(lambda x: max(
                map(evidence, set(plain_words(x or "", letters, cache))), default=floor))

    return score(text)
