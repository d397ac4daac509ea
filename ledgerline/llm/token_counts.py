"""Token counts of whole texts, without keeping any token.

A tokenizer library encodes batches of text inside Arrow functions, and only the
lengths leave them. Texts are cut where no token can reach across, so that a batch
holds about the same number of bytes however long its texts are, and a stretch of
text that comes up again is not encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH = 1 << 20  # characters of text cut up at once
KEPT_STRETCHES = 600_000  # in each of two generations
KEPT_LENGTH = 64

BETWEEN = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")  # ▁ is how sentencepiece writes a space

Lengths = Callable[[list[str]], list[int]]


def read_tokenizer(path: str) -> tuple[Lengths, str]:
    """How to get token counts of texts, and how texts may be cut for it.

    ``path`` names a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece. No begin, end or padding tokens are added, and nothing is
    truncated. Strings of special tokens inside a text count as the library counts
    them by default.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: list(map(len, model.encode(texts, num_threads=1))), "marked"
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> list[int]:
        return list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    return lengths, "attached" if any(lengths([" ", "\n", "\t", "\r"])) else "dropped"


def stretches(text: str, blanks: str) -> list[str]:
    """Parts of ``text`` that can be encoded apart, given what becomes of blanks:

    * ``dropped``: no token holds any, so each of them parts two stretches;
    * ``attached``: a single space belongs to the word behind it;
    * ``marked``: the same, and the library puts such a space before each text itself.
    """
    if blanks == "dropped":
        return text.replace("\n", " ").split(" ")
    first, *others = BETWEEN.split(text)
    return [first, *(others if blanks == "marked" else [f" {other}" for other in others])]


class _Known(dict):
    """Lengths of stretches; an unknown one counts as 0 and is listed in ``missed``."""

    missed: list[str]

    def __missing__(self, stretch: str) -> int:
        self.missed.append(stretch)
        return 0


class Counter:
    """Counts tokens; remembers the lengths of short stretches, the recent ones longest."""

    def __init__(self, path: str):
        self.lengths, self.blanks = read_tokenizer(path)
        self.recent, self.older = _Known(), {}

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of ``texts``, which together should be a batch's size."""
        totals, missed = [], []
        for text in texts:
            self.recent.missed = []
            parts = stretches(text, self.blanks) if text else []
            totals.append(sum(map(self.recent.__getitem__, parts)))
            missed.append(self.recent.missed)
        unknown = set(chain.from_iterable(missed))
        found = {part: self.older[part] for part in unknown if part in self.older}
        new = list(unknown.difference(found))
        found.update(zip(new, self.lengths(new)))
        totals = [total + sum(map(found.__getitem__, parts))
                  for total, parts in zip(totals, missed)]
        if len(self.recent) + len(found) > KEPT_STRETCHES:
            self.recent, self.older = _Known(), dict(self.recent)
        self.recent.update((part, size) for part, size in found.items()
                           if len(part) <= KEPT_LENGTH)
        return totals


def batches(texts: pd.Series) -> Iterator[list[tuple[int, str]]]:
    """(row, piece of its text), about ``BATCH`` characters at a time.

    Texts longer than that are cut before a space between two other characters;
    one without such a space stays whole.
    """
    batch, size = [], 0
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = BETWEEN.search(text, start + BATCH) if len(text) - start > BATCH else None
            piece = text[start:cut.start() if cut else len(text)]
            # The space itself goes with what follows, as in an uncut text.
            start = cut.start() if cut else len(text)
            if size and size + len(piece) > BATCH:
                yield batch
                batch, size = [], 0
            batch.append((row, piece))
            size += len(piece)
    if batch:
        yield batch


_counters: dict[str, Counter] = {}


def _counter(path: str) -> Counter:
    """One counter per worker process, kept for its later tasks."""
    if path not in _counters:
        _counters.clear()
        _counters[path] = Counter(path)
    return _counters[path]


def token_count(text: Column, tokenizer_path: str) -> Column:
    """A column with the number of tokens of each whole text.

    NULL and empty texts have none. Every executor reads the tokenizer's file, so
    ``tokenizer_path`` must be there on each of them.
    """
    @F.pandas_udf("long")
    def count(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_path)
        for texts in series:
            totals = [0] * len(texts)
            for batch in batches(texts):
                rows, pieces = zip(*batch)
                for row, tokens in zip(rows, counter.count(pieces)):
                    totals[row] += tokens
            yield pd.Series(totals, dtype="int64")

    return count(text)


def measure_lengths(documents: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """doc_id, bytes in UTF-8, tokens, and whether these are more than ``limit``.

    One row for each row of ``documents``, repeated ones included. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                             token_count(text, tokenizer_path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
