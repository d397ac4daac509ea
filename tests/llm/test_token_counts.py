"""Token counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import pytest

from ledgerline.llm import token_counts
from tests.llm.rows import ODD, documents, sentences

PIECES = ["a", "The", "Σ", "ς", "é", "é", "́", "漢字", "😀", "12", "'s", "!", " ", "  ", "\n",
          "\t", "\x1c", "\u0085", "　", "▁", "<|endoftext|>", "<s>", "</w>"]


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library(spark, name):
    rng = random.Random(3)
    texts = [*ODD, *["".join(rng.choices(PIECES, k=rng.randrange(15))) for _ in range(2000)]]
    docs = documents(spark, texts)
    rows = token_counts.measure_lengths(docs.union(docs), _path(name), 2000).collect()
    counted = token_counts.read_tokenizer(_path(name))[0]([text or "" for text in texts])
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), counted[row.doc_id])
        assert row.over_limit == (row.n_tokens > 2000)


def test_texts_longer_than_a_batch_are_counted_whole(spark):
    texts = [sentences(1, 250_000), "b" * 1_200_000, "x"]
    rows = token_counts.measure_lengths(documents(spark, texts), _path("word_bpe_49k.json"), 5)
    want = token_counts.read_tokenizer(_path("word_bpe_49k.json"))[0](texts)
    assert [r.n_tokens for r in rows.orderBy("doc_id").collect()] == want
    assert rows.limit(0).count() == 0


def test_lengths_stay_right_when_the_memory_turns_over(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_STRETCHES", 40)
    counter = token_counts.Counter(_path("word_bpe_49k.json"))
    for seed in range(60):
        texts = [sentences(seed, 30, 60), sentences(seed + 1, 30, 60)]
        assert counter.count(texts) == counter.lengths(texts)
