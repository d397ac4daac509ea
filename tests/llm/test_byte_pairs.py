"""Byte-pair encoding against the tokenizer library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import byte_pairs
from tests.llm.rows import ODD, documents

RANKS = byte_pairs.read_ranks(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_match_the_library(spark):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=RANKS,
                                special_tokens={})
    rng = random.Random(1)
    texts = [*ODD, *["".join(rng.choice("aab the \n\tséß漢😀01'\u0085 ²_\x1c") for _ in range(80))
                     for _ in range(300)]]
    docs = documents(spark, texts)
    rows = docs.select("doc_id", byte_pairs.token_ids(docs, RANKS, F.col("text")).alias("ids"),
                       byte_pairs.token_digests(docs, RANKS, F.col("text")).alias("d")
                       ).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        assert row.ids == library.encode_ordinary(text or "") and row.d.n_tokens == len(row.ids)
        assert row.d.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_appending_and_editing_keep_the_encoding():
    encoder, rng = byte_pairs.PrefixEncoder(RANKS), random.Random(2)
    for _ in range(60):
        data = bytes(rng.choice(b"aabthe ing") for _ in range(500))
        lasts = encoder.extend(data[:300], [0])
        assert encoder.extend(data, lasts) == encoder.extend(data, [0])
        start = rng.randrange(480)
        changed, edited = encoder.edit(data, lasts, start, start + rng.randrange(9), b"then")
        assert edited == encoder.extend(changed, [0])
