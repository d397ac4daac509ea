"""Pipeline stages on rows that are repeated or have no id."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.rows import documents, sentences


def _rows(spark):
    docs = documents(spark, [*[sentences(i, 50) for i in range(6)], ""])
    unnamed = documents(spark, [sentences(i, 50) for i in (20, 21, 21)]).selectExpr(
        "cast(null as long) as doc_id", "text", "lang", "source", "n_words")
    return docs.union(docs).union(docs.where("doc_id = 2")).union(unnamed)


def test_one_row_is_kept_of_repeated_ones(spark):
    kept = corpus_pipeline.drop_near_copies(spark, _rows(spark), "").collect()
    assert Counter(r.doc_id for r in kept) == {**dict.fromkeys(range(7), 1), None: 2}
    assert len({r.text for r in kept}) == 9


def test_the_mix_takes_each_row_for_itself(spark):
    rows = _rows(spark).where("text != ''")
    # A single source is its own target, so that every row is taken once.
    mixed = corpus_pipeline.mix_sources(spark, rows, "")
    assert Counter(mixed.collect()) == Counter(rows.collect())
