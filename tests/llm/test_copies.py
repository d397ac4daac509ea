"""Near duplicates and repeated passages against brute force over all pairs."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import ODD, documents, sentences


def _edited(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def _corpus() -> list[str | None]:
    base, other = sentences(1, 200), sentences(2, 120)
    crowd = [_edited(base, i) for i in range(60)] + [_edited(base, i, i + 90) for i in range(40)]
    # Chains: each text is close to the next one only.
    chain = [_edited(other, *range(0, 8 * i, 8)) for i in range(6)]
    return [*ODD, *ODD, base, base.upper(), *crowd, *chain, *[sentences(i, 90) for i in range(9, 30)]]


def test_components_match_all_pairs(spark):
    texts = _corpus()
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
                    if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if one and sets[j] and 100 * both >= 85 * len(one | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i in range(len(texts)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == \
            (len(sets[i]), find(i), find(i) == i)


def test_copies_that_link_only_to_their_original(spark):
    original = sentences(3, 200)
    rng = random.Random(4)
    copies = [_edited(original, *(rng.randrange(20, 50) + at for at in (0, 60, 120)))
              for _ in range(600)]
    # The edits differ between copies, so that no two of them are alike enough.
    copies = [text.replace("edit", f"edit{i}x") for i, text in enumerate(copies)]
    texts = [*copies[:300], original, *copies[300:]]
    got = near_duplicates(documents(spark, texts)).collect()
    assert {r.component_id for r in got} == {0}


def test_links_follow_the_percentage(spark):
    text = sentences(3, 200)
    docs = documents(spark, [text, _edited(text, 20, 60, 100, 140)])  # 81 % alike
    assert near_duplicates(docs).where("kept").count() == 2
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 1


def test_repeated_windows_are_removed_everywhere(spark):
    passage = sentences(5, 60)
    texts = [*_corpus(), f"{sentences(6, 20)} {passage} {sentences(7, 50)}",
             f"{sentences(8, 10)} {passage}", " ".join(passage.split()[10:44]),
             f"{passage} {passage}"]
    windows = Counter(tuple(w[i:i + 35]) for w in ((t or "").encode().split() for t in texts)
                      for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - 34):
            if windows[tuple(words[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        left = b" ".join(w for w, k in zip(words, keep) if k).decode()
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_text) == \
            (len(words), keep.count(False), left)


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
