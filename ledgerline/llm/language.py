"""Language identification by multinomial naive Bayes over character n-grams.

All labelled texts are counted into hashed buckets per language, with one sum
per partition before the shuffle. The table of log-probabilities has one column
per language and is broadcast; its size depends on the number of languages and
buckets only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textual import character_grams

GRAM_SIZES = (2, 3)
BUCKET_BITS = 14
LETTER = regex.compile(r"\p{L}").search
UNDETERMINED = "und"


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if not text or not LETTER(text):
                continue
            row = counts.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64))
            row[-1] += 1
            for grams in character_grams(text.lower(), GRAM_SIZES, BUCKET_BITS):
                row[:-1] += np.bincount(grams, minlength=1 << BUCKET_BITS)
    for lang, row in counts.items():
        buckets = np.flatnonzero(row)
        yield pd.DataFrame({"lang": lang, "bucket": buckets, "n": row[buckets]})


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log-probabilities, from (lang, text) rows.

    Rows without a language or without any letter teach nothing. The last row
    of the table holds the log share of each language's documents.
    """
    counts = (labelled.select("lang", "text").where("lang is not null and text is not null")
              .mapInPandas(_count_grams, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.zeros(((1 << BUCKET_BITS) + 1, len(langs)))
    table[counts["bucket"], np.searchsorted(langs, counts["lang"])] = counts["n"]
    grams = table[:-1] + smoothing
    return langs, np.log(np.vstack([grams / grams.sum(0), table[-1:] / table[-1:].sum()])
                         ).astype(np.float32)


def predict_language(documents: DataFrame, model: tuple[list[str], np.ndarray],
                     text: Column) -> Column:
    """A struct column (lang_pred, score): the likeliest language and its posterior.

    Texts that are NULL or hold no letter, and all texts if no language was
    learned, give ``und`` with score 0. Equal posteriors go to the first
    language by code point.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        langs, logs = shared.value
        rows = []
        for value in texts:
            if not langs or not value or not LETTER(value):
                rows.append((UNDETERMINED, 0.0))
                continue
            total = logs[-1].astype(np.float64)
            for grams in character_grams(value.lower(), GRAM_SIZES, BUCKET_BITS):
                total = total + logs.take(grams, axis=0).sum(0, dtype=np.float64)
            likely = np.exp(total - total.max())
            best = int(likely.argmax())
            rows.append((langs[best], float(likely[best] / likely.sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)
