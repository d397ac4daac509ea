"""Quality rules: counted text measures and a calibrated n-gram classifier.

The counted measures reject texts that are short or repeat themselves. The
others are judged by logistic regression over hashed word and character
n-grams, fitted on labelled documents and calibrated on documents held back
from the fit, against a fixed probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textual import MIX, character_grams, labelled_sample, split_words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5

GRAM_BITS = 16
GRAM_SIZES = (2, 3)
STEPS = 80
RATE = 0.5
PENALTY = 1e-6

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, p_good double")


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """Words inside ``window``-word windows that the text holds twice or more."""
    count = len(hashes) - window + 1
    if count < 2:
        return 0
    keys = np.zeros(count, dtype=np.uint64)
    for i in range(window):
        keys = (keys ^ hashes[i:count + i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes that hold within one process."""
    return np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)


def measures(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(word_hashes(words)))


def features(text: str, words: list[bytes]) -> list[np.ndarray]:
    """Hashed n-grams of characters (case kept), words and pairs of words.

    All pairs of a word with itself share one feature.
    """
    grams = list(character_grams(text, GRAM_SIZES, GRAM_BITS))
    keys = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
    pairs = (keys[:-1] * MIX[1]) ^ keys[1:]
    pairs[keys[:-1] == keys[1:]] = 0
    for keys in (keys, pairs):
        grams.append((1 << GRAM_BITS) + (keys * MIX[0] >> np.uint32(32 - GRAM_BITS)).astype(np.int32))
    return grams


N_FEATURES = 2 << GRAM_BITS


@dataclass
class QualityModel:
    """``weights`` per feature, applied to its share of a text's n-grams."""

    weights: np.ndarray
    bias: float

    def probability(self, text: str, words: list[bytes]) -> float:
        total = count = 0.0
        for grams in features(text, words):
            total += float(self.weights.take(grams).sum(dtype=np.float64))
            count += len(grams)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -30, 30))))


def _sparse_rows(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = features(text, split_words(text))
        grams = np.concatenate(found) if found else np.zeros(0, dtype=np.int32)
        index, counts = np.unique(grams, return_counts=True)
        rows.append((index.astype(np.int32).tobytes(),
                     (counts / max(len(grams), 1)).astype(np.float32).tobytes()))
    return pd.DataFrame(rows, columns=["index", "share"])


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Fit on at most ``rows`` labelled documents; a quarter calibrates.

    Without rows of both classes nothing can be learned, and the model gives
    every text its labels' majority class (good, if there are no labels).
    """
    sparse = F.pandas_udf(_sparse_rows, "index binary, share binary")
    sample = (labelled_sample(documents, labels, "quality", rows)
              .select("doc_id", "label", sparse("text").alias("x"))
              .select("doc_id", "label", "x.index", "x.share").toPandas().sort_values("doc_id"))
    good = sample["label"].to_numpy(dtype=np.float64)
    weights = np.zeros(N_FEATURES, dtype=np.float64)
    if len(set(good)) < 2:
        return QualityModel(weights, 5.0 if good.mean() != 0 or not len(good) else -5.0)
    index = [np.frombuffer(x, dtype=np.int32) for x in sample["index"]]
    share = [np.frombuffer(x, dtype=np.float32) for x in sample["share"]]
    filled = np.array([len(x) > 0 for x in index])
    index, share, good = ([x for x, f in zip(index, filled) if f],
                          [x for x, f in zip(share, filled) if f], good[filled])
    lengths = np.array([len(x) for x in index])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    flat, values = np.concatenate(index), np.concatenate(share)
    del sample, index, share
    fitted = np.arange(len(good)) % 4 != 3
    balance = np.where(good == 1, 0.5 / max(good[fitted].mean(), 1e-9),
                       0.5 / max(1 - good[fitted].mean(), 1e-9)) * fitted / fitted.sum()
    bias, seen, bias_seen = 0.0, np.full(N_FEATURES, 1e-12), 1e-12

    def scores() -> np.ndarray:
        return np.add.reduceat(weights[flat] * values, starts) + bias

    for _ in range(STEPS):
        error = (_logistic(scores()) - good) * balance
        slope = np.bincount(flat, values * np.repeat(error, lengths), N_FEATURES)
        slope += PENALTY * weights
        seen += slope ** 2
        bias_seen += error.sum() ** 2
        weights -= RATE * 20 * slope / np.sqrt(seen)
        bias -= RATE * error.sum() / np.sqrt(bias_seen)
    scale, shift = _calibrate(scores()[~fitted], good[~fitted])
    return QualityModel(weights * scale, bias * scale + shift)


def _calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn held-back scores into probabilities."""
    if len(set(good)) < 2:
        return 1.0, 0.0
    # Targets short of 0 and 1 keep the scale finite on separable rows.
    n_good, n_bad = good.sum(), (1 - good).sum()
    aim = np.where(good == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.stack([scores, np.ones_like(scores)], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(design @ line)
        curve = design.T @ (design * (p * (1 - p) + 1e-9)[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (p - aim))
        line -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
    return (float(line[0]), float(line[1])) if line[0] > 0 else (1.0, 0.0)


def quality_measures(documents: DataFrame, model: QualityModel, text: Column) -> Column:
    """A struct column with the counted measures and the probability of good text.

    A NULL text counts as empty: all counts are 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            value = value or ""
            words = split_words(value)
            rows.append((*measures(value, words), shared.value.probability(value, words)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measure(text)


def base_failed(measured: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((measured["n_words"] < MIN_WORDS)
            | (100 * measured["n_repeat_words"] > MAX_REPEATED_PERCENT * measured["n_words"]))


def is_kept(measured: Column) -> Column:
    return ~base_failed(measured) & (measured["p_good"] >= KEEP_PROBABILITY)
