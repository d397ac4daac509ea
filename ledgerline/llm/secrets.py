"""Secret scans: fixed patterns plus credential formats learned from their finds.

Three patterns find credentials by their surroundings or prefix. The values
they find are labelled examples of credential formats. Per kind, the examples
are put in a prefix tree of character classes, and states whose continuations
agree statistically are merged into a probabilistic automaton. Every other run
of characters that could hold a credential is scored by the automata; runs as
likely as the examples themselves are reported too, as kind ``format``. Long plain
numbers, such as those of cards, fit the format of hexadecimal keys and are among them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KEYWORD_PARTS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "format")
MIN_ASSIGNED = 6

EXAMPLES = 300  # labelled values per kind that an automaton is inferred from
LEAST_LENGTH, PIECE = 16, 256  # longer values teach piece by piece
CONFIDENCE = 0.05
UNSEEN = 1e-4
MARK = "[SECRET]"

#: Character classes and how many characters each holds.
CLASS_SIZES = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}
CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                         **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
                         **dict.fromkeys("ABCDEF", "A"),
                         **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G")})

FOUND = ("n_assign long, n_access long, n_hex long, base_sha256 string, "
         "spans string, n_format long")


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of each fixed pattern's matches, in code points."""
    spans = []
    lowered = text.lower()
    if any(part in lowered for part in KEYWORD_PARTS):
        # A match whose value is too short still uses up its characters.
        spans += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans)


class Automaton:
    """A probabilistic automaton inferred from example strings.

    ``next[state][symbol]`` is the following state, ``times`` counts how often
    examples took that step, and ``ends`` how many stopped in the state.
    """

    def __init__(self, examples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.times: list[dict[str, int]] = [{}]
        self.ends = [0]
        for example in examples:
            state = 0
            for symbol in example.translate(CLASSES):
                self.times[state][symbol] = self.times[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.times.append({})
                    self.ends.append(0)
                state = self.next[state][symbol]
            self.ends[state] += 1
        self._merge_states()
        scores = sorted(self.likelihood(x) for x in examples)
        self.least = scores[len(scores) // 100] if scores else math.inf

    def _visits(self, state: int) -> int:
        return self.ends[state] + sum(self.times[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states' continuations differ by no more than chance allows."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._visits(a), self._visits(b)
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (n ** -0.5 + m ** -0.5)
            steps, others = self.times[a], self.times[b]
            if abs(self.ends[a] / n - self.ends[b] / m) > bound or any(
                    abs(steps.get(s, 0) / n - others.get(s, 0) / m) > bound
                    for s in {*steps, *others}):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in steps if s in others]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for symbol, times in self.times[b].items():
                self.times[a][symbol] = self.times[a].get(symbol, 0) + times
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            border = [(self._visits(child), -child, state, symbol) for state in settled
                      for symbol, child in self.next[state].items() if child not in settled]
            if not border:
                return
            _, child, state, symbol = max(border)
            child = -child
            same = next((s for s in settled if self._alike(s, child)), None)
            if same is None:
                settled.append(child)
            else:
                self.next[state][symbol] = same
                self._fold(same, child)

    def likelihood(self, text: str) -> float:
        """Mean log-probability of each character, and of stopping after the last."""
        state, total = 0, 0.0
        for symbol in text.translate(CLASSES):
            visits = self._visits(state)
            share = self.times[state].get(symbol, 0) / visits if visits else 0
            total += math.log(max(share, UNSEEN) / CLASS_SIZES.get(symbol, 1))
            state = self.next[state].get(symbol, state)
        total += math.log(max(self.ends[state] / max(self._visits(state), 1), UNSEEN))
        return total / (len(text) + 1)


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = {(KINDS[kind], value[at:at + PIECE]) for text in batch["text"] if text
                 for _, kind, _, value in base_spans(text)
                 for at in range(0, len(value) - LEAST_LENGTH + 1, PIECE)}
        yield pd.DataFrame(sorted(found), columns=["kind", "value"])


def infer_formats(documents: DataFrame, examples: int = EXAMPLES) -> list[Automaton]:
    """An automaton per kind of credential found in the texts.

    All texts are searched. Of the different values of a kind that are long
    enough to be told from words, the ``examples`` with the smallest hashes are
    used; very long ones count as several, piece by piece. Kinds without any get no automaton.
    """
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    values = (documents.select("text").mapInPandas(_examples, "kind string, value string")
              .where(F.length("value") >= LEAST_LENGTH).distinct()
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= examples).toPandas())
    return [Automaton(sorted(group)) for _, group in values.groupby("kind")["value"]]


def all_spans(text: str, formats: list[Automaton]) -> list[tuple[int, int, int, str]]:
    """The fixed patterns' spans, and runs beside them that fit a learned format."""
    spans = base_spans(text)
    if not formats or all(len(word) < LEAST_LENGTH for word in text.split()):
        return spans
    taken, at = list(spans), 0
    for run in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][2] <= run.start():
            at += 1
        beside = at == len(taken) or taken[at][0] >= run.end()
        if beside and any(f.likelihood(run[0]) >= f.least for f in formats):
            spans.append((run.start(), 3, run.end(), run[0]))
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def scan_secrets(documents: DataFrame, formats: list[Automaton], text: Column) -> Column:
    """A struct column: finds per kind, a digest of the fixed patterns' spans, all spans.

    A NULL text counts as empty: no finds, and the digest of an empty list.
    """
    shared = documents.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            spans = all_spans(value or "", shared.value)
            kinds = [kind for _, kind, _, _ in spans]
            base = _listed([s for s in spans if s[1] < 3])
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                         hashlib.sha256(base.encode()).hexdigest(), _listed(spans),
                         kinds.count(3)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    return scan(text)


def redact_secrets(documents: DataFrame, formats: list[Automaton], text: Column) -> Column:
    """The texts with every span replaced by a mark; NULL stays NULL."""
    shared = documents.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(value: str | None) -> str | None:
            if not value:
                return value
            parts, at = [], 0
            for start, _, end, _ in all_spans(value, shared.value):
                if start >= at:
                    parts += [value[at:start], MARK]
                at = max(at, end)
            return "".join([*parts, value[at:]])

        return texts.map(clean, na_action="ignore")

    return redact(text)
