"""Byte-level BPE by dynamic programming over prefixes.

For a vocabulary of merge ranks, every prefix of a byte string has exactly one
valid encoding, and that encoding ends in one token. Storing the length of
that last token for each prefix is enough to read off the encoding of any
prefix, to append bytes without starting again, and to re-encode only the
neighbourhood of an edit. Texts are first cut by a split pattern; each match is
encoded by itself.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CACHED_PIECES = 300_000
TOGETHER = 2 << 20  # characters of text encoded at once
NEVER = 1 << 60

BETWEEN = re.compile(r"(?<=\S) (?=\S)")
OTHER_BLANKS = re.compile(r"[^\S \n]").search
RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


class PrefixEncoder:
    """Encodes byte strings; ``lasts[i]`` is the last token's length in data[:i]."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self._sizes: dict[bytes, list[int]] = {}
        for token in sorted(ranks, key=len, reverse=True):
            if len(token) > 2:
                self._sizes.setdefault(token[-3:], []).append(len(token))
        self._sizes = {tail: sorted(set(sizes), reverse=True)
                       for tail, sizes in self._sizes.items()}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._edges: dict[bytes, tuple[list, list]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge, the last by rank, makes ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        rank = self.ranks.get
        while len(parts) > 2:
            best, at = min((rank(a + b, NEVER), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == NEVER:
                raise ValueError(f"no merges lead to {token!r}")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge_parts(self, token: bytes) -> tuple[list, list]:
        """Parts that stand at the left and right edge of ``token`` while it is
        merged, each with the rank of the merge that ends it."""
        known = self._edges.get(token)
        if known is None:
            known = ([(token, NEVER)], [(token, NEVER)])
            if len(token) > 1:
                left, right = self._halves(token)
                ends = self.ranks[token]
                for side, part in enumerate((left, right)):
                    known[side].extend((x, ends if x == part else until)
                                       for x, until in self._edge_parts(part)[side])
            self._edges[token] = known
        return known

    def _joins(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can follow ``left`` in a valid encoding: no merge
        across their border comes before the merges that complete the two."""
        rank = self.ranks.get
        fits = all(not (across := rank(a + b, NEVER)) < a_ends or across > b_ends
                   for a, a_ends in self._edge_parts(left)[1]
                   for b, b_ends in self._edge_parts(right)[0])
        if len(self._pairs) >= CACHED_PIECES:
            self._pairs.clear()
        self._pairs[left, right] = fits
        return fits

    def extend(self, data: bytes, lasts: list[int]) -> list[int]:
        """Carry ``lasts``, which covers a prefix of ``data``, on to its end."""
        ranks, pairs, joins, sizes_of = self.ranks, self._pairs, self._joins, self._sizes
        for end in range(len(lasts), len(data) + 1):
            for size in (*sizes_of.get(data[max(0, end - 3):end], ()), 2, 1):
                start = end - size
                if start < 0 or (token := data[start:end]) not in ranks:
                    continue
                if not start:
                    break
                before = data[start - lasts[start]:start]
                if (fits := pairs.get((before, token))) is None:
                    fits = joins(before, token)
                if fits:
                    break
            else:
                raise ValueError(f"no token ends at byte {end}")
            lasts.append(size)
        return lasts

    def edit(self, data: bytes, lasts: list[int], start: int, stop: int,
             new: bytes) -> tuple[bytes, list[int]]:
        """Replace data[start:stop]; only prefixes near the edit are computed anew.

        A prefix's last token depends on the ``2 * longest`` bytes before its
        end at most once the stored lengths agree over a whole token's reach,
        so the old values hold from there on.
        """
        changed = data[:start] + new + data[stop:]
        fresh, shift, agreed = lasts[:start + 1], len(new) - (stop - start), 0
        while len(fresh) <= len(changed):
            end = len(fresh)
            self.extend(changed[:end], fresh)
            behind = end - start - len(new)
            agreed = agreed + 1 if behind > 0 and fresh[end] == lasts[end - shift] else 0
            if agreed >= 2 * self.longest:
                fresh.extend(lasts[end - shift + 1:])
                break
        return changed, fresh

    def tokens(self, data: bytes, lasts: list[int]) -> list[int]:
        """Token ids of ``data``, read backwards from its last token."""
        ids, end = [], len(data)
        while end:
            ids.append(self.ranks[data[end - lasts[end]:end]])
            end -= lasts[end]
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.tokens(data, self.extend(data, [0]))


class _Memory(dict):
    """Remembers results; of those not asked for lately, the oldest go first."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def __missing__(self, key):
        self[key] = found = self.older[key]
        return found

    def unknown(self, keys: Iterable) -> list:
        return [key for key in set(keys).difference(self) if key not in self.older]

    def turn_over(self) -> None:
        if len(self) > CACHED_PIECES:
            self.older = dict(self)
            self.clear()


class Codec:
    """Texts to comma-joined decimal token ids and back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._encoder, self._matches = PrefixEncoder(ranks), regex.compile(pattern).findall
        self._pieces, self._stretches = _Memory(), _Memory()
        self._tokens = {str(rank): token for token, rank in ranks.items()}

    def _encode_pieces(self, pieces: list[str]) -> dict[str, str]:
        """In sorted order, so that each piece goes on from the prefix that it shares
        with the one before instead of starting again."""
        encoder, found, before, lasts = self._encoder, {}, b"", [0]
        for data, piece in sorted((piece.encode("utf-8"), piece) for piece in pieces):
            whole = encoder.ranks.get(data)
            if whole is None:
                del lasts[len(os.path.commonprefix((before, data))) + 1:]
                ids, before = encoder.tokens(data, encoder.extend(data, lasts)), data
                found[piece] = ",".join(map(str, ids))
            else:
                found[piece] = str(whole)
        return found

    def _encode_stretches(self, stretches: list[str]) -> dict[str, str]:
        pieces = list(map(self._matches, stretches))
        known = self._pieces
        known.update(self._encode_pieces(known.unknown(chain.from_iterable(pieces))))
        return {stretch: ",".join(map(known.__getitem__, parts))
                for stretch, parts in zip(stretches, pieces)}

    def encode(self, texts: list[str]) -> list[str]:
        """A space between two other characters always starts a match, so the
        stretches from one such space to the next are encoded (and kept) whole."""
        cut, known = [_stretches(text) for text in texts], self._stretches
        known.update(self._encode_stretches(known.unknown(chain.from_iterable(cut))))
        encoded = [",".join(map(known.__getitem__, parts)) for parts in cut]
        self._pieces.turn_over()
        known.turn_over()
        return encoded

    def decode(self, ids: list[str]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


def _stretches(text: str) -> list[str]:
    if not text:
        return []
    first, *others = text.split(" ")
    if "" in others or not first or " \n" in text or "\n " in text or OTHER_BLANKS(text):
        first, *others = BETWEEN.split(text)
    return [first, *[" " + other for other in others]]


def _together(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about ``TOGETHER`` characters; NULL counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > TOGETHER:
            yield group
            group, size = [], 0
    yield group


_codecs: dict[int, Codec] = {}


def _codec(shared, pattern: str) -> Codec:
    """One codec per worker process, kept for its later tasks."""
    key = hash((id(shared.value), pattern))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(shared.value, pattern)
    return _codecs[key]


def token_ids(documents: DataFrame, ranks: dict[bytes, int], text: Column,
              pattern: str = SPLIT_PATTERN) -> Column:
    """A column with the token ids of each text (NULL counts as empty)."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared, pattern)
        for texts in batches:
            yield pd.Series([[int(i) for i in ids.split(",") if i]
                             for group in _together(texts) for ids in codec.encode(group)])

    return encode(text)


def token_digests(documents: DataFrame, ranks: dict[bytes, int], text: Column,
                  pattern: str = SPLIT_PATTERN) -> Column:
    """A struct column: token count, digest of the ids, digest of the decoded ids.

    NULL and empty texts have no tokens. Texts of any length are encoded whole.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(RESULT)
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared, pattern)
        for texts in batches:
            rows = []
            for ids in chain.from_iterable(map(codec.encode, _together(texts))):
                parts = ids.split(",") if ids else []
                rows.append((len(parts), hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(codec.decode(parts)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
