"""Words of whole texts as 64-bit hashes, computed on Arrow's UTF-8 buffers with NumPy.

Both word rules here separate words by ASCII characters only, so they hold byte for byte in UTF-8 and no
text is decoded. Equal words have equal hashes; two different words collide with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; bounds the temporary arrays, whatever the batch size.
BLOCK_BYTES = 4 << 20
#: Bytes of text hashed at a time, small enough for the CPU cache.
_SPAN = 1 << 17

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and the byte each counts as."""

    inside: np.ndarray
    folded: np.ndarray


def _rule(separators: set[int], fold_case: bool) -> WordRule:
    inside = np.array([b not in separators for b in range(256)])
    folded = np.arange(256, dtype=np.uint8)
    if fold_case:
        folded[ord("A") : ord("Z") + 1] += 32
    return WordRule(inside, folded)


_WHITE_SPACE = {0x20, *range(0x09, 0x0E)}
_PLAIN = set(range(0x80)) - set(range(0x30, 0x3A)) - set(range(0x41, 0x5B)) - set(range(0x61, 0x7B))

#: Runs without ASCII white space, unchanged.
SPACED = _rule(_WHITE_SPACE, fold_case=False)
#: The same, with A-Z in lower case.
SPACED_FOLDED = _rule(_WHITE_SPACE, fold_case=True)
#: Runs of digits, letters and non-ASCII characters, with A-Z in lower case.
LETTERS_FOLDED = _rule(_PLAIN, fold_case=True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x5851F42D4C957F2D
_UP = _powers(_BASE, 2 * _SPAN)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * _SPAN)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIER
    h = (h ^ (h >> np.uint64(29))) * _NGRAM_MULTIPLIER
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class Words:
    """Words of several texts: text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()


def split_words(texts: pa.Array, rule: WordRule) -> Words:
    """Hash the words of an Arrow string array; a null text has none."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(buffers[2], np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    offsets = offsets - first
    inside = rule.inside[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_hash(data, inside, rule, starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def _hash(data, inside, rule, starts, ends) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    values = _BYTE_VALUES[rule.folded]
    values[~rule.inside] = 0
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + _SPAN, side="right")))
        size = int(ends[to - 1] - begin)
        up, down = (_UP, _DOWN) if size <= len(_UP) else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
        local = starts[at:to] - begin
        sums = np.add.reduceat(values[data[begin : begin + size]] * up[:size], local)
        out[at:to] = sums * down[local]
        at = to
    return mix(out ^ (ends - starts).astype(np.uint64))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the word each run starts at; no run crosses texts."""
    total = len(words.hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(total, np.uint64)
    for k in range(n):
        h = h * _NGRAM_MULTIPLIER + words.hashes[k : k + total]
    ends = np.repeat(words.bounds[1:], words.counts)
    at = np.flatnonzero(np.arange(total) + n <= ends[:total])
    return mix(h[at]), at


def covered(at: np.ndarray, length: np.ndarray | int, total: int) -> np.ndarray:
    """Flags of the words that lie in any run starting at ``at`` of the given length."""
    depth = np.zeros(total + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + length, -1)
    return np.cumsum(depth[:-1]) > 0


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(a, b - a)


def signed(h: np.ndarray) -> pa.Array:
    """Hashes as Spark's ``bigint``."""
    return pa.array(h.view(np.int64))
