"""Find and remove benchmark passages in training documents.

The benchmark's windows of ``n`` consecutive words form a hash set that every task holds. Documents are
scanned once: each hit is verified word by word, then whole documents or only the hit words are removed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import lists, sheltered, stored
from .words import LETTERS_FOLDED, Words, blocks, covered, ngrams, split_words

#: Words of benchmark text that one hash set may hold, at about 30 bytes each. A larger benchmark is scanned for in several sets,
#: one after another.
MAX_SET_WORDS = 5_000_000

LEAK = "struct<n_words:bigint,hit_words:array<int>,items:array<string>>"


@dataclass(frozen=True)
class BenchmarkSet:
    """Windows of benchmark items, found by one hash and verified by the hashes of their words.

    ``windows`` has for each length the ascending window hashes, with the first word and the item of each.
    """

    items: list[str]
    words: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def benchmark_sets(benchmark: DataFrame, n: int, id_col: str = "item_id", text_col: str = "text", max_words: int = MAX_SET_WORDS) -> Iterator[BenchmarkSet]:
    """The windows of all items in sets of a bounded number of words.

    The rows stream through the driver, which holds one set at a time. An item with fewer than ``n`` words
    is one window; one without words, or a null text, has none. A null id is kept as the text ``null``.
    """
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("null")), F.col(text_col)).distinct()
    items, texts, windows, held = [], [], defaultdict(list), 0
    for item, text in rows.toLocalIterator():
        words = split_words(pa.array([text], pa.string()), LETTERS_FOLDED)
        total = len(words.hashes)
        if not total:
            continue
        size = min(n, total)
        h, at = ngrams(words, size)
        windows[size].append((h, (held + at).astype(np.int32), np.full(len(h), len(items), np.int32)))
        items.append(item)
        texts.append(words.hashes)
        held += total
        if held >= max_words:
            yield _packed(items, texts, windows)
            items, texts, windows, held = [], [], defaultdict(list), 0
    if items:
        yield _packed(items, texts, windows)


def _packed(items: list[str], texts: list[np.ndarray], windows: dict[int, list]) -> BenchmarkSet:
    packed = {}
    for size, parts in windows.items():
        h, at, item = (np.concatenate(p) for p in zip(*parts, strict=True))
        order = np.argsort(h, kind="stable")
        packed[size] = (h[order], at[order], item[order])
    return BenchmarkSet(items, np.concatenate(texts), packed)


def _matches(words: Words, known: BenchmarkSet, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the documents' windows that stand in an item, and the number of that item; one pair for each item."""
    hashes, starts, items = known.windows[size]
    h, at = ngrams(words, size)
    low = np.searchsorted(hashes, h)
    maybe = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == h)
    low = low[maybe]
    times = np.searchsorted(hashes, h[maybe], side="right") - low
    place = np.repeat(at[maybe], times)
    window = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    same = np.ones(len(place), bool)
    for k in range(size):
        same &= words.hashes[place + k] == known.words[starts[window] + k]
    return place[same], items[window[same]]


def scan(docs: DataFrame, benchmark: DataFrame, n: int = 10, text_col: str = "text", id_col: str = "item_id",
         item_text_col: str = "text", max_set_words: int = MAX_SET_WORDS) -> DataFrame:
    """Add a column ``leak`` to every document: its words, the words inside benchmark windows, and their items.

    ``leak`` is a struct of ``n_words``, ``hit_words`` (positions from 0, ascending) and ``items`` (ids as text,
    sorted). Words are runs of letters, digits and non-ASCII characters with A-Z in lower case. Every row is
    kept, repeated rows too. A null or empty text has no words and no hits, and an existing column ``leak``
    is replaced.
    """
    sets = benchmark_sets(benchmark, n, id_col, item_text_col, max_set_words)
    return sheltered(docs, [text_col], "leak", lambda texts: _scan(texts, sets, text_col))


def _scan(docs: DataFrame, sets: Iterator[BenchmarkSet], text_col: str) -> DataFrame:
    context = docs.sparkSession.sparkContext
    out = _scan_for(docs.withColumn("leak", F.lit(None).cast(LEAK)), context.broadcast(next(sets, None)), text_col)
    for known in sets:
        out = _scan_for(stored(out, "leaks"), context.broadcast(known), text_col)
    return out


def _scan_for(docs: DataFrame, shared, text_col: str) -> DataFrame:
    def run(batches):
        known = shared.value
        for batch in blocks(batches, text_col):
            words = split_words(batch.column(text_col), LETTERS_FOLDED)
            owner, total = words.owner(), len(words.hashes)
            hit, items = np.zeros(total, bool), defaultdict(set)
            for i, before in enumerate(batch.column("leak").to_pylist()):
                if before:
                    hit[words.bounds[i] + np.array(before["hit_words"], np.int64)] = True
                    items[i].update(before["items"])
            for size in known.windows if known else ():
                place, item = _matches(words, known, size)
                hit |= covered(np.unique(place), size, total)
                for document, k in np.unique(np.stack([owner[place], item]), axis=1).T.tolist():
                    items[document].add(known.items[k])
            at = np.flatnonzero(hit)
            leak = pa.StructArray.from_arrays([
                pa.array(words.counts, pa.int64()),
                lists((at - words.bounds[owner[at]]).astype(np.int32), np.searchsorted(at, words.bounds)),
                pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string())),
            ], ["n_words", "hit_words", "items"])
            yield batch.set_column(batch.schema.get_field_index("leak"), "leak", leak)

    return docs.mapInArrow(run, docs.schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Only the documents without any benchmark window, with their own columns but for one named ``leak``."""
    return scan(docs, benchmark, **options).where(F.size("leak.hit_words") == 0).drop("leak")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, without the words that lie in benchmark windows; the text between other words stays as it is."""
    def run(batches):
        for batch in blocks(batches, text_col):
            words = split_words(batch.column(text_col), LETTERS_FOLDED)
            texts = batch.column(text_col).to_pylist()
            for i, leak in enumerate(batch.column("leak").to_pylist()):
                if leak["hit_words"]:
                    raw, kept, at = texts[i].encode(), [], 0
                    begin = words.starts[words.bounds[i]] - raw.find(words.text(int(words.bounds[i])))
                    for k in leak["hit_words"]:
                        word = words.bounds[i] + k
                        kept.append(raw[at : words.starts[word] - begin])
                        at = words.ends[word] - begin
                    texts[i] = b"".join([*kept, raw[at:]]).decode()
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(texts, batch.column(text_col).type))

    found = scan(docs, benchmark, text_col=text_col, **options)
    return sheltered(found, [text_col, "leak"], None, lambda texts: texts.mapInArrow(run, texts.schema)).drop("leak")
