"""Remove passages that an earlier document already holds, word by word.

A word goes if it lies in a window of ``n`` consecutive words that also starts in a document with a smaller id.
Windows are found with suffix automata: reference text is read into an automaton in the order of ids, other
text is streamed through it, and its matching statistics show every window seen before.

Automata of a whole corpus fit nowhere, so the text is dealt out first. Every window is assigned to its
*anchor*, the smallest hash among its short word runs. Equal windows have equal anchors, so the pieces of text
that share an anchor form one reference shard, and no automaton needs text of another shard. Only anchors
that two documents share are looked at. A common phrase can gather a piece of nearly every document at one anchor; the
windows of such a crowded anchor are dealt out again, each by all of its words, and need no automaton.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import sheltered, small_side, stored
from .words import SPACED, Words, blocks, covered, ngrams, signed, split_words


#: The end of a span that covers any text.
_WHOLE = 1 << 40
#: Distinct pieces of text that one automaton reads. Anchors with more are dealt out window by window.
SHARD_PIECES = 5_000


class SuffixAutomaton:
    """All substrings of the sequences added so far; each state knows the first owner of its substrings."""

    def __init__(self):
        self.next, self.link, self.length, self.owner = [{}], [-1], [0], [None]

    def _state(self, moves: dict, link: int, length: int, owner) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.next) - 1

    def _split(self, at: int, symbol, target: int) -> int:
        """A copy of ``target`` for its substrings that end ``at`` plus the symbol."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1, self.owner[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(symbol) == target:
            self.next[at][symbol] = copy
            at = self.link[at]
        return copy

    def add(self, sequence, owner) -> None:
        last = 0
        for symbol in sequence:
            at, target = last, self.next[last].get(symbol)
            if target is not None:
                last = target if self.length[target] == self.length[at] + 1 else self._split(at, symbol, target)
                continue
            last = self._state({}, 0, self.length[at] + 1, owner)
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = last
                at = self.link[at]
            if at >= 0:
                target = self.next[at][symbol]
                self.link[last] = target if self.length[target] == self.length[at] + 1 else self._split(at, symbol, target)

    def first_owners(self, sequence, n: int) -> list:
        """For each window of ``n`` symbols, the first owner of an equal window, or None."""
        state, matched, out = 0, 0, []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while self.length[self.link[state]] >= n if state else False:
                state = self.link[state]
                matched = self.length[state]
            out.append(self.owner[state] if matched >= n else None)
        return out[n - 1 :]


def _anchors(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of ``n`` words, and the word it starts at."""
    run = (n + 1) // 2
    h, at = ngrams(words, run)
    smallest, of = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64), np.iinfo(np.uint64).max
    smallest[at] = h
    width, reach = 1, n - run + 1
    while width < reach:
        step = min(width, reach - width)
        shifted = np.full(len(smallest), of, np.uint64)
        shifted[: len(smallest) - step] = smallest[step:]
        smallest = np.minimum(smallest, shifted)
        width += step
    ends = np.repeat(words.bounds[1:], words.counts)
    at = np.flatnonzero(np.arange(len(ends)) + n <= ends)
    return smallest[at], at


def _shared_anchors(docs: DataFrame, n: int) -> DataFrame:
    """Anchors that two ids share, as a list for each id."""

    def run(batches):
        for batch in blocks(batches, "text"):
            words = split_words(batch.column("text"), SPACED)
            anchor, at = _anchors(words, n)
            owner = words.owner()[at]
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            yield pa.record_batch([signed(anchor[new]), batch.column("id").take(pa.array(owner[new]))], ["anchor", "id"])

    found = docs.select("id", "text").mapInArrow(run, "anchor long, id long")
    ends = found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared = stored(ends.where("low < high").select("anchor"), "shared-anchors")
    return found.join(small_side(shared), "anchor", "left_semi").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))


def _pieces(docs: DataFrame, n: int) -> DataFrame:
    """The longest runs of windows with one shared anchor: where they start and 32 bits of each word's hash."""

    def run(batches):
        for batch in blocks(batches, "text"):
            words = split_words(batch.column("text"), SPACED)
            anchor, at = _anchors(words, n)
            owner = words.owner()[at]
            keep = np.zeros(len(at), bool)
            lists = batch.column("anchors")
            flat, ends = np.asarray(lists.flatten()).view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            edges = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            for i, end in enumerate(ends.tolist()):
                known = flat[ends[i - 1] if i else 0 : end]
                keep[edges[i] : edges[i + 1]] = np.isin(anchor[edges[i] : edges[i + 1]], known)
            anchor, at, owner = anchor[keep], at[keep], owner[keep]
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            size = at[last] + n - at[first]
            ends = np.cumsum(size)
            picked = np.repeat(at[first] - (ends - size), size) + np.arange(ends[-1])
            chars = words.hashes.astype(np.uint32)[picked]
            content = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(chars)])
            who = pa.array(owner[first])
            yield pa.record_batch([signed(anchor[first]), content, batch.column("id").take(who), batch.column("text_key").take(who), pa.array(at[first] - words.bounds[owner[first]])],
                                  ["anchor", "content", "id", "text_key", "start"])

    return docs.mapInArrow(run, "anchor long, content binary, id long, text_key long, start long")


def _first_owners(contents: DataFrame, n: int) -> DataFrame:
    """Runs of windows of each distinct piece, with the smallest id that holds them anywhere in the shard."""

    def rows(batches):
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "first_id")), strict=True)

    def run(batches):
        out = []
        for anchor, pieces in groupby(rows(batches), key=lambda r: r[0]):
            known, waiting = None, None
            for _, content, first_id in pieces:
                symbols = np.frombuffer(content, np.uint32).tolist()
                if waiting:
                    known = known or SuffixAutomaton()
                    known.add(*waiting)
                    owners = [first_id if x is None else x for x in known.first_owners(symbols, n)]
                else:
                    owners = [first_id] * (len(symbols) - n + 1)
                waiting = (symbols, first_id)
                at = 0
                for owner, same in groupby(owners):
                    size = sum(1 for _ in same)
                    out.append((anchor, content, owner, at, at + size + n - 1))
                    at += size
            if len(out) >= 20_000:
                yield _owned(out)
                out = []
        if out:
            yield _owned(out)

    ordered = contents.repartition("anchor").sortWithinPartitions("anchor", "first_id", "content")
    return ordered.mapInArrow(run, "anchor long, content binary, owner long, from_word long, to_word long")


def _first_owners_by_window(contents: DataFrame, n: int) -> DataFrame:
    """The same for crowded anchors: every window with the smallest id that holds it, from one sum over equal windows."""
    starts = F.sequence(F.lit(0), (F.octet_length("content") / 4).cast("int") - n)
    windows = contents.select("anchor", "content", "first_id", F.explode(starts).alias("at")).withColumn("window", F.expr(f"substring(content, 4 * at + 1, {4 * n})"))
    held = windows.groupBy("anchor", "window").agg(F.min("first_id").alias("owner"), F.max("first_id").alias("last")).where("owner < last").drop("last")
    # A window that only one piece holds belongs to that piece's first id.
    owner = F.coalesce("owner", "first_id")
    return windows.join(held, ["anchor", "window"], "left").select("anchor", "content", owner.alias("owner"), F.col("at").cast("long").alias("from_word"), (F.col("at") + n).cast("long").alias("to_word"))


def _owned(rows: list) -> pa.RecordBatch:
    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["anchor", "content", "owner", "from_word", "to_word"])


def _later_copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text a smaller id has: every window of theirs is repeated, so no automaton needs them."""
    keys = docs.select("id", "text_key", F.struct(F.hash("text"), F.octet_length("text")).alias("more")).where("text is not null")
    first = keys.groupBy("text_key", "more").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    return stored(keys.join(first, ["text_key", "more"]).where("id > first_id").select("id", "text_key").distinct(), "copies")


def _merge_spans(batches):
    """Join the spans of a document that touch or overlap."""
    for batch in batches:
        merged = []
        for spans in batch.column("spans").to_pylist():
            own = []
            for a, b in sorted((s["a"], s["b"]) for s in spans):
                if own and a <= own[-1]["b"]:
                    own[-1]["b"] = max(own[-1]["b"], b)
                else:
                    own.append({"a": a, "b": b})
            merged.append(own)
        yield pa.record_batch([batch.column("id"), batch.column("text_key"), pa.array(merged, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))], ["id", "text_key", "removed_spans"])


def remove_repeats(docs: DataFrame, n: int = 13, id_col: str = "doc_id", text_col: str = "text", shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add a column ``deduplicated`` to every document: ``n_words``, ``n_removed`` and the remaining ``text``.

    Words are runs without ASCII white space, and the remaining ones are joined by single spaces. Windows are
    judged on the texts as given. A null or empty text has no words. Rows that share an id are the same
    document and take nothing from each other; a row with a null id neither loses nor removes words. An existing
    column ``deduplicated`` is replaced. Ids are integers. An automaton reads at most ``shard_pieces`` pieces of text.
    """
    return sheltered(docs, [id_col, text_col], "deduplicated", lambda texts: _remove_repeats(texts, n, id_col, text_col, shard_pieces))


def _remove_repeats(docs: DataFrame, n: int, id_col: str, text_col: str, shard_pieces: int) -> DataFrame:
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key")).where("id is not null")
    copies = _later_copies(named)
    named = named.join(small_side(copies), ["id", "text_key"], "left_anti")
    anchors = stored(_shared_anchors(named, n), "anchors")
    pieces = _pieces(named.join(small_side(anchors, 8 * F.size("anchors")), "id"), n)
    contents = stored(pieces.groupBy("anchor", "content").agg(F.min("id").alias("first_id")), "pieces")
    crowded = stored(contents.groupBy("anchor").count().where(F.col("count") > shard_pieces).select("anchor"), "crowded-anchors")
    owned = _first_owners(contents.join(small_side(crowded), "anchor", "left_anti"), n)
    if not crowded.isEmpty():
        owned = owned.unionByName(_first_owners_by_window(contents.join(small_side(crowded), "anchor", "left_semi"), n))
    owned = owned.withColumn("piece", F.xxhash64("anchor", "content")).select("piece", "owner", "from_word", "to_word")
    places = pieces.select(F.xxhash64("anchor", "content").alias("piece"), "id", "text_key", "start")
    spans = places.join(owned, "piece").where("owner < id").select("id", "text_key", (F.col("start") + F.col("from_word")).alias("a"), (F.col("start") + F.col("to_word")).alias("b"))
    merged = spans.groupBy("id", "text_key").agg(F.collect_list(F.struct("a", "b")).alias("spans")).mapInArrow(_merge_spans, "id long, text_key long, removed_spans array<struct<a:bigint,b:bigint>>")
    whole = copies.select("id", "text_key", F.expr(f"array(named_struct('a', 0L, 'b', {_WHOLE}L))").alias("removed_spans"))
    removed = stored(merged.unionAll(whole), "spans")

    out = docs.withColumns({"_key_id": F.col(id_col).cast("long"), "_key_text": F.xxhash64(text_col)})
    removed = small_side(removed, 16 * F.size("removed_spans")).toDF("_key_id", "_key_text", "_spans")
    out = out.join(removed, ["_key_id", "_key_text"], "left").drop("_key_id", "_key_text")
    result = out.drop("_spans").withColumn("deduplicated", F.lit(None).cast("struct<n_words:bigint,n_removed:bigint,text:string>")).schema

    def cut(batches):
        for batch in blocks(batches, text_col):
            counts, gone, kept = [], [], []
            for text, spans in zip(batch.column(text_col).to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if spans and len(words) >= n:
                    a, b = (np.minimum([s[k] for s in spans], len(words)) for k in "ab")
                    words = [w for w, out in zip(words, covered(a, b - a, len(words)).tolist(), strict=True) if not out]
                gone.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            column = pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "text"])
            yield batch.drop_columns(["_spans"]).append_column("deduplicated", column)

    return out.mapInArrow(cut, result)
