"""Link documents whose word-shingle sets have a Jaccard similarity of at least a threshold, exactly.

All sets are ordered alike: shingles found in few documents first. Two similar sets then share one of their
first shingles, large ones several (prefix filter), so only sets that do are compared. The sets to compare with one probe are
stored in a prefix tree; walking it counts the overlap of a shared path once and leaves a subtree as soon as the
remaining lengths cannot reach the threshold.

Equal sets are one set from the start. Sets are first compared with one leader per shingle, which connects groups of
near copies without listing their pairs. Sets still in different groups are compared after that. What they share by then is
mostly passages of many documents, which now count as frequent and move to the end of the order. The rest is compared pair by
pair where a shingle has few holders, and block by block, one prefix tree against the sets of another block, where it has many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import components, lists, sheltered, small_side, stored
from .words import SPACED_FOLDED, blocks, mix, ngrams, signed, split_words

#: Shingles whose document frequency is kept for the order; the rest count as rare. Any number gives the same links.
FREQUENT = 1 << 17
#: Sets in one prefix tree.
TREE_SETS = 64
#: Sets in one block of a large group.
BLOCK_SETS = 256
#: Holders of a shingle up to which their pairs are listed.
FEW = 16


def _needed(percent: int, total):
    """Overlap that two sets of ``total`` shingles together need: ``percent / (100 + percent)`` of it, rounded up."""
    return -(-percent * total // (100 + percent))


def _shared_at_least(size):
    """How many shingles of its prefix a set shares with any similar set whose prefix is as deep or deeper."""
    return 1 + size // 20


class PrefixTree:
    """Sets stored as paths of shingles; a node's run is shared by all sets below it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
        self.all, self.root = sets, None
        if sets:
            self.root = self._node(0, len(sets), 0)

    def _node(self, low: int, high: int, depth: int):
        first, last = self.all[self.sets[low]], self.all[self.sets[high - 1]]
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:shared] != last[depth:shared])
        end = depth + int(differ[0]) if len(differ) else shared
        sizes = [len(self.all[i]) for i in self.sets[low:high]]
        children, at = [], low
        while at < high and len(self.all[self.sets[at]]) == end:
            at += 1
        ended = self.sets[low:at]
        while at < high:
            begin, step = at, self.all[self.sets[at]][end]
            while at < high and self.all[self.sets[at]][end] == step:
                at += 1
            children.append((begin, at))
        return first[depth:end], end, min(sizes), max(sizes), ended, [self._node(a, b, end) for a, b in children]

    def similar(self, probe: np.ndarray, percent: int) -> list[int]:
        """Indexes of the stored sets that reach the threshold with a probe of ascending shingles."""
        found, open_nodes = [], [(self.root, 0)] if self.root else []
        while open_nodes:
            (run, depth, smallest, largest, ended, children), overlap = open_nodes.pop()
            at = np.minimum(np.searchsorted(probe, run), len(probe) - 1)
            overlap += int(np.count_nonzero(probe[at] == run))
            # Of the sets below, the largest has most room for more overlap, and the smallest needs least of the probe.
            if overlap + largest - depth < _needed(percent, len(probe) + largest) or len(probe) < _needed(percent, len(probe) + smallest):
                continue
            found += [i for i in ended if overlap >= _needed(percent, len(probe) + depth)]
            open_nodes += [(child, overlap) for child in children]
        return found


def _sets(batch, column: str, n: int):
    """Shingle sets of each text: hashes ascending within a text, and the bounds of each text."""
    words = split_words(batch.column(column), SPACED_FOLDED)
    h, at = ngrams(words, n)
    owner = np.searchsorted(words.bounds, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        whole = [int(whole_text(words, i)) for i in short]
        h, owner = np.append(h, np.array(whole, np.uint64)), np.append(owner, short)
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    h, owner = h[new], owner[new]
    return h, owner, np.searchsorted(owner, np.arange(batch.num_rows + 1))


def whole_text(words, i: int) -> np.uint64:
    """One hash for all words of text ``i``."""
    own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
    scaled = mix(own + np.arange(len(own), dtype=np.uint64))
    return mix(np.array([np.bitwise_xor.reduce(scaled) ^ np.uint64(len(own))]))[0]


def _set_ids(h: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One id for each set; equal sets have equal ids, an empty set has 0."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(h), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]])


def _frequent(docs: DataFrame, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents hold, ascending, and their frequencies; at most ``size`` of them.

    Tasks report what several documents of one batch hold, which every widely shared shingle is somewhere.
    """

    def run(batches):
        for batch in batches:
            h, times = np.unique(np.concatenate([_sets(b, "text", n)[0] for b in blocks([batch], "text")] or [np.zeros(0, np.uint64)]), return_counts=True)
            often = times >= 4
            yield pa.record_batch([signed(h[often]), pa.array(times[often])], ["shingle", "times"])

    top = docs.select("text").mapInArrow(run, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    rows = top.orderBy(F.desc("times"), "shingle").limit(size).toPandas()
    h = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(h)
    return h[order], rows["times"].to_numpy(np.int64)[order]


def _ranks(h: np.ndarray, frequent) -> np.ndarray:
    known, times = frequent
    if not len(known):
        return np.zeros(len(h), np.int64)
    at = np.minimum(np.searchsorted(known, h), len(known) - 1)
    return np.where(known[at] == h, times[at], 0)


def _prefixes(docs: DataFrame, n: int, percent: int, frequent) -> DataFrame:
    """The first shingles of each distinct set: as many as surely meet those of a similar set."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for block in blocks([batch], "text"):
                h, owner, bounds = _sets(block, "text", n)
                ids, sizes = _set_ids(h, bounds), np.diff(bounds)
                fresh = np.array([s > 0 and not (i in seen or seen.add(i)) for i, s in zip(ids.tolist(), sizes.tolist(), strict=True)], bool)
                ranks = _ranks(h, frequent.value)
                order, rare = np.lexsort((h, ranks, owner)), np.bincount(owner[ranks == 0], minlength=len(sizes))
                place = np.arange(len(h)) - bounds[owner]
                depth = sizes - -(-percent * sizes // 100) + _shared_at_least(sizes)
                keep = fresh[owner] & (place < depth[owner])
                owner = owner[keep]
                yield pa.record_batch([signed(h[order][keep]), signed(ids[owner]), pa.array(sizes[owner].astype(np.int32)), pa.array(rare[owner].astype(np.int32))], ["shingle", "set_id", "size", "rare"])

    return docs.select("text").mapInArrow(run, "shingle long, set_id long, size int, rare int")


def _set_table(docs: DataFrame, n: int) -> DataFrame:
    """The set id and size of each row; its id is kept."""

    def run(batches):
        for batch in blocks(batches, "text"):
            h, _, bounds = _sets(batch, "text", n)
            yield pa.record_batch([batch.column("id"), signed(_set_ids(h, bounds)), pa.array(np.diff(bounds))], ["id", "set_id", "n_shingles"])

    return docs.mapInArrow(run, "id long, set_id long, n_shingles long")


def _texts(docs: DataFrame, rows: DataFrame, wanted: DataFrame, most: int) -> DataFrame:
    """One text for each of the wanted sets, ``most`` at most."""
    holders = stored(rows.join(small_side(wanted, at_most=most), "set_id", "left_semi").groupBy("set_id").agg(F.min("id").alias("id")).select("id"), "set-holders", most)
    return docs.join(small_side(holders, at_most=most).withColumnRenamed("id", "holder"), F.expr("id <=> holder"), "left_semi").select("text")


def _contents(docs: DataFrame, rows: DataFrame, wanted: DataFrame, most: int, n: int, frequent) -> DataFrame:
    """The shingles of the wanted sets, ``most`` at most, each with its most frequent first, so that similar sets begin alike."""

    def run(batches):
        for batch in blocks(batches, "text"):
            h, owner, bounds = _sets(batch, "text", n)
            order = np.lexsort((h, -_ranks(h, frequent.value), owner))
            yield pa.record_batch([signed(_set_ids(h, bounds)), lists(signed(h[order]), bounds)], ["set_id", "shingles"])

    return _texts(docs, rows, wanted, most).mapInArrow(run, "set_id long, shingles array<long>")


def _still_apart(prefixes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Of sets in different groups, the shingles of their prefixes that they share, with ``label``, ``leader`` and ``holders``.

    Two similar sets share many of these, so a set with fewer has no link left to find and is left out.
    """
    of_shingle = Window.partitionBy("shingle")
    grouped = prefixes.join(small_side(groups).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    spread = grouped.withColumns({"low": F.min("label").over(of_shingle), "high": F.max("label").over(of_shingle)}).where("low < high")
    apart = stored(spread.select("shingle", "set_id", "size", "label", "leader", F.count("*").over(of_shingle).alias("holders")), "apart")
    own = apart.groupBy("set_id").agg(F.count("*").alias("shared"), F.max("size").alias("size"))
    able = stored(own.where(f"shared >= 1 + ({percent} * size div 100) div 20").select("set_id"), "able", apart.count())
    return apart.join(small_side(able), "set_id", "left_semi")


def _with_common(frequent: tuple[np.ndarray, np.ndarray], apart: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The known frequent shingles and those that most sets still share, ``size`` more at most."""
    found = apart.where(F.col("holders") > FEW).groupBy("shingle").agg(F.max("holders").alias("times")).orderBy(F.desc("times"), "shingle").limit(size).toPandas()
    h = np.append(frequent[0], found["shingle"].to_numpy(np.int64).view(np.uint64))
    known, at = np.unique(h, return_inverse=True)
    times = np.zeros(len(known), np.int64)
    np.maximum.at(times, at, np.append(frequent[1], found["times"].to_numpy(np.int64)))
    return known, times


def _across_blocks(docs: DataFrame, rows: DataFrame, members: DataFrame, n: int, percent: int, frequent) -> DataFrame:
    """Links between sets ``(leader, set_id, label)`` of one leader with different labels; each pair of blocks is one task's row."""
    most = members.count()
    # A leader whose sets are all in one group has nothing to compare.
    blocks = stored(members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").drop("low", "high"), "blocks", most)
    dealt = members.join(small_side(blocks, at_most=most), "leader").withColumn("own", F.expr("int(pmod(xxhash64(set_id), blocks))"))
    dealt = stored(dealt.drop("blocks").withColumnRenamed("set_id", "member"), "dealt", most)
    wanted = stored(dealt.select(F.col("member").alias("set_id")).distinct(), "wanted", most)
    contents = stored(_contents(docs, rows, wanted, most, n, frequent), "set-contents")
    both = contents.join(small_side(dealt, 40, at_most=most), F.expr("set_id = member")).join(small_side(blocks, at_most=most), "leader").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ready = both.groupBy("leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(F.collect_list(F.struct("set_id", "label", "own", "shingles")).alias("sets"))

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                sets = batch.column("sets")[k].values
                ids, labels, own = (sets.field(c).to_numpy() for c in ("set_id", "label", "own"))
                shingles = [np.asarray(x.values) for x in sets.field("shingles")]
                stored_at = np.flatnonzero(own == batch.column("low")[k].as_py())
                tree = PrefixTree([shingles[i] for i in stored_at])
                found = []
                for i in np.flatnonzero(own == batch.column("high")[k].as_py()):
                    near = stored_at[tree.similar(np.sort(shingles[i]), percent)]
                    # One link to each group connects as much as all of them.
                    _, first = np.unique(labels[near], return_index=True)
                    found += [(ids[i], ids[j]) for j in near[first] if labels[j] != labels[i]]
                yield pa.record_batch([pa.array([f[c] for f in found], pa.int64()) for c in (0, 1)], ["a", "b"])

    return ready.mapInArrow(run, "a long, b long")


def _verified(docs: DataFrame, rows: DataFrame, pairs: DataFrame, n: int, percent: int, frequent) -> DataFrame:
    """The pairs ``(probe, other)`` that reach the threshold. A probe's partners are dealt out over prefix trees of bounded size."""
    most = 2 * pairs.count()
    wanted = stored(pairs.select(F.explode(F.array("probe", "other")).alias("set_id")).distinct(), "wanted", most)
    contents = stored(_contents(docs, rows, wanted, most, n, frequent), "set-contents")
    trees = stored(pairs.groupBy("probe").agg(F.ceil(F.count("*") / TREE_SETS).alias("trees")), "probes", most)
    placed = stored(pairs.join(small_side(trees, at_most=most), "probe").select("probe", F.expr("pmod(xxhash64(other), trees)").alias("tree"), "other"), "placed", most)
    members = placed.unionByName(placed.select("probe", "tree", F.col("probe").alias("other")).distinct())
    ready = contents.join(small_side(stored(members, "members", most), 24, at_most=most), F.expr("set_id = other")).groupBy("probe", "tree").agg(F.collect_list(F.struct("other", "shingles")).alias("sets"))

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                members, probe = batch.column("sets")[k].values, batch.column("probe")[k]
                ids, shingles = members.field("other"), members.field("shingles")
                own = ids.to_pylist().index(probe.as_py())
                links = PrefixTree([np.asarray(shingles[i].values) for i in range(len(members))]).similar(np.sort(np.asarray(shingles[own].values)), percent)
                yield pa.record_batch([pa.repeat(probe, len(links)), ids.take(pa.array(links, pa.int64()))], ["a", "b"])

    return ready.mapInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    A set holds the distinct runs of ``n`` words of a text, words being runs without ASCII white space with A-Z in
    lower case; a text of fewer words is one shingle. Sets link if they share at least ``percent`` of their union.
    A null or empty text has an empty set and links with nothing. Repeated rows come back as often as given. A row
    with a null id takes part; its group is named by the ids in it. Ids are integers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    share = docs.sparkSession.sparkContext.broadcast
    frequent = share(_frequent(docs, n, FREQUENT))
    rows = stored(_set_table(docs, n), "sets")
    # Near copies differ by what each has alone, so the set with the fewest rare shingles links with most of them.
    of_shingle, order = Window.partitionBy("shingle"), F.struct("rare", "set_id")

    def shared_shingles(prefixes: DataFrame) -> DataFrame:
        spread = prefixes.withColumns({"low": F.min("set_id").over(of_shingle), "high": F.max("set_id").over(of_shingle), "leader": F.min(order).over(of_shingle)["set_id"]})
        return stored(spread.where("low < high").drop("low", "high", "rare"), "shared-shingles")

    shared = shared_shingles(_prefixes(docs, n, percent, frequent))
    led = shared.where("set_id <> leader").groupBy(F.col("leader").alias("probe"), F.col("set_id").alias("other"), "size").count()
    pairs = stored(led.where(2 * F.col("count") >= 1 + F.expr("size div 20")).select("probe", "other"), "pairs")
    links = stored(_verified(docs, rows, pairs, n, percent, frequent), "links")
    groups = components(links)

    apart = _still_apart(shared, groups, percent)
    if not apart.where(F.col("holders") > FEW).isEmpty():
        again = share(_with_common(frequent.value, apart, FREQUENT))
        left_open = stored(apart.select("set_id").distinct(), "left-open")
        texts = _texts(docs, rows, left_open, left_open.count())
        apart = _still_apart(shared_shingles(_prefixes(texts, n, percent, again)), groups, percent)
    many = stored(apart.where(F.col("holders") > FEW).select("leader", "set_id", "label").distinct(), "many")
    few = apart.where(F.col("holders") <= FEW).select("shingle", "set_id", "size", "label")
    left, right = few.toDF(*(f"{c}_a" for c in few.columns)), few.toDF(*(f"{c}_b" for c in few.columns))
    met = left.join(right, F.expr(f"""shingle_a = shingle_b and set_id_a < set_id_b and label_a <> label_b
        and 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"""))
    met = met.groupBy(F.col("set_id_a").alias("probe"), F.col("set_id_b").alias("other"), F.least("size_a", "size_b").alias("size")).count()
    rest = stored(met.where(F.col("count") >= 1 + F.expr("size div 20")).select("probe", "other").join(pairs, ["probe", "other"], "left_anti"), "pairs")
    links = links.union(stored(_verified(docs, rows, rest, n, percent, frequent), "links")).union(stored(_across_blocks(docs, rows, many, n, percent, frequent), "links"))
    groups = components(links)

    placed = rows.join(small_side(groups).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set_id")))
    placed = stored(placed.select("id", "n_shingles", "group"), "grouped")
    names = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"), F.count("*").alias("members")).where("members > 1")
    return placed.join(small_side(stored(names, "names")), "group", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest id of each group, and every document that links with nothing.

    Of rows that repeat an id in a group, one stays. A row with a null id stays.
    """
    return sheltered(docs, [id_col, text_col], None, lambda texts: _keep_one(texts, id_col, text_col, options))


def _keep_one(docs: DataFrame, id_col: str, text_col: str, options: dict) -> DataFrame:
    groups = stored(similar_groups(docs, id_col=id_col, text_col=text_col, **options), "groups")
    removed = stored(groups.where("id <> component_id").select("id").distinct(), "removed")
    repeated = stored(groups.where("id = component_id").groupBy("id").count().where("count > 1").select("id"), "repeated")
    removed, repeated = (small_side(ids.toDF("_known_id")) for ids in (removed, repeated))
    same = F.expr(f"`{id_col}` = _known_id")
    rest = docs.join(removed, same, "left_anti")
    once = rest.join(repeated, same, "left_semi").dropDuplicates([id_col])
    return rest.join(repeated, same, "left_anti").unionByName(once)
