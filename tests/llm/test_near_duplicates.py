import random
from collections import defaultdict

import numpy as np

from pulsewatch.llm.jaccard_join import PrefixTree, keep_one_per_group, similar_groups

SCHEMA = "doc_id long, text string, id string"


def _edited(words, rng, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def _expected(rows, n=5, percent=75):
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = [(900, None, "x"), (901, "", "x"), (902, " \n", "x"), (903, "Two words", "x"), (904, "two WORDS", "x")]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 60, 150]))]
        rows += [(0, _edited(words, rng, rng.choice([0, 1, 2, 4, 8])), "x") for _ in range(rng.choice([1, 3, 40]))]
    rows = [(i if r[0] == 0 else r[0], *r[1:]) for i, r in enumerate(rows)]
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _expected(rows)


def test_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1000, 60)
    sets = [np.unique(np.append(rng.choice(base, rng.integers(30, 60)), rng.integers(0, 1000, rng.integers(0, 20)))) for _ in range(80)]
    tree = PrefixTree(sets)
    for probe in sets:
        wanted = {i for i, s in enumerate(sets) if 4 * len(np.intersect1d(s, probe)) >= 3 * len(np.union1d(s, probe))}
        assert set(tree.similar(probe, 75)) == wanted


def test_one_document_stays_per_group(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(3, text, "a"), (1, text + " more", "b"), (1, text + " more", "b"), (7, "other words entirely", None), (None, text, "c"), (8, None, "d")]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    counts = defaultdict(int)
    for r in kept:
        counts[r.doc_id] += 1
    assert counts == {1: 1, 7: 1, None: 1, 8: 1}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_that_share_common_passages(spark):
    """Passages held by more documents than a prefix can tell apart, and edited copies among them."""
    rng = random.Random(8)
    passages = [[f"p{k}w{i}" for i in range(60)] for k in range(4)]
    rows = []
    for i in range(60):
        words = [f"o{i}w{j}" for j in range(rng.randrange(100, 400))]
        for passage in rng.sample(passages, 3):
            at = rng.randrange(len(words))
            words[at:at] = passage
        rows.append((i, " ".join(words), "own"))
        if i % 4 == 0:
            rows.append((100 + i, _edited(words, rng, rng.choice([3, 8, 12])), "own"))
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert got == _expected(rows)
    assert len({group for _, group in got.values()}) < len(got)
