import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsewatch.llm.spelling_variants import letter_runs, signatures, variants

ALPHABET = "abeéno"


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _edited(word, rng):
    at, kind, letter = rng.randrange(len(word)), rng.randrange(3), rng.choice(ALPHABET)
    return word[:at] + (letter if kind else "") + word[at + (kind != 2) :]


def _expected(counts, min_letters, min_count, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if _one_letter_apart(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return rows


@pytest.mark.parametrize(("min_letters", "seed"), [(6, 1), (5, 2), (3, 3)])
def test_equals_comparing_all_words(spark, min_letters, seed):
    rng = random.Random(seed)
    words = {"".join(rng.choice(ALPHABET) for _ in range(rng.randrange(min_letters - 1, min_letters + 4))) for _ in range(25)}
    for _ in range(3):
        words |= {_edited(w, rng) for w in words}
    counts = {w: int(10 ** rng.uniform(0, 2)) for w in words}
    rows = [(w, "own") for w, n in counts.items() for _ in range(n)] + [(None, "own")] * 9
    got = variants(spark.createDataFrame(rows, "word string, signature string"), min_letters, 3, 2)
    assert {tuple(r) for r in got.collect()} == _expected(counts, min_letters, 3, 2)


def test_words_one_letter_apart_share_a_signature():
    rng = random.Random(4)
    for _ in range(3000):
        word = "".join(rng.choice("aab") for _ in range(rng.randrange(6, 12)))
        other = _edited(word, rng)
        if len(other) >= 6:
            assert set(signatures(word, 3)) & set(signatures(other, 3))


def test_runs_of_letters(spark):
    texts = [("It's ÀB-cdĀx1y", ["it", "s", "Àb", "cd", "x", "y"]), ("", []), (None, None), ("word " * 200_000, ["word"] * 200_000)]
    docs = spark.createDataFrame([(t,) for t, _ in texts], "text string")
    assert [r[0] for r in docs.select(letter_runs(F.col("text"))).collect()] == [runs for _, runs in texts]


def test_empty_table(spark):
    assert variants(spark.createDataFrame([], "word string")).collect() == []


def test_chains_of_forms_end_at_the_last(spark):
    counts = Counter({"aaaaaa": 4000, "aaaaab": 700, "aaaabb": 120, "aaabbb": 20, "aabbbb": 3})
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    got = {r.word: (r.form, r.root) for r in variants(spark.createDataFrame(rows, "word string"), min_count=1).collect()}
    assert got["aabbbb"] == ("aaabbb", "aaaaaa") and got["aaaaaa"] == (None, "aaaaaa")


def test_words_are_never_gathered_for_a_join(spark):
    rows = [(w,) for w, n in {"aaaaaa": 50, "aaaaab": 5}.items() for _ in range(n)]
    plan = variants(spark.createDataFrame(rows, "word string"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
