"""Group the spellings of a word: each word points to a far more frequent one that a single letter sets apart.

A word is treated as a binary vector with one place for every letter and occurrence of it (the first ``e``, the second
``e``, ...). Inserting, deleting or replacing a letter changes at most two places. The places are dealt into a few
parts; two words that differ in two places agree on all parts but two, so a signature is made for each choice of two
parts to leave out (partition and enumerate). Words with an equal signature are joined and then verified.

One changed letter also leaves the beginning or the end of a word alone. Each signature holds one of the two as well, which
spreads words made of the same few letters over many keys.

The number of words grows with the corpus, so every join deals both sides out over the tasks; none is sent to the driver.
"""

from __future__ import annotations

from collections import Counter
from functools import cache
from hashlib import blake2b
from itertools import combinations
from math import ceil, log, log2
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import discard, stored

#: Runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Parts that the places of a vector are dealt into. Any number above two gives the same words.
PARTS = 4


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters in a text, in order, with A-Z in lower case. Null for a null text."""
    return F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(LETTERS), F.lit(0))


def frequent_words(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, word_col: str = "word") -> DataFrame:
    """Distinct words with their number ``n``, of one row per occurrence. Short, rare and null words are left out."""
    words = occurrences.select(F.col(word_col).alias("word")).where(F.char_length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


@cache
def _value(part: str, k: int) -> int:
    return int.from_bytes(blake2b(f"{k}{part}".encode(), digest_size=8).digest())


def signatures(word: str, end: int) -> list[int]:
    """The signatures of one word; two words that one letter sets apart share at least one if both have ``2 * end`` letters."""
    seen: Counter[str] = Counter()
    parts = [0] * PARTS
    for letter in word:
        seen[letter] += 1
        value = _value(letter, seen[letter])
        parts[value % PARTS] += value
    ends = (_value(word[:end], -1), _value(word[-end:], -2))
    kept = [sum(parts) - parts[i] - parts[j] + _value("", PARTS * i + j) for i, j in combinations(range(PARTS), 2)]
    return [(k * 0x9E3779B97F4A7C15 ^ e) & (1 << 64) - 1 for k in kept for e in ends]


def _signed_words(words: DataFrame, end: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            made = [signatures(w, end) for w in batch.column("word").to_pylist()]
            row = np.repeat(np.arange(len(made)), [len(m) for m in made])
            flat = np.array([s for m in made for s in m], np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(flat), *(batch.column(c).take(pa.array(row)) for c in ("word", "n"))], ["signature", "word", "n"])

    return words.mapInArrow(run, "signature long, word string, n long")


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """Both directions of every pair of words that one letter sets apart: ``word``, ``n``, ``other`` and ``other_n``."""
    signed = _signed_words(words, min_letters // 2)
    pairs = signed.join(signed.toDF("signature", "other", "other_n").hint("merge"), "signature").where("word < other and levenshtein(word, other, 1) = 1")
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    turned = F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(turned.alias("pair")).select("pair.*")


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """Follow ``word`` to ``form`` until no form is left; every pass doubles the steps taken, up to ``longest``."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(ceil(log2(longest)) if longest > 1 else 0):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        discard(reached)
        reached = moved
    return reached


def variants(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, word_col: str = "word") -> DataFrame:
    """Every frequent word with the spelling it stands for.

    ``occurrences`` has one row per occurrence of a word; null words do not count. Words of at least ``min_letters``
    characters and ``min_count`` occurrences take part. ``n_near`` counts those that one inserted, deleted or replaced
    character sets apart. ``form`` is the most frequent of them (of equals, the smallest in code-point order) if it is at
    least ``ratio`` times as frequent as the word, else null; ``form_n`` is its number. ``root`` is reached by going from
    form to form, and is the word itself if it has none. An empty table gives no rows.
    """
    if ratio < 2 or min_letters < 2:
        raise ValueError("a form must be more frequent than its word, and a word needs two letters")
    words = stored(frequent_words(occurrences, min_letters, min_count, word_col), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form")))
    near = near_words(words, min_letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr(f"if(-best.order >= {ratio} * n, best, null)").alias("best"))
    known = stored(known.select("word", "n", "n_near", "best.form", (-F.col("best.order")).alias("form_n")), "spellings")
    least, most = words.agg(F.min("n"), F.max("n")).first()
    # Each step multiplies the number by the ratio, so the number of steps is known.
    longest = 1 + int(log(most / least) / log(ratio)) if least else 1
    roots = _roots(known.where("form is not null"), longest)
    discard(words)
    return known.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
