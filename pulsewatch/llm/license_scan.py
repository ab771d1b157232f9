"""Find licence notices in documents with an exact set-similarity join.

Documents are read as overlapping blocks of words. A notice template matches a block that holds at least a given
percentage of the template's distinct words. The template words have one global order, rarest in the corpus first, and three
filters come before any comparison: a block must hold one of a template's first words (prefix), enough template words
at all (length), and enough of them after the shared one (position). Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import sheltered, small_side, stored

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A label and the words of a notice. A phrase counts only where its words stand one after another."""

    label: str
    text: str
    phrase: bool = False


PHRASES = [
    Notice("mit", "under the mit license", phrase=True),
    Notice("apache-2", "apache license version 2", phrase=True),
    Notice("cc-by-nc", "cc by nc", phrase=True),
]

#: Opening or usual sentences of public licences, in plain words.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3"),
    Notice("gpl-family", "is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("cc0", "to the extent possible under law has waived all copyright and related or neighboring rights to this work"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def _fold(word: Column) -> Column:
    return F.translate(word, _UPPER, _LOWER)


def scan(docs: DataFrame, notices: list[Notice] | None = None, percent: int = 90, text_col: str = "text") -> DataFrame:
    """Add a column ``license`` to every document: its word count, phrase places, labels and best containment.

    The struct has ``n_words``, ``n_phrases``, ``first_word`` and ``last_word`` (smallest and largest start of a phrase,
    words from 0), ``phrase_labels`` and ``labels`` (distinct, sorted, comma-joined) and ``score``, the largest share of a
    matched template's words that one block holds (0 without a match). Every row is kept, repeated rows too. A null or
    empty text has no words; without a phrase the places are null and the labels empty. An existing column
    ``license`` is replaced.
    """
    notices = [*PHRASES, *NOTICES] if notices is None else notices
    return sheltered(docs, [text_col], "license", lambda texts: _scan(texts, notices, percent, text_col))


def _scan(docs: DataFrame, notices: list[Notice], percent: int, text_col: str) -> DataFrame:
    # Blocks start every `stride` words and are twice as long, so any notice lies whole in one of them.
    stride = max(32, *(len(n.text.split()) for n in notices))
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), _SEPARATORS)
    texts = docs.select(F.xxhash64(text_col).alias("key"), words.alias("words"))

    vocabulary = sorted({w for n in notices for w in n.text.split()})
    counted = texts.select(F.explode("words").alias("word")).where(F.lower("word").isin(vocabulary)).groupBy(_fold(F.col("word")).alias("word")).count()
    times = {r["word"]: r["count"] for r in counted.collect()}  # at most one row for each word of the templates
    order = sorted(vocabulary, key=lambda w: (times.get(w, 0), w))

    templates, index = [], []
    for k, notice in enumerate(notices):
        ranks = sorted({order.index(w) + 1 for w in notice.text.split()})
        needed = len(ranks) if notice.phrase else -(-percent * len(ranks) // 100)
        templates.append((k, notice.label, notice.phrase, notice.text.split(), ranks, needed))
        index += [(rank, at, k) for at, rank in enumerate(ranks[: len(ranks) - needed + 1])]
    spark = docs.sparkSession
    templates = spark.createDataFrame(templates, "template int, label string, phrase boolean, template_words array<string>, template_ranks array<int>, needed int")
    index = spark.createDataFrame(index, "rank int, template_at int, template int").join(templates, "template")
    first_words = sorted({order[r[0] - 1] for r in index.select("rank").distinct().collect()})

    hits = texts.select("key", "words", F.posexplode("words").alias("at", "word")).where(F.lower("word").isin(first_words))
    lead = F.when(F.col("words")[0] == "", 1).otherwise(0)
    block = F.explode(F.array(F.floor((F.col("at") - lead) / stride), F.floor((F.col("at") - lead) / stride) - 1))
    placed = hits.select("key", "words", lead.alias("lead"), block.alias("block")).where("block >= 0")
    cut = placed.select("key", "block", F.transform(F.slice("words", F.col("block") * stride + F.col("lead") + 1, 2 * stride), _fold).alias("block_words"))
    known = F.array(*map(F.lit, order))
    ranks = F.array_sort(F.array_distinct(F.filter(F.transform("block_words", lambda w: F.array_position(known, w).cast("int")), lambda r: r > 0)))
    blocks = stored(cut.distinct().withColumn("ranks", ranks), "license-blocks")

    shared = blocks.select("*", F.posexplode("ranks").alias("block_at", "rank")).join(F.broadcast(index), "rank")
    n_ranks, n_template = F.size("ranks"), F.size("template_ranks")
    most = F.least("block_at", "template_at") + F.least(n_ranks - F.col("block_at"), n_template - F.col("template_at"))
    candidates = shared.where((n_ranks >= F.col("needed")) & (most >= F.col("needed"))).dropDuplicates(["key", "block", "block_words", "template"])
    overlap = F.size(F.array_intersect("ranks", "template_ranks"))
    size = F.size("template_words")
    places = F.filter(F.sequence(F.lit(0), F.size("block_words") - size), lambda i: F.slice("block_words", i + 1, size) == F.col("template_words"))
    matches = candidates.where(overlap >= F.col("needed")).select(
        "key", "label", "phrase", (overlap / n_template).alias("share"),
        F.when(F.col("phrase") & (F.size("block_words") >= size), F.transform(places, lambda i: i + F.col("block") * stride)).otherwise(F.array()).alias("places"),
        "template").where("not phrase or size(places) > 0")
    at = matches.select("*", F.explode_outer("places").alias("place")).dropDuplicates(["key", "template", "place", "share"])
    labels = lambda of: F.array_join(F.array_sort(F.collect_set(of)), ",")
    found = stored(at.groupBy("key").agg(
        F.count_distinct("template", "place").alias("n_phrases"), F.min("place").alias("first_word"), F.max("place").alias("last_word"),
        labels(F.when(F.col("phrase"), F.col("label"))).alias("phrase_labels"), labels("label").alias("labels"), F.max("share").alias("score"),
    ).select(F.col("key").alias("_key"), F.struct("n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score").alias("_found")), "licenses")

    ends = F.when(words[0] == "", 1).otherwise(0) + F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
    out = docs.withColumns({"_n_words": (F.size(words) - ends).cast("long"), "_key": F.xxhash64(text_col)})
    out = out.join(small_side(found, 100), "_key", "left")
    result = F.struct(
        F.col("_n_words").alias("n_words"), F.coalesce("_found.n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
        *(F.col(f"_found.{c}").cast("long").alias(c) for c in ("first_word", "last_word")),
        *(F.coalesce(f"_found.{c}", F.lit("")).alias(c) for c in ("phrase_labels", "labels")),
        F.coalesce("_found.score", F.lit(0.0)).alias("score"))
    return out.withColumn("license", result).drop("_key", "_n_words", "_found")
