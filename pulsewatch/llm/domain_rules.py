"""Keep documents whose wording is closer to trusted text than to the raw corpus, after fixed surface rules.

Words and pairs of neighbouring words are hashed into buckets. Two multinomials over the buckets, one counted on trusted
documents and one on all documents, give each of them a log-likelihood ratio; a document's score is the mean over its words
and pairs, and one threshold decides. Pairs tell prose from the same words in another order. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import small_side, stored

_SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 16
#: Mean log-likelihood ratio below which a document goes.
LEAST_SCORE = -0.5


def _with_words(docs: DataFrame) -> DataFrame:
    """Add ``words``, the runs without ASCII white space, and ``hashes``, one for each word."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), _SPACE), "")
    return docs.withColumn("words", words).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def _buckets() -> Column:
    """The bucket of each word, and then of each pair of neighbours."""
    firsts = F.slice("hashes", 1, F.greatest(F.size("hashes") - 1, F.lit(0)))
    pairs = F.transform(firsts, lambda h, i: F.xxhash64(h, F.get("hashes", i + 1)))
    return F.transform(F.concat("hashes", pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _with_surface(docs: DataFrame) -> DataFrame:
    """Add counts on the surface of a text: words and their characters, symbols, repeated lines, words in repeated runs of three."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    run = lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))
    out = docs.withColumns({
        "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"), "lines": lines,
        "runs": F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))), run)})
    # Equal runs lie side by side once sorted; texts without any are left alone.
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    out = out.withColumn("sorted", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    again = F.filter("sorted", lambda r, i: r["run"].eqNullSafe(F.get("sorted", i - 1)["run"]) | r["run"].eqNullSafe(F.get("sorted", i + 1)["run"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2))))
    return out.withColumns({"n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                            "n_repeat_words": F.when(F.col("sorted").isNull(), 0).otherwise(F.size(covered)).cast("long")})


def ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """The log-likelihood ratio of every bucket, with one added to each count; all 0 without trusted words.

    Counts of all documents and of all trusted ones are summed in Spark; the driver gets one row for each of the fixed number of buckets.
    """
    ids = stored(trusted_ids.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct(), "trusted")
    ids = small_side(ids, F.octet_length(F.col("trusted_id").cast("string")) + 16)
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, F.expr("id = trusted_id"), "left")
    words = _with_words(marked).select(F.col("trusted_id").isNotNull().cast("int").alias("trusted"), F.explode(_buckets()).alias("bucket"))
    counts = words.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()
    raw, trusted = (np.bincount(counts["bucket"], counts[c], BUCKETS) for c in ("raw", "trusted"))
    if not trusted.sum():
        return np.zeros(BUCKETS)
    return np.log((trusted + 1) / (trusted.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def judge(docs: DataFrame, trusted_ids: DataFrame, least_score: float = LEAST_SCORE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, surface counts, ``base_failed``, ``score`` and ``kept``.

    A document fails the surface rules with fewer than 50 words, or if more than half of its words lie in runs of
    three words that the text repeats. It is kept if it passes them and its score reaches ``least_score``. Words are runs
    without ASCII white space. A null or empty text has no words, score 0, and fails. Repeated rows give repeated
    rows. Without any trusted document all scores are 0.
    """
    ratio = F.lit(ratios(docs, trusted_ids, id_col, text_col))
    texts = _with_surface(_with_words(docs.select(F.col(id_col), F.col(text_col).alias("text"))))
    total = F.aggregate(_buckets(), F.lit(0.0), lambda sum, bucket: sum + F.get(ratio, bucket))
    scored = texts.withColumn("score", total / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         "score", (~failed & (F.col("score") >= least_score)).alias("kept"))
