"""Token totals, quantiles and truncated totals of a corpus for every context limit, from one exact length histogram."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import blocks

#: How texts are cut before byte pairs are merged, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the pattern above takes in one piece; longer runs would exhaust its stack, so they are cut out first.
BLANK_RUN = 1000
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def _encoding(ranks: bytes):
    import tiktoken

    pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})


def count_tokens(text: str, encoding, blank_run: int = BLANK_RUN) -> int:
    """Tokens of a text, whatever the length of its blank stretches.

    White space before a word is one piece without its last character, which goes with the word, so the text can be cut there.
    """
    total, at = 0, 0
    for run in re.finditer(f"[{_BLANK}]{{{blank_run},}}", text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_lengths(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """The encoded length of every document, ``n_tokens``. A null or empty text has none. The rank file is read on the driver."""
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoding = _encoding(shared.value)
        for batch in blocks(batches, "text"):
            yield pa.record_batch([pa.array([count_tokens(t, encoding) if t else 0 for t in batch.column("text").to_pylist()], pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per encoded length, with suffix sums over all longer ones.

    ``n_docs`` have exactly ``n_tokens``; ``docs_from`` and ``tokens_from`` count documents of at least that length and their
    tokens. ``truncated_total`` is what remains if every document is cut to ``n_tokens``, and ``share_within`` the share of documents
    that fit whole. An empty table has no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    # One row per distinct length, so a single ordered window is small whatever the corpus.
    longer = Window.orderBy(F.desc("n_tokens"))
    sums = counts.withColumns({"docs_from": F.sum("n_docs").over(longer), "tokens_from": F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer)})
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = sums.withColumns({"all_docs": F.sum("n_docs").over(everything), "all_tokens": F.sum(F.col("n_docs") * F.col("n_tokens")).over(everything)})
    return sums.select("n_tokens", "n_docs", "docs_from", "tokens_from",
                       (F.col("all_tokens") - F.col("tokens_from") + F.col("docs_from") * F.col("n_tokens")).alias("truncated_total"),
                       (1 - (F.col("docs_from") - F.col("n_docs")) / F.col("all_docs")).alias("share_within"))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: documents and tokens in all, documents that are cut, and tokens that remain."""
    spark: SparkSession = histogram.sparkSession
    wanted = F.broadcast(spark.createDataFrame([(n,) for n in sorted(set(limits))], "context_limit long"))
    each = histogram.select("n_tokens", "n_docs", F.explode(F.array(*(F.lit(n).cast("long") for n in sorted(set(limits))))).alias("context_limit"))
    sums = each.groupBy("context_limit").agg(
        F.sum("n_docs").alias("n_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("n_tokens"),
        F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_docs")).otherwise(0)).alias("n_cut"),
        F.sum(F.col("n_docs") * F.least("n_tokens", "context_limit")).alias("n_left"))
    return wanted.join(sums, "context_limit", "left").fillna(0)


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least this share of the documents does not exceed; None for an empty table."""
    return histogram.where(F.col("share_within") >= share - 1e-12).agg(F.min("n_tokens")).first()[0]
