"""Sample documents so that their words meet target shares by source, language and topic.

Words are summed per cell (source, language, topic). Iterative proportional fitting scales the cells until every
marginal has its target share, while the words of the whole stay as many. Documents of a cell that shrinks are drawn with
its factor as probability; those of a cell that grows are all kept and count more than once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import quoted, small_side, stored

#: Stands for all values of a column without a target of their own; they share what the targets leave.
REST = "(rest)"


def leading_word_topic(text: Column, topics: int) -> Column:
    """A topic number from 0: the hash of the longest word among the first of each line, the same for equal openings."""
    openings = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.substring_index(line, " ", 1))
    longest = F.array_max(F.transform(openings, lambda w: F.struct(F.length(w).alias("size"), F.lower(w).alias("word"))))
    return F.pmod(F.xxhash64(longest["word"]), F.lit(topics)).cast("string")


def rake(cells: DataFrame, axes: list[str], steps: int = 200, tolerance: float = 1e-9) -> DataFrame:
    """Add a column ``factor`` that gives each axis its target shares of the words ``n`` and leaves their sum as it is.

    ``cells`` has a column for each axis, and ``share_`` before its name for the target share of the cell's value. A value
    without words cannot be scaled; its share goes to the others of its axis in proportion.
    """
    most, words = cells.count(), F.col("n") * F.col("factor")
    top = cells.where("n > 0").agg(*(F.max(f"share_{axis}").alias(axis) for axis in axes)).first()
    axes = [axis for axis in axes if top[axis]]
    unwanted = F.array_contains(F.array(F.lit(False), *(F.col(f"share_{axis}") <= 0 for axis in axes)), True)
    cells = cells.withColumn("factor", F.when(unwanted, 0.0).otherwise(1.0))
    for _ in range(steps):
        scaled = cells.withColumn("before", F.col("factor"))
        for axis in axes:
            change = F.when(F.sum(words) > 0, F.max(f"share_{axis}") / F.sum(words)).otherwise(1.0)
            scaled = scaled.join(scaled.groupBy(axis).agg(change.alias("change")), axis).withColumn("factor", F.col("factor") * F.col("change")).drop("change")
        scaled = stored(scaled, "raked", most)
        moved = F.when(words > 0, F.col("factor") / F.col("before"))
        low, high, before, after = scaled.agg(F.min(moved), F.max(moved), F.sum("n"), F.sum(words)).first()
        cells = scaled.drop("before")
        if not after or high / low - 1 < tolerance:
            break
    return cells.withColumn("factor", F.col("factor") * F.lit(before / after if after else 1.0))


def tempered_shares(docs: DataFrame, columns: Mapping[str, Column], power: float, text_col: str = "text") -> dict[str, DataFrame]:
    """Target shares for each axis that flatten the corpus: a value's share of text, raised to ``power``, over their sum.

    Each axis has a table of ``value`` and ``share``. Nulls are left out; they have the share that the others leave.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    values = F.explode(F.array(*(F.struct(F.lit(axis).alias("axis"), F.coalesce(column.cast("string"), F.lit(REST)).alias("value")) for axis, column in columns.items())))
    sums = docs.select(values.alias("of"), size.alias("size")).groupBy("of.axis", "of.value").agg(F.sum("size").alias("size"))
    flat = stored(sums.where("size > 0").select("axis", "value", F.pow("size", F.lit(power)).alias("flat")), "shares")
    total = {r["axis"]: r["flat"] for r in flat.groupBy("axis").agg(F.sum("flat").alias("flat")).collect()}
    return {axis: flat.where((F.col("axis") == axis) & (F.col("value") != REST)).select("value", (F.col("flat") / total.get(axis, 1.0)).alias("share")) for axis in columns}


def mix(docs: DataFrame, targets: Mapping[str, tuple[Column, DataFrame]], id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Add a column ``mixing`` to every document: its cell, weight, probability, repeats and whether it is sampled.

    ``targets`` gives for each axis a column and a table with the target ``share`` of each ``value``; all values that it lacks,
    nulls too, are one group with the remaining share. A weight is the number of times that a cell's text is wanted, 1 on
    average over all words. Below 1 it is the probability of a document; above 1 every document is sampled and ``repeats``
    says how often it counts, so a cell that wants more text than it has takes none from the others. The draw depends on the
    id, the text and the seed only; equal rows fare alike. A null or empty text has no words and is kept with its cell. An
    existing column ``mixing`` is replaced.
    """
    # Names for the cells that no column of the documents has.
    free = "_" * (1 + max((len(c) for c in docs.columns), default=0))
    keys = {f"{free}{axis}": F.coalesce(column.cast("string"), F.lit(REST)) for axis, (column, _) in targets.items()}
    n_words = F.length(F.regexp_replace(F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[^\x20\x09-\x0D]+", "x"), r"[\x20\x09-\x0D]+", ""))
    cells = docs.select(*(c.alias(key) for key, c in keys.items()), n_words.alias("n")).groupBy(*keys).agg(F.sum("n").alias("n"))
    for axis, (_, shares) in targets.items():
        rest = max(0.0, 1 - (shares.agg(F.sum("share")).first()[0] or 0.0))
        cells = cells.join(shares.select(F.col("value").alias(f"{free}{axis}"), F.col("share").alias(f"share_{axis}")), f"{free}{axis}", "left")
        cells = cells.withColumns({axis: F.when(F.col(f"share_{axis}").isNull(), REST).otherwise(F.col(f"{free}{axis}")), f"share_{axis}": F.coalesce(f"share_{axis}", F.lit(rest))})
    weight = F.when(F.col("n") > 0, F.col("factor")).otherwise(1.0)
    raked = rake(stored(cells, "cells"), list(targets))
    weights = raked.select(*keys, F.struct(*targets, weight.alias("weight")).alias(free))
    weights = small_side(weights, 64 + 2 * sum((F.octet_length(key) for key in keys), F.lit(0)))

    draw = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    wanted = F.col(f"{free}.weight")
    cell = F.struct(*(F.col(f"{free}.{axis}").alias(axis) for axis in targets), wanted.alias("weight"), F.least(wanted, F.lit(1.0)).alias("probability"),
                    F.greatest(wanted, F.lit(1.0)).alias("repeats"), (draw < wanted).alias("sampled"))
    kept = [quoted(c) for c in docs.columns if c != "mixing"]
    return docs.drop("mixing").withColumns(keys).join(weights, list(keys)).select(*kept, cell.alias("mixing"))
