"""Latest row per group, as one aggregation with map-side combining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple in each ``keys`` group.

    Written as ``max_by`` over a struct rather than a ranking window, so each
    task reduces its share to one row per group before the shuffle and a few
    large groups never land whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.max_by(row, ordering).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def top_ranked(df: DataFrame, order: Sequence, limit: int, rank_col: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit`` plans as a per-task top-k followed by a final merge;
    only the ``limit`` surviving rows are ranked in a single task.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(limit)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
