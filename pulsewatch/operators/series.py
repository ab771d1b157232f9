"""Per-series positions, rolling features and EWMA z-scores, without ever
placing a whole series in one task.

A series is the silver rows of one (source, key) ordered by (event_ts,
event_id).  A single hot key can hold a large share of all rows, so series
windows are never partitioned by the series alone:

1. :func:`index_series` numbers rows within (series, time bucket) and adds
   each bucket's offset, from a small table of bucket counts with a running
   sum, giving every row its 1-based ``point_index`` and ``series_points``.
2. :func:`with_halo` cuts each series into chunks of ``chunk_rows``
   consecutive points and copies the last ``halo_rows`` points of a chunk
   into the next one, so a frame reaching back ``halo_rows`` points can be
   evaluated inside one chunk.

Rolling features then use ordinary window functions over
(series, chunk).  The EWMA reaches back without limit, so its chunks share no
rows; each is summed up by five numbers, from which its last mean and variance
follow for any state it may start in.  Composing these along a series gives
every chunk its true starting state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..config import SERIES_COLS

ORDER_COLS = ("event_ts", "event_id")


def index_series(df: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Add ``point_index`` (1-based position in its series) and ``series_points``."""
    width = bucket_seconds * 1_000_000
    b = F.floor(F.unix_micros("event_ts") / F.lit(width))
    rows = df.withColumn("_bucket", b)
    counts = rows.groupBy(*SERIES_COLS, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    series_w = Window.partitionBy(*SERIES_COLS)
    before = series_w.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *SERIES_COLS, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(series_w).alias("series_points"),
    )
    local = F.row_number().over(Window.partitionBy(*SERIES_COLS, "_bucket").orderBy(*ORDER_COLS))
    numbered = rows.withColumn("_local", local)
    out = numbered.join(offsets, [*SERIES_COLS, "_bucket"])
    return (out.withColumn("point_index", (F.col("_start") + F.col("_local")).cast("long"))
            .withColumn("series_points", F.col("series_points").cast("long"))
            .drop("_bucket", "_local", "_start"))


def with_halo(indexed: DataFrame, chunk_rows: int, halo_rows: int) -> DataFrame:
    """Assign ``_chunk`` and copy each chunk's last ``halo_rows`` points into the next (``_halo``)."""
    if halo_rows > chunk_rows:
        raise ValueError("halo_rows must not exceed chunk_rows")
    pos = F.col("point_index") - 1
    own = (pos / F.lit(chunk_rows)).cast("long")
    in_halo = (pos % F.lit(chunk_rows)) >= (chunk_rows - halo_rows)
    chunks = F.when(in_halo & F.lit(halo_rows > 0), F.array(own, own + 1)).otherwise(F.array(own))
    return (indexed.withColumn("_own", own).withColumn("_chunk", F.explode(chunks))
            .withColumn("_halo", F.col("_chunk") != F.col("_own")).drop("_own"))


def series_tail(silver: DataFrame, min_points: int = 30, n: int = 20, bucket_seconds: int = 600) -> DataFrame:
    """Positions of series with at least ``min_points`` rows, flagging their last ``n``."""
    idx = index_series(silver.select("event_id", *SERIES_COLS, "event_ts"), bucket_seconds)
    return (idx.where(F.col("series_points") >= min_points)
            .select("event_id", "source", "key", "event_ts", "point_index", "series_points",
                    (F.col("point_index") > F.col("series_points") - n).alias("is_tail")))


FEATURE_COLS = ("value", "delta", "abs_delta", "roll_mean_10", "roll_std_10", "roll_min_10", "roll_max_10", "z_approx")


def rolling_features_indexed(indexed: DataFrame, frame: int = 10, min_periods: int = 5,
                             chunk_rows: int = 200_000) -> DataFrame:
    """Change and rolling statistics over the current point and up to ``frame - 1`` before it.

    ``indexed`` carries ``point_index``; other columns pass through.
    """
    h = with_halo(indexed, chunk_rows, frame - 1)
    w = Window.partitionBy(*SERIES_COLS, "_chunk").orderBy("point_index")
    fw = w.rowsBetween(-(frame - 1), 0)
    prev = F.lag("value", 1).over(w)
    enough = F.count("value").over(fw) >= min_periods

    def finite(c):
        return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c).otherwise(F.lit(0.0))

    mean = F.avg("value").over(fw)
    std = F.stddev_samp("value").over(fw)
    out = h.select(
        "*",
        F.when(F.col("point_index") == 1, F.lit(0.0)).otherwise(F.col("value") - prev).alias("_delta"),
        F.when(enough, mean).alias("_mean"), F.when(enough, std).alias("_std"),
        F.when(enough, F.min("value").over(fw)).alias("_min"), F.when(enough, F.max("value").over(fw)).alias("_max"),
    ).where(~F.col("_halo"))
    z = F.try_divide(F.col("value") - F.col("_mean"), F.col("_std"))
    return (out.withColumn("delta", finite(F.col("_delta")))
            .withColumn("abs_delta", F.abs(F.col("delta")))
            .withColumn("roll_mean_10", finite(F.col("_mean")))
            .withColumn("roll_std_10", finite(F.col("_std")))
            .withColumn("roll_min_10", finite(F.col("_min")))
            .withColumn("roll_max_10", finite(F.col("_max")))
            .withColumn("z_approx", F.when(F.col("_mean").isNotNull(), finite(z)).otherwise(F.lit(0.0)))
            .drop("_delta", "_mean", "_std", "_min", "_max", "_chunk", "_halo"))


def rolling_features(silver: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """The forest detector's feature vector for every silver row."""
    idx = index_series(silver.select("event_id", *SERIES_COLS, "event_ts", "value"), bucket_seconds)
    feats = rolling_features_indexed(idx)
    return feats.select("event_id", "source", "key", "event_ts", *FEATURE_COLS)


#: Points that one vectorised step of the EWMA advances in parallel blocks of this length.
EWMA_BLOCK = 64


def _steps(blocks: np.ndarray, a: float, mean: np.ndarray, var: np.ndarray):
    """The recurrence over the columns of ``blocks``, for all rows at once: mean and variance at every point."""
    m, v = np.empty_like(blocks), np.empty_like(blocks)
    for i in range(blocks.shape[1]):
        x = blocks[:, i]
        mean = mean + a * (x - mean)
        off = x - mean
        var = var + a * (off * off - var)
        m[:, i], v[:, i] = mean, var
    return m, v


def ewma_advance(summary, a: float, mean: float, var: float) -> tuple[float, float]:
    """Mean and variance after the points of a summary, from those before.

    ``summary`` is ``(n, first, mean, var, deviations)``: the number of points, the state that they lead to from a mean equal to
    ``first`` and no variance, and the sum of their deviations from the mean on that way. Another starting mean shifts each later
    mean by a share that shrinks with every point, so the last mean is linear in it, and the last variance quadratic.
    """
    n, first, last_mean, last_var, deviations = summary
    kept = (1 - a) ** n
    shift = mean - first
    return (last_mean + kept * shift,
            last_var + kept * var - 2 * shift * a * kept * deviations + shift * shift * kept * (1 - a) * (1 - kept))


def _summaries(blocks: np.ndarray, a: float):
    first = blocks[:, 0]
    m, v = _steps(blocks, a, first, np.zeros(len(blocks)))
    return np.full(len(blocks), blocks.shape[1]), first, m[:, -1], v[:, -1], (blocks - m).sum(1)


def ewma_run(x: np.ndarray, a: float, mean: float | None = None, var: float = 0.0):
    """Mean and variance at each point of ``x`` after a starting state; without one, the first value is the first mean.

    Blocks of points are summed up side by side, the summaries are composed, and all blocks then run from their true state.
    """
    m, v = np.empty(len(x)), np.empty(len(x))
    whole = len(x) // EWMA_BLOCK * EWMA_BLOCK
    mean = float(x[0]) if mean is None and len(x) else mean
    if whole:
        blocks = x[:whole].reshape(-1, EWMA_BLOCK)
        starts = np.empty((2, len(blocks)))
        for k, summary in enumerate(zip(*(c.tolist() for c in _summaries(blocks, a)), strict=True)):
            starts[:, k] = mean, var
            mean, var = ewma_advance(summary, a, mean, max(var, 0.0))
        bm, bv = _steps(blocks, a, starts[0], np.maximum(starts[1], 0.0))
        m[:whole], v[:whole] = bm.ravel(), bv.ravel()
        mean, var = m[whole - 1], v[whole - 1]
    if whole < len(x):
        bm, bv = _steps(x[None, whole:], a, np.array([mean]), np.array([var]))
        m[whole:], v[whole:] = bm[0], bv[0]
    return m, v


SUMMARY_SCHEMA = "source string, key string, _chunk long, n long, first double, mean double, var double, deviations double"


def ewma_summary(x: np.ndarray, a: float) -> tuple[int, float, float, float, float]:
    """What :func:`ewma_advance` needs to know of the points ``x``."""
    m, v = ewma_run(x, a)
    return len(x), float(x[0]), float(m[-1]), float(v[-1]), float((x - m).sum())


EWMA_COLS = ("ewma_mean", "ewma_std", "z", "prior_mean", "prior_std", "prior_z")


def _score_chunk(a: float):
    def run(pdf: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("point_index", kind="mergesort")
        x = pdf["value"].to_numpy(dtype=float)
        known = len(start) > 0
        mean, var = (float(start["mean"].iloc[0]), float(start["var"].iloc[0])) if known else (None, 0.0)
        m, v = ewma_run(x, a, mean, var)
        pm, pv = np.r_[mean if known else np.nan, m[:-1]], np.r_[var if known else np.nan, v[:-1]]
        std, pstd = np.sqrt(v), np.sqrt(pv)
        with np.errstate(divide="ignore", invalid="ignore"):
            z = np.where(v > 0, (x - m) / std, np.nan)
            pz = np.where(pv > 0, (x - pm) / pstd, np.nan)
        return pdf.drop(columns="_chunk").assign(ewma_mean=m, ewma_std=std, z=z, prior_mean=pm, prior_std=pstd, prior_z=pz)

    return run


def _chunk_starts(rows: DataFrame, a: float, chunk_rows: int) -> DataFrame:
    """Mean and variance before each chunk but the first of its series. Series of one chunk have no row."""

    def summed(pdf: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
        if pdf["series_points"].iloc[0] <= chunk_rows:
            return pd.DataFrame(columns=names)
        x = pdf.sort_values("point_index", kind="mergesort")["value"].to_numpy(dtype=float)
        return pd.DataFrame([(pdf["source"].iloc[0], pdf["key"].iloc[0], pdf["_chunk"].iloc[0], *ewma_summary(x, a))], columns=names)

    def composed(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        mean, var, out = float(pdf["first"].iloc[0]), 0.0, []
        for row in pdf.itertuples(index=False):
            out.append((mean, var))
            mean, var = ewma_advance(tuple(row)[3:], a, mean, var)
            var = max(var, 0.0)
        return pdf[["source", "key", "_chunk"]].assign(mean=[m for m, _ in out], var=[v for _, v in out]).iloc[1:]

    chunks = rows.groupBy(*SERIES_COLS, "_chunk").applyInPandas(summed, SUMMARY_SCHEMA)
    return chunks.groupBy(*SERIES_COLS).applyInPandas(composed, "source string, key string, _chunk long, mean double, var double")


def ewma_indexed(indexed: DataFrame, span: float = 20.0, chunk_rows: int = 50_000) -> DataFrame:
    """EWMA mean, deviation and z-scores (own and prior) for indexed series rows; their other columns stay.

    No task holds more than ``chunk_rows`` points of a series. The rows are shuffled once: both the summaries and the scores
    read the same exchange.
    """
    a = 2.0 / (span + 1.0)
    rows = indexed.withColumn("_chunk", F.expr(f"(point_index - 1) div {int(chunk_rows)}"))
    schema = StructType([*indexed.schema.fields, *(StructField(c, DoubleType()) for c in EWMA_COLS)])
    by_chunk = [*SERIES_COLS, "_chunk"]
    starts = _chunk_starts(rows, a, chunk_rows)
    out = rows.groupBy(*by_chunk).cogroup(starts.groupBy(*by_chunk)).applyInPandas(_score_chunk(a), schema)
    nan_to_null = ["z", "prior_mean", "prior_std", "prior_z"]
    return out.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in nan_to_null else F.col(c)
                        for c in out.columns])


def ewma_scores(silver: DataFrame, span: float = 20.0, bucket_seconds: int = 600, keep: tuple[str, ...] = ()) -> DataFrame:
    idx = index_series(silver.select("event_id", *SERIES_COLS, "event_ts", "value", *keep), bucket_seconds)
    return ewma_indexed(idx, span)


def ewma_zscores(silver: DataFrame, span: float = 20.0) -> DataFrame:
    """EWMA mean, deviation and z of every silver row against its whole series."""
    return ewma_scores(silver, span).select("event_id", "source", "key", "event_ts", "value", "ewma_mean",
                                            "ewma_std", "z")


def ewma_prior_zscores(silver: DataFrame, span: float = 20.0) -> DataFrame:
    """Z of every silver row against the mean and deviation of the rows before it."""
    return ewma_scores(silver, span).select("event_id", "source", "key", "event_ts", "value",
                                            "prior_mean", "prior_std", F.col("prior_z").alias("z"))
