"""Per-window rollups of silver: gold minute aggregates, the batch baseline,
throughput and ingest-latency quantiles.

All are one grouped aggregation on (window, source, key) or (window, source);
Spark computes partial aggregates before the shuffle, so a hot key only adds
rows to the map side, never a single oversized reduce group beyond one window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import (MICROS_PER_SECOND, floor_instant, floor_ts, micros_between, parse_instant,
                                seconds_between, ts_literal)
from .quantiles import exact_quantiles

AGG_KEYS = ("window_start", "source", "key")

# Output names of the exact ingest-latency quantiles and their levels.
LATENCY_QUANTILES = {"latency_p50_seconds": 0.5, "latency_p95_seconds": 0.95}


def minute_aggregates(silver: DataFrame, width_seconds: int = 60,
                      updated_col: str = "last_updated_ts") -> DataFrame:
    """Count, average, minimum and maximum of ``value`` per (window, source, key)."""
    return (
        silver.select(floor_ts(F.col("event_ts"), width_seconds).alias("window_start"), "source", "key", "value")
        .groupBy(*AGG_KEYS)
        .agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("avg_value"),
             F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .withColumn(updated_col, F.current_timestamp())
    )


def batch_window_start(as_of, hours: float, width_seconds: int = 60):
    """Start of the batch range: ``as_of - hours`` floored to the bucket start."""
    return floor_instant(parse_instant(as_of) - timedelta(hours=hours), width_seconds)


def batch_recompute(silver: DataFrame, as_of, hours: float = 6.0) -> DataFrame:
    """Minute aggregates over ``[floor(as_of - hours), as_of)``, the reconciliation baseline."""
    start = batch_window_start(as_of, hours)
    rows = silver.where((F.col("event_ts") >= ts_literal(start)) & (F.col("event_ts") < ts_literal(as_of)))
    return minute_aggregates(rows, 60, updated_col="computed_ts")


def latency_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("latency", seconds_between(F.col("ingest_ts"), F.col("event_ts")))


def throughput(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Silver rows and events per second per source and window of event time."""
    return (
        silver.select("source", floor_ts(F.col("event_ts"), minutes * 60).alias("window_start"))
        .groupBy("source", "window_start")
        .agg(F.count(F.lit(1)).alias("throughput_events"))
        .withColumn("eps", F.col("throughput_events") / F.lit(float(minutes * 60)))
    )


def latency_stats(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Exact, interpolated p50 and p95 ingest latency per source and window.

    The quantiles come from a distributed radix selection over microsecond
    latencies (:func:`exact_quantiles`), so a busy window is never gathered
    in one task.
    """
    lat = silver.select("source", floor_ts(F.col("event_ts"), minutes * 60).alias("window_start"),
                        micros_between(F.col("ingest_ts"), F.col("event_ts")).alias("latency_us"))
    return exact_quantiles(lat, ["source", "window_start"], "latency_us", LATENCY_QUANTILES,
                           MICROS_PER_SECOND).drop("n_rows", "n_values")


def latency_quantiles_approx(silver: DataFrame, minutes: int = 60, accuracy: int = 10000) -> DataFrame:
    """Approximate latency quantiles per source and window with bounded memory.

    ``percentile_approx`` with ``accuracy`` keeps a sketch of about that many
    entries per group, so the rank error is at most ``n / accuracy``.
    """
    lat = latency_seconds(silver.select("source", "event_ts", "ingest_ts"))
    return (
        lat.groupBy("source", floor_ts(F.col("event_ts"), minutes * 60).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.percentile_approx("latency", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("q"))
        .select("source", "window_start", "n_rows",
                F.col("q")[0].alias("latency_p50_seconds"), F.col("q")[1].alias("latency_p95_seconds"))
    )
