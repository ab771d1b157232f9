"""Pipeline counters: recent bronze, silver, dead-letter and alert rows by write time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import parse_instant, ts_literal


def pipeline_metrics(bronze: DataFrame, silver: DataFrame, dead: DataFrame, alerts: DataFrame, as_of,
                     short_minutes: int = 5, long_minutes: int = 60) -> DataFrame:
    """Four labelled counts: bronze, silver and dead letters over 5 minutes, alerts over 60."""
    end = parse_instant(as_of)

    def since(col, minutes):
        return (F.col(col) >= ts_literal(end - timedelta(minutes=minutes))) & (F.col(col) <= ts_literal(end))

    parts = [
        bronze.where(since("ingest_ts", short_minutes)).select(F.lit("events_bronze_5m").alias("metric_name")),
        silver.where(since("ingest_ts", short_minutes)).select(F.lit("events_silver_5m").alias("metric_name")),
        dead.where(since("message_ts", short_minutes)).select(F.lit("dlq_events_5m").alias("metric_name")),
        alerts.where(since("created_ts", long_minutes)).select(F.lit("alerts_60m").alias("metric_name")),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    names = ["events_bronze_5m", "events_silver_5m", "dlq_events_5m", "alerts_60m"]
    counts = tagged.agg(*[F.count_if(F.col("metric_name") == n).alias(n) for n in names])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric_name"), F.col(n).cast("double").alias("metric_value"),
                 F.create_map(F.lit("window"), F.lit(f"{long_minutes}m" if n == "alerts_60m" else f"{short_minutes}m"))
                 .alias("labels"))
        for n in names])))
    return rows.select(ts_literal(end).alias("metric_ts"), "metric_name", "metric_value", "labels")
