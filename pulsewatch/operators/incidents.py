"""Stored alerts merged into incidents, one per disturbance of a series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import METHOD_EWMA, METHOD_IFOREST, SERIES_COLS
from ..functions.timefn import MICROS_PER_SECOND


def alert_incidents(alerts: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Runs of alerts of one series, whatever their method, in which each follows the one before within the gap.

    Alerts in one slot as long as the gap always belong together, so runs are chained over slots: a small table that
    Spark sums up before anything is ordered. No series' alerts are gathered in one task.
    """
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    rows = alerts.withColumn("_slot", F.expr(f"unix_micros(event_ts) div {gap}"))
    slots = rows.groupBy(*SERIES_COLS, "_slot").agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
    w = Window.partitionBy(*SERIES_COLS).orderBy("_slot")
    apart = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w)) > gap
    opened = F.when(F.coalesce(apart, F.lit(True)), F.col("_first"))
    slots = slots.withColumn("_opened", opened).withColumn("started_ts", F.last("_opened", ignorenulls=True).over(w))
    methods = F.sort_array(F.collect_set("method"))
    out = rows.join(slots.select(*SERIES_COLS, "_slot", "started_ts"), [*SERIES_COLS, "_slot"]).groupBy(*SERIES_COLS, "started_ts").agg(
        F.max("event_ts").alias("ended_ts"), F.count("*").alias("alerts"), F.count_distinct("event_id").alias("events"), methods.alias("methods"),
        F.count_if(F.col("anomaly_type") == "spike").alias("spikes"), F.count_if(F.col("anomaly_type") == "drop").alias("drops"),
        F.min("created_ts").alias("first_created_ts"))
    return out.withColumn("confirmed", F.array_contains("methods", METHOD_EWMA) & F.array_contains("methods", METHOD_IFOREST))
