"""Monitors that grade, count and compare the stored tables at fixed times, also while no events arrive.

Each monitor is a streaming query of its own, with its own interval and checkpoint, so a slow one holds up no other. A tick
of a ``rate`` source starts it; it then runs a pass over the sliding window that ends at the tick. All passes write with
deterministic keys, so a repeated tick adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans import writers

#: Seconds between the runs of each monitor, and its pass, by the table that it writes.
MONITORS: dict[str, tuple[int, Callable]] = {
    "dq_results": (15, writers.append_dq_run),
    "evaluation_runs": (30, writers.append_evaluation),
    "pipeline_metrics": (15, writers.append_pipeline_metrics),
    "batch_aggregates": (60, writers.upsert_batch_aggregates),
    "stream_batch_comparison": (30, writers.upsert_comparison),
}


def start_monitor(spark: SparkSession, name: str, lake: str, checkpoint: str, clock: Callable[[], datetime] | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run one monitor over the tables in ``lake`` at its interval; ``clock`` gives the end of its window (the time of the run by default)."""
    seconds, write_pass = MONITORS[name]
    now = clock or (lambda: datetime.now(timezone.utc))
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.queryName(f"monitor {name}").foreachBatch(lambda _rows, _batch: write_pass(spark, lake, now()))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": f"{seconds} seconds"})).start()


def start_monitors(spark: SparkSession, lake: str, checkpoints: str) -> dict[str, StreamingQuery]:
    """Start every monitor; each keeps its progress in its own folder under ``checkpoints``."""
    return {name: start_monitor(spark, name, lake, f"{checkpoints.rstrip('/')}/{name}") for name in MONITORS}
