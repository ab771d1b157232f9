"""Batch passes that store their results, each idempotent.

A table is a Parquet folder under ``lake``: bronze partitioned by ingest
date, silver by event date, gold and the batch aggregates by window date,
the logs by creation date.  Rerunning a pass over the same input changes
nothing: inserts skip stored keys, upserts replace by key, log rows carry
deterministic run ids.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..config import DEFAULT_AS_OF
from ..functions.timefn import parse_instant, utc_date
from ..operators import detect as D
from ..operators import evaluate as E
from ..operators import ingest as I
from ..operators import quality as Q
from ..operators import reconcile as R
from ..operators import rollup as A
from ..operators.metrics import pipeline_metrics
from ..session import written_for_now
from ..sources import sinks
from ..sources.schemas import ALERT_SCHEMA, BATCH_AGGREGATE_SCHEMA, DQ_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA, STORED_DLQ_SCHEMA
from ..sources.tables import read_raw, time_slice


def table(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{name}"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    found = sinks.read_table(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def insert_bronze(bronze: DataFrame, lake: str) -> int:
    """Insert messages, at most one for each position in the topic, whose positions bronze does not hold yet."""
    return sinks.insert_if_absent(bronze.withColumn("ingest_date", utc_date(F.col("ingest_ts"))), table(lake, "bronze"),
                                  list(I.POSITION_COLUMNS), ["ingest_date"], distinct=True)


def insert_silver(silver: DataFrame, lake: str) -> int:
    """Insert events, at most one for each id, whose ids silver does not hold yet, under any date."""
    stored = _stored(silver.sparkSession, table(lake, "silver"), SILVER_SCHEMA)
    new = silver.join(stored.select("event_id"), "event_id", "left_anti")
    return sinks.insert_if_absent(new.withColumn("event_date", utc_date(F.col("event_ts"))), table(lake, "silver"), ["event_id"], ["event_date"], distinct=True)


def insert_dead_letters(dead: DataFrame, lake: str) -> int:
    return sinks.insert_if_absent(dead.select(*STORED_DLQ_SCHEMA.names), table(lake, "dlq"), sinks.DEAD_POSITION, distinct=True)


def _split(messages: DataFrame, lake: str) -> dict[str, int]:
    # Stored, not cached: a task reads only the columns that it needs, and no more than a split of a file.
    parsed = I.for_rejects_only(I.parse_messages(messages), "value").drop("key_bytes", "pre_key", "pre_value")
    with written_for_now(parsed, "parsed") as parsed:
        return {"bronze": insert_bronze(I.bronze_from_parsed(parsed), lake), "silver": insert_silver(I.silver_from_parsed(parsed), lake),
                "dlq": insert_dead_letters(I.dead_letters_from_parsed(parsed), lake)}


def land_topic(spark: SparkSession, data_dir: str, lake: str) -> dict[str, int]:
    """Bronze, silver and dead letters from the landed topic (insert-if-absent on their keys); returns the rows added to each."""
    return _split(read_raw(spark, data_dir), lake)


def replay_silver(spark: SparkSession, lake: str) -> DataFrame:
    """Rebuild silver and the dead letters from stored bronze; returns the stored silver table."""
    _split(I.messages_from_bronze(spark.read.parquet(table(lake, "bronze"))), lake)
    return read_silver(spark, lake).select(*SILVER_SCHEMA.names)


def read_silver(spark: SparkSession, lake: str, since=None, until=None) -> DataFrame:
    """Stored silver rows with ``since <= event_ts < until``; only the dates in between are read."""
    return time_slice(spark.read.parquet(table(lake, "silver")), "event_ts", "event_date", since, until).drop("event_date")


def _before(as_of, minutes: float) -> datetime:
    return parse_instant(as_of) - timedelta(minutes=minutes)


def store_gold(gold: DataFrame, lake: str) -> int:
    return sinks.upsert_by_key(gold.withColumn("window_date", utc_date("window_start")), table(lake, "gold"),
                               ["window_start", "source", "key"], ["window_date"])


def upsert_gold(spark: SparkSession, lake: str) -> int:
    return store_gold(A.minute_aggregates(read_silver(spark, lake)), lake)


def upsert_batch_aggregates(spark: SparkSession, lake: str, as_of=DEFAULT_AS_OF, hours: float = 6.0) -> int:
    silver = read_silver(spark, lake, A.batch_window_start(as_of, hours), as_of)
    rows = A.batch_recompute(silver, as_of, hours).withColumn("window_date", utc_date("window_start"))
    return sinks.upsert_by_key(rows, table(lake, "batch_aggregates"), ["window_start", "source", "key"],
                               ["window_date"])


def append_dq_run(spark: SparkSession, lake: str, as_of=DEFAULT_AS_OF) -> int:
    rows = Q.dq_run(read_silver(spark, lake, _before(as_of, 5), as_of), as_of)
    return sinks.append_log(rows, table(lake, "dq_results"), ["run_id", "check_name"])


def append_evaluation(spark: SparkSession, lake: str, as_of=DEFAULT_AS_OF) -> int:
    alerts = _stored(spark, table(lake, "alerts"), ALERT_SCHEMA)
    rows = E.evaluation_runs(E.evaluate_detectors(read_silver(spark, lake, _before(as_of, 10), as_of), alerts, as_of), 10)
    return sinks.append_log(rows, table(lake, "evaluation_runs"), ["run_id"])


def insert_ewma_alerts(spark: SparkSession, lake: str, as_of=DEFAULT_AS_OF) -> int:
    alerts = _stored(spark, table(lake, "alerts"), ALERT_SCHEMA)
    rows = D.detect_ewma(read_silver(spark, lake, _before(as_of, 30), as_of), alerts, as_of)
    return sinks.insert_if_absent(rows, table(lake, "alerts"), ["alert_id"])


def insert_forest_alerts(spark: SparkSession, lake: str, as_of=DEFAULT_AS_OF) -> int:
    from ..operators.forest import detect_iforest

    alerts = _stored(spark, table(lake, "alerts"), ALERT_SCHEMA)
    rows = detect_iforest(read_silver(spark, lake, _before(as_of, 45), as_of), alerts, as_of)
    return sinks.insert_if_absent(rows, table(lake, "alerts"), ["alert_id"])


def store_comparison(rows: DataFrame, lake: str) -> int:
    return sinks.upsert_by_key(rows.withColumn("window_date", utc_date("window_start")), table(lake, "stream_batch_comparison"),
                               ["window_start", "source", "key"], ["window_date"])


def upsert_comparison(spark: SparkSession, lake: str, as_of=DEFAULT_AS_OF, hours: float = 6.0) -> int:
    """Compare the stored gold table with the stored batch aggregates over the last ``hours``."""
    def stored_side(name: str, schema) -> DataFrame:
        partitioned = StructType([*schema.fields, StructField("window_date", DateType())])
        return time_slice(_stored(spark, table(lake, name), partitioned), "window_start", "window_date",
                          A.batch_window_start(as_of, hours), as_of)

    dq = _stored(spark, table(lake, "dq_results"), DQ_SCHEMA)
    rows = R.reconcile_stored(stored_side("gold", GOLD_SCHEMA), stored_side("batch_aggregates", BATCH_AGGREGATE_SCHEMA), dq, as_of, hours)
    return store_comparison(rows, lake)


def append_pipeline_metrics(spark: SparkSession, lake: str, as_of=DEFAULT_AS_OF) -> int:
    alerts = _stored(spark, table(lake, "alerts"), ALERT_SCHEMA)
    dead = _stored(spark, table(lake, "dlq"), STORED_DLQ_SCHEMA)
    bronze = time_slice(spark.read.parquet(table(lake, "bronze")), "ingest_ts", "ingest_date", _before(as_of, 5))
    rows = pipeline_metrics(bronze, read_silver(spark, lake), dead, alerts, as_of)
    rows = rows.withColumn("labels_json", F.to_json("labels")).drop("labels")
    return sinks.append_log(rows, table(lake, "pipeline_metrics"), ["metric_ts", "metric_name"])
