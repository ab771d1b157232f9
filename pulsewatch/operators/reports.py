"""Report queries over the stored logs and the gold table.

Each report is a filter on a time range, then a sort with a limit (planned
as per-task top-k and one small merge), a grouped count, or a pivot over a
fixed list of columns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DETECTOR_METHODS, METHOD_EWMA, METHOD_IFOREST
from ..functions.timefn import parse_instant, ts_literal
from .latest import latest_per_key, top_ranked


def _since(col: str, as_of, minutes: float, upper_inclusive: bool = True):
    end = parse_instant(as_of)
    start = end - timedelta(minutes=minutes)
    upper = (F.col(col) <= ts_literal(end)) if upper_inclusive else (F.col(col) < ts_literal(end))
    return (F.col(col) >= ts_literal(start)) & upper


# Alerts

def alert_search(alerts: DataFrame, min_score: float | None = None, source: str | None = None,
                 method: str | None = None, limit: int = 100) -> DataFrame:
    """Newest alerts, optionally with a minimum score, a source and a method."""
    rows = alerts
    if min_score is not None:
        rows = rows.where(F.col("score") >= F.lit(float(min_score)))
    if source is not None:
        rows = rows.where(F.col("source") == F.lit(source))
    if method is not None:
        rows = rows.where(F.col("method") == F.lit(method))
    top = top_ranked(rows, [F.col("created_ts").desc(), F.col("alert_id")], limit)
    return top.select("rank", "alert_id", "created_ts", "source", "key", "method", "model_version", "metric_name",
                      "anomaly_type", "score", "actual_value", "expected_value", "event_ts", "details_json")


def alert_explanations(alerts: DataFrame) -> DataFrame:
    """One row per text reason in each alert's ``explanation`` array, with its position."""
    v = F.try_parse_json(F.col("details_json"))
    arr = F.expr("CASE WHEN schema_of_variant(try_variant_get(_v, '$.explanation', 'variant')) LIKE 'ARRAY%' "
                 "THEN try_variant_get(_v, '$.explanation', 'array<variant>') END")
    rows = alerts.select("alert_id", v.alias("_v")).select("alert_id", arr.alias("_a"))
    rows = rows.select("alert_id", F.posexplode("_a").alias("position", "_e"))
    return (rows.where(F.expr("to_json(_e) LIKE '\"%'"))
            .select("alert_id", F.col("position").cast("int"),
                    F.expr("try_variant_get(_e, '$', 'string')").alias("reason")))


def json_number(json_col: str, path: str):
    """A numeric JSON field as DOUBLE; NULL when absent, null, unreadable or not a number."""
    f = f"try_variant_get(try_parse_json({json_col}), '{path}', 'variant')"
    return F.expr(f"CASE WHEN to_json({f}) RLIKE '^-?[0-9]' THEN try_variant_get({f}, '$', 'double') END")


def alert_scores(searched: DataFrame) -> DataFrame:
    """Score and details severity of each alert (severity NULL when not numeric)."""
    return searched.select("alert_id", "score", json_number("details_json", "$.severity_score").alias("severity"))


def alert_rate(alerts: DataFrame, as_of, minutes: int = 60, by: str = "method") -> DataFrame:
    """Alerts per minute of creation over the last ``minutes``, by method or source."""
    rows = alerts.where(_since("created_ts", as_of, minutes))
    return (rows.groupBy(F.date_trunc("minute", "created_ts").alias("minute_bucket"),
                         F.col(by).alias("group_value"))
            .agg(F.count(F.lit(1)).alias("alert_count")))


def alert_rate_wide(alerts: DataFrame, as_of, minutes: int = 60,
                    methods: tuple[str, ...] = (METHOD_EWMA, METHOD_IFOREST)) -> DataFrame:
    """Per-minute counts with one column per method and one for null methods, zeros filled."""
    rows = alerts.where(_since("created_ts", as_of, minutes))
    cols = [F.count_if(F.col("method") == m).alias(m) for m in methods]
    cols.append(F.count_if(F.col("method").isNull()).alias("null_method"))
    return rows.groupBy(F.date_trunc("minute", "created_ts").alias("minute_bucket")).agg(*cols)


def alert_rate_total(alerts: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    rows = alerts.where(_since("created_ts", as_of, minutes))
    return (rows.groupBy(F.date_trunc("minute", "created_ts").alias("minute_bucket"))
            .agg(F.count(F.lit(1)).alias("alert_count")))


def alert_counts(alerts: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    rows = alerts.where(_since("created_ts", as_of, minutes))
    return rows.groupBy("source", "anomaly_type").agg(F.count(F.lit(1)).alias("cnt"))


def alert_severity(alerts: DataFrame, method: str = METHOD_IFOREST) -> DataFrame:
    """Severity (2 x score clamped to [0, 1]) and direction from the details' delta."""
    rows = alerts.where(F.col("method") == method)
    delta = json_number("details_json", "$.feature_preview.delta")
    return rows.select(
        "alert_id", "score", delta.alias("delta"),
        F.when(F.col("score").isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score") * 2.0)))
        .alias("severity"),
    ).withColumn("anomaly_type", F.when(F.col("delta") > 0, "spike").otherwise("drop"))


# Evaluation runs and metrics

def evaluation_recent(runs: DataFrame, as_of, hours: float = 2.0, limit: int = 300) -> DataFrame:
    rows = runs.where(_since("created_ts", as_of, hours * 60))
    top = top_ranked(rows, [F.col("created_ts").desc(), F.col("run_id")], limit)
    return top.select("rank", "run_id", "created_ts", "source", "method", "eps", "latency_p50_seconds",
                      "latency_p95_seconds", "tp", "fp", "fn", "precision", "recall", "f1", "details_json")


def evaluation_latest(runs: DataFrame) -> DataFrame:
    """Latest run per (source, method); a null method is its own group."""
    cols = ["source", "method", "run_id", "eps", "latency_p50_seconds", "latency_p95_seconds", "tp", "fp", "fn",
            "precision", "recall", "f1", "created_ts", "details_json"]
    latest = latest_per_key(runs.select(*cols), ["source", "method"], ["created_ts", "run_id"])
    return latest.select(*cols)


EVALUATION_METRICS = (
    ("f1", "f1"), ("precision", "precision"), ("recall", "recall"), ("alerts", None),
    ("latency_p50", "latency_p50_seconds"), ("latency_p95", "latency_p95_seconds"),
)


def evaluation_matrix(latest: DataFrame, methods: tuple[str, ...] = DETECTOR_METHODS) -> DataFrame:
    """Source x method matrices of the latest results, one row per (source, metric)."""
    rows = latest.where(F.col("method").isin(*methods))
    alerts_value = json_number("details_json", "$.pred_alert_count")
    metric_structs = [
        F.struct(F.lit(name).alias("metric"),
                 (alerts_value if col is None else F.col(col).cast("double")).alias("value"))
        for name, col in EVALUATION_METRICS
    ]
    long = rows.select("source", "method", F.inline(F.array(*metric_structs)))
    return (long.groupBy("source", "metric")
            .agg(*[F.max(F.when(F.col("method") == m, F.col("value"))).alias(m) for m in methods]))


def metrics_recent(metrics: DataFrame, as_of, minutes: int = 30, limit: int = 200) -> DataFrame:
    rows = metrics.where(_since("metric_ts", as_of, minutes))
    top = top_ranked(rows, [F.col("metric_ts").desc(), F.col("metric_name")], limit)
    return top.select("rank", "metric_ts", "metric_name", "metric_value", "labels_json")


def dlq_recent(dead: DataFrame, limit: int = 50) -> DataFrame:
    """Newest rejects by message time, then partition ascending and offset descending."""
    order = [F.col("message_ts").desc(), F.col("kafka_partition"), F.col("kafka_offset").desc()]
    top = top_ranked(dead, order, limit)
    return top.select("rank", "message_ts", "event_id", "source", "error_type", "error_message", "kafka_topic",
                      "kafka_partition", "kafka_offset")


# Gold table reports

def kpi_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame, as_of) -> DataFrame:
    """Bronze and silver rows ingested in the last 5 minutes; gold windows in the last hour."""
    parts = [
        bronze.where(_since("ingest_ts", as_of, 5)).select(F.lit("bronze_5m").alias("name")),
        silver.where(_since("ingest_ts", as_of, 5)).select(F.lit("silver_5m").alias("name")),
        gold.where(_since("window_start", as_of, 60)).select(F.lit("gold_60m").alias("name")),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return tagged.agg(*[F.count_if(F.col("name") == n).alias(n) for n in ("bronze_5m", "silver_5m", "gold_60m")])


def recent_aggregates(gold: DataFrame, as_of, minutes: int = 15, limit: int = 200) -> DataFrame:
    rows = gold.where(_since("window_start", as_of, minutes))
    top = top_ranked(rows, [F.col("window_start").desc(), F.col("source"), F.col("key")], limit)
    return top.select("rank", "window_start", "source", "key", "count", "avg_value", "min_value", "max_value")


def key_series(gold: DataFrame, as_of, source: str, key: str, minutes: int = 60, tail: int = 20) -> DataFrame:
    """One series' windows in time order, flagging the last ``tail`` windows."""
    rows = gold.where((F.col("source") == source) & (F.col("key") == key) & _since("window_start", as_of, minutes))
    w = Window.orderBy(F.col("window_start").desc())
    return (rows.select("window_start", "count", "avg_value", "min_value", "max_value")
            .withColumn("in_tail", F.row_number().over(w) <= tail)
            .orderBy("window_start"))
