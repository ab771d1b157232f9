"""Reports over a handful of rows made up for the test, with results worked out by hand."""

from datetime import datetime, timedelta
from pulsewatch.operators import reports as V

NOW = datetime(2024, 5, 8)
ago = lambda **since: NOW - timedelta(**since)


def _alerts(spark):
    rows = [("a1", "stock", "EWMA_Z", "spike", 3.1, ago(minutes=1), '{"explanation": ["up", 5, "far"], "severity_score": 0.4}'),
            ("a2", "stock", "IFOR", "drop", 0.2, ago(minutes=1, seconds=20), '{"explanation": "one text", "severity_score": "high", "feature_preview": {"delta": -2}}'),
            ("a3", "social", None, "spike", 0.7, ago(minutes=60), "{}"),
            ("a4", "social", "IFOR", "spike", 0.9, ago(minutes=61), '{"feature_preview": {"delta": 3.5}}')]
    cols = "alert_id string, source string, method string, anomaly_type string, score double, created_ts timestamp, details_json string"
    return spark.createDataFrame([(*r, "K", "v1", "price", 1.0, None, r[5]) for r in rows],
                                 f"{cols}, key string, model_version string, metric_name string, actual_value double, expected_value double, event_ts timestamp")


def _set(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_alert_search(spark):
    assert _set(V.alert_search(_alerts(spark)), "rank", "alert_id") == {(1, "a1"), (2, "a2"), (3, "a3"), (4, "a4")}
    assert _set(V.alert_search(_alerts(spark), min_score=0.5, source="social"), "rank", "alert_id") == {(1, "a3"), (2, "a4")}
    assert _set(V.alert_search(_alerts(spark), method="IFOR", limit=1), "alert_id") == {("a2",)}


def test_alert_details(spark):
    assert _set(V.alert_explanations(_alerts(spark)), "alert_id", "position", "reason") == {("a1", 0, "up"), ("a1", 2, "far")}
    assert _set(V.alert_scores(_alerts(spark)), "alert_id", "severity") == {("a1", 0.4), ("a2", None), ("a3", None), ("a4", None)}
    assert _set(V.alert_severity(_alerts(spark)), "alert_id", "severity", "anomaly_type") == {("a2", 0.4, "drop"), ("a4", 1.0, "spike")}


def test_alert_rates(spark):
    """The last hour holds its first instant, not the minute before it."""
    last, before, hour = ago(minutes=1), ago(minutes=2), ago(minutes=60)
    assert _set(V.alert_rate_total(_alerts(spark), NOW), "minute_bucket", "alert_count") == {(last, 1), (before, 1), (hour, 1)}
    assert _set(V.alert_rate(_alerts(spark), NOW), "minute_bucket", "group_value", "alert_count") == {(last, "EWMA_Z", 1), (before, "IFOR", 1), (hour, None, 1)}
    assert _set(V.alert_rate_wide(_alerts(spark), NOW), "*") == {(last, 1, 0, 0), (before, 0, 1, 0), (hour, 0, 0, 1)}
    assert _set(V.alert_counts(_alerts(spark), NOW), "*") == {("stock", "spike", 1), ("stock", "drop", 1), ("social", "spike", 1)}


def test_evaluation_reports(spark):
    rows = [("r1", "stock", "IFOR", 0.1, ago(hours=3), '{"pred_alert_count": 9}'), ("r2", "stock", "IFOR", 0.5, ago(hours=1), '{"pred_alert_count": 4}'),
            ("r3", "stock", None, 0.9, ago(hours=1), "{}"), ("r4", "social", "ALL", None, ago(minutes=5), "{}")]
    runs = spark.createDataFrame([(*r, 1.0, 2.0, 3.0, 1, 2, 3, 0.25, 0.5) for r in rows],
                                 "run_id string, source string, method string, f1 double, created_ts timestamp, details_json string, eps double, latency_p50_seconds double, "
                                 "latency_p95_seconds double, tp long, fp long, fn long, precision double, recall double")
    assert _set(V.evaluation_recent(runs, NOW), "rank", "run_id") == {(1, "r4"), (2, "r2"), (3, "r3")}
    latest = V.evaluation_latest(runs)
    assert _set(latest, "source", "method", "run_id") == {("stock", "IFOR", "r2"), ("stock", None, "r3"), ("social", "ALL", "r4")}
    matrix = {(r.source, r.metric): (r.EWMA_Z, r.IFOR, r.ALL) for r in V.evaluation_matrix(latest).collect()}
    assert matrix["stock", "f1"] == (None, 0.5, None) and matrix["stock", "alerts"] == (None, 4.0, None)
    assert matrix["social", "latency_p95"] == (None, None, 3.0) and len(matrix) == 12


def test_health_reports(spark):
    metrics = spark.createDataFrame([(ago(minutes=m), n, 1.0, "{}") for m, n in ((0, "b"), (0, "a"), (30, "a"), (31, "a"))],
                                    "metric_ts timestamp, metric_name string, metric_value double, labels_json string")
    assert _set(V.metrics_recent(metrics, NOW), "rank", "metric_ts", "metric_name") == {(1, NOW, "a"), (2, NOW, "b"), (3, ago(minutes=30), "a")}
    dead = spark.createDataFrame([(ago(minutes=m), p, o) for m, p, o in ((1, 1, 5), (1, 0, 5), (1, 0, 6), (2, 0, 9))],
                                 "message_ts timestamp, kafka_partition int, kafka_offset long")
    dead = dead.selectExpr("*", *(f"'x' as {c}" for c in ("event_id", "source", "error_type", "error_message", "kafka_topic")))
    assert _set(V.dlq_recent(dead, 3), "rank", "kafka_partition", "kafka_offset") == {(1, 0, 6), (2, 0, 5), (3, 1, 5)}


def test_overview_reports(spark):
    gold = spark.createDataFrame([(ago(minutes=m), s, k, m, 1.0, 1.0, 1.0) for m, s, k in ((1, "stock", "K"), (2, "stock", "K"), (2, "social", "K"), (15, "stock", "J"), (61, "stock", "K"))],
                                 "window_start timestamp, source string, key string, count long, avg_value double, min_value double, max_value double")
    rows = lambda *minutes: spark.createDataFrame([(ago(minutes=m),) for m in minutes], "ingest_ts timestamp")
    assert _set(V.kpi_counts(rows(0, 5, 6), rows(1), gold, NOW), "*") == {(2, 1, 4)}
    assert _set(V.recent_aggregates(gold, NOW), "rank", "source", "key", "count") == {(1, "stock", "K", 1), (2, "social", "K", 2), (3, "stock", "K", 2), (4, "stock", "J", 15)}
    assert [(r["count"], r.in_tail) for r in V.key_series(gold, NOW, "stock", "K", tail=1).collect()] == [(2, False), (1, True)]
