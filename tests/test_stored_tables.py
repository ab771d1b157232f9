"""Passes over stored tables: what they compare, what they read, and when they run."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pulsewatch.operators import incidents as IN
from pulsewatch.plans import jobs, writers
from pulsewatch.streaming.monitors import MONITORS, start_monitor

W = datetime(2024, 5, 7, 23, 0)


def test_a_short_pass_reads_only_its_dates(spark, small_dir, tmp_path):
    writers.land_topic(spark, small_dir, str(tmp_path))
    every = writers.read_silver(spark, str(tmp_path))
    short = writers.read_silver(spark, str(tmp_path), W, W + timedelta(minutes=5))
    files = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in files(short).split("PartitionFilters: [")[1].split("]")[0]
    assert "event_date" not in files(every).split("PartitionFilters: [")[1].split("]")[0]


def test_monitors_fire_without_events_and_once_for_each_time(spark, small_dir, tmp_path):
    lake = str(tmp_path / "lake")
    writers.land_topic(spark, small_dir, lake)
    writers.upsert_gold(spark, lake)
    # The dead letters of a replay are written now, but their messages arrived in 2024.
    for attempt in range(2):
        for name in MONITORS:
            start_monitor(spark, name, lake, f"{tmp_path}/ck-{attempt}-{name}", lambda: W, {"availableNow": True}).awaitTermination()
    count = lambda name: spark.read.parquet(f"{lake}/{name}").count()
    assert count("pipeline_metrics") == 4 and count("evaluation_runs") == 6
    raw = spark.read.parquet(f"{lake}/dlq").where((F.col("message_ts") >= F.lit(W - timedelta(minutes=5))) & (F.col("message_ts") <= F.lit(W)))
    counted = spark.read.parquet(f"{lake}/pipeline_metrics").where("metric_name = 'dlq_events_5m'").first().metric_value
    assert counted == raw.count()


def test_incidents_open_after_five_quiet_minutes(spark):
    at = lambda seconds: W + timedelta(seconds=seconds)
    rows = [("K", at(s), f"e{s}", m) for s, m in ((0, "EWMA_Z"), (300, None), (600, "IFOR"), (900.000001, "IFOR"), (1000, "IFOR"))]
    alerts = spark.createDataFrame([("stock", k, ts, e, m, "spike", ts) for k, ts, e, m in rows],
                                   "source string, key string, event_ts timestamp, event_id string, method string, anomaly_type string, created_ts timestamp")
    got = [(r.started_ts, r.ended_ts, r.alerts, r.methods, r.confirmed) for r in IN.alert_incidents(alerts).orderBy("started_ts").collect()]
    assert got == [(at(0), at(600), 3, ["EWMA_Z", "IFOR"], True), (at(900.000001), at(1000), 2, ["IFOR"], False)]


def test_stored_comparison_of_a_data_folder(spark, small_dir, tmp_path):
    rows = jobs.reconcile_stored(spark, small_dir, lake=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/stream_batch_comparison").count() == rows.count() > 0


def test_history_is_rebuilt_once(spark, small_dir, tmp_path):
    lake = str(tmp_path)
    tables = ("bronze", "silver", "dlq", "gold", "dq_results", "alerts", "evaluation_runs")
    sizes = lambda: {name: spark.read.parquet(f"{lake}/{name}").count() for name in tables}
    report = jobs.rebuild_history(spark, small_dir, lake=lake).toPandas()
    first = sizes()
    assert all(first.values())
    jobs.rebuild_history(spark, small_dir, lake=lake)
    assert sizes() == first
    assert report["events"].sum() == first["silver"] and report["windows"].sum() == first["gold"]
    assert report["alerts"].sum() == spark.read.parquet(f"{lake}/alerts").where("method = 'EWMA_Z'").count()
    assert report["injected"].sum() == jobs.ground_truth(spark, small_dir).count()
    assert (report["caught"] <= report[["alerts", "injected"]].min(axis=1)).all()
