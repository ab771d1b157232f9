import json
from datetime import datetime, timedelta

from pulsewatch.operators import quality as Q
from pulsewatch.plans import jobs

AS_OF = datetime(2024, 1, 1, 1, 0, 0)


def rows(spark, n, late=0, source="social", lag_seconds=31, values=None):
    out = []
    for i in range(n):
        ts = AS_OF - timedelta(minutes=4) + timedelta(seconds=i)
        lag = lag_seconds if i < late else 1
        v = values[i] if values else 10.0
        out.append((f"e{i}", source, ts, f"k{i % 3}", v, "{}", ts + timedelta(seconds=lag)))
    return spark.createDataFrame(out, "event_id string, source string, event_ts timestamp, key string, value double, "
                                      "attributes_json string, ingest_ts timestamp")


def checks(df):
    return {(r.source, r.check_name): r for r in df.collect()}


def test_late_boundaries(spark):
    got = [checks(Q.dq_run(rows(spark, 100, late=k), AS_OF))[("social", Q.CHECK_LATE)].status for k in (1, 2, 10)]
    assert got == ["PASS", "WARN", "FAIL"]
    exactly = checks(Q.dq_run(rows(spark, 100, late=50, lag_seconds=30), AS_OF))[("social", Q.CHECK_LATE)]
    assert exactly.failed_rows == 0


def test_empty_source_presence_row(spark):
    got = checks(Q.dq_run(rows(spark, 10), AS_OF))
    assert got[("stock", Q.CHECK_PRESENCE)].status == "WARN"
    assert got[("stock", Q.CHECK_PRESENCE)].total_rows == 0
    assert [k for k in got if k[0] == "stock"] == [("stock", Q.CHECK_PRESENCE)]
    assert len([k for k in got if k[0] == "social"]) == 6


def test_range_and_nan(spark):
    vals = [-1.0, 0.0, 100000.0, 100001.0, float("nan")] + [5.0] * 995
    got = checks(Q.dq_run(rows(spark, 1000, values=vals), AS_OF))
    assert got[("social", "social_mentions_range")].failed_rows == 2
    assert got[("social", Q.CHECK_NULLS)].failed_rows == 1


def test_summary_and_health(spark):
    df = spark.createDataFrame(
        [("r1", "stock", c, s, datetime(2024, 1, 1, 0, 0, i)) for i, (c, s) in enumerate(
            [("a", "PASS"), ("b", "PASS"), ("c", "PASS"), ("d", "PASS"), ("e", "WARN"),
             (Q.CHECK_SUMMARY, "WARN")])],
        "run_id string, source string, check_name string, status string, created_ts timestamp")
    full = df.selectExpr("*", "0L AS total_rows", "0L AS failed_rows", "'{}' AS details_json")
    health = Q.dq_source_health(Q.dq_latest_scored(full)).first()
    assert health.health_score_0_100 == 83 and health.pass_checks == 4 and health.warn_checks == 2


def test_summary_row(spark):
    got = checks(Q.dq_run(rows(spark, 100, late=2), AS_OF))
    summary = got[("social", Q.CHECK_SUMMARY)]
    assert summary.status == "WARN"
    assert json.loads(summary.details_json)["overall_score_0_100"] == 90.0


def test_backfill_grid_complete(spark, small_dir):
    df = jobs.dq_backfill(spark, small_dir)
    per = df.groupBy("window_start", "source").count().collect()
    assert len(per) == 2 * 576
    assert {r["count"] for r in per} <= {1, 6}


def test_duplicates_counted_before_validation(spark, small_dir):
    df = jobs.dq_prevalidation(spark, small_dir)
    dup = df.where(f"check_name = '{Q.CHECK_DUPLICATES}'").agg({"failed_rows": "sum"}).first()[0]
    assert dup > 0
