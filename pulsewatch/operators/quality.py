"""Data-quality grading of event windows and the views over stored DQ results.

Grading is one grouped aggregation per (window, source) computing every
check's failed-row count at once; the result row is then unpacked into one
row per check with ``inline``.  Windows come from a generated grid rather
than from the data, so a source with no rows in a window still gets its
``data_presence_last_5m`` warning.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (DQ_DUPLICATE_RATE, DQ_LATE_RATE, DQ_LATE_SECONDS, DQ_MAX_KEYS, DQ_NULL_RATE,
                      DQ_RANGE_RATE, SOURCES, SourceSpec)
from ..functions.ids import stable_uuid
from ..functions.timefn import MICROS_PER_SECOND, floor_ts, micros_between, parse_instant, ts_literal
from .ingest import kept_above_parse
from .latest import latest_per_key, top_ranked

CHECK_NULLS = "required_fields_not_null"
CHECK_DUPLICATES = "duplicate_event_id_rate"
CHECK_LATE = "late_events_over_30s_rate"
CHECK_KEYS = "unique_key_count_sanity"
CHECK_SUMMARY = "dq_overall_summary"
CHECK_PRESENCE = "data_presence_last_5m"

DQ_COLUMNS = ("run_id", "window_start", "window_end", "source", "check_name", "status", "total_rows",
              "failed_rows", "details_json", "created_ts")


def rate_status(failed: Column, total: Column, thresholds: tuple[float, float]) -> Column:
    """FAIL when failed/total reaches the fail bound, WARN at the warn bound, else PASS."""
    warn, fail = thresholds
    rate = failed / total
    return F.when(rate >= fail, "FAIL").when(rate >= warn, "WARN").otherwise("PASS")


def window_grid(spark: SparkSession, start, end, width_seconds: int,
                sources: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """Every (window_start, window_end, source) with window_start in [start, end).

    Generated from ``spark.range`` over windows times sources, so its size is
    set by the time span, not by the data.
    """
    start_dt, end_dt = parse_instant(start), parse_instant(end)
    n_windows = max(0, -(-int((end_dt - start_dt).total_seconds()) // width_seconds))
    names = F.array(*[F.lit(s.name) for s in sources])
    start_micros = int((start_dt - datetime(1970, 1, 1)) / timedelta(microseconds=1))
    width = width_seconds * MICROS_PER_SECOND
    grid = spark.range(n_windows * len(sources)).select(
        F.timestamp_micros(F.lit(start_micros) + (F.col("id") / len(sources)).cast("long") * width).alias("window_start"),
        F.element_at(names, (F.col("id") % len(sources) + 1).cast("int")).alias("source"),
    )
    return grid.withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(width)))


def _range_bad(sources: tuple[SourceSpec, ...]) -> Column:
    expr = None
    for s in sources:
        low = (F.col("value") < s.lower) if s.lower_inclusive else (F.col("value") <= s.lower)
        bad = (F.col("source") == s.name) & ~F.isnan("value") & (low | (F.col("value") > s.upper))
        expr = bad if expr is None else (expr | bad)
    return F.coalesce(expr, F.lit(False))


def grade_windows(rows: DataFrame, grid: DataFrame, sources: tuple[SourceSpec, ...] = SOURCES,
                  created_ts: Column | None = None) -> DataFrame:
    """The six DQ check rows per (window, source) with rows; one presence row otherwise.

    ``rows`` has ``window_start, source, event_id, event_ts, ingest_ts, key, value``;
    ``grid`` lists every (window_start, window_end, source) to grade.
    """
    late = F.coalesce(micros_between(F.col("ingest_ts"), F.col("event_ts")) > DQ_LATE_SECONDS * MICROS_PER_SECOND,
                      F.lit(False))
    nulls = (F.col("event_id").isNull() | F.col("event_ts").isNull() | F.col("key").isNull()
             | F.col("value").isNull() | F.isnan("value"))
    lateness = micros_between(F.col("ingest_ts"), F.col("event_ts")) / float(MICROS_PER_SECOND)
    stats = rows.groupBy("window_start", "source").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(nulls, F.lit(True))).alias("null_rows"),
        F.count_distinct(F.struct("event_id")).alias("distinct_ids"),
        F.count_if(late).alias("late_rows"),
        F.count_if(_range_bad(sources)).alias("range_rows"),
        F.count_distinct("key").alias("unique_keys"),
        F.percentile_approx(lateness, 0.95, 10000).alias("late_p95"),
    )
    g = grid.join(stats, ["window_start", "source"], "left")

    total = F.col("total_rows")
    dup_rows = total - F.col("distinct_ids")
    range_name = F.lit(None).cast("string")
    range_bounds_lo = F.lit(None).cast("double")
    range_bounds_hi = F.lit(None).cast("double")
    for s in sources:
        range_name = F.when(F.col("source") == s.name, F.lit(s.range_check)).otherwise(range_name)
        range_bounds_lo = F.when(F.col("source") == s.name, F.lit(s.lower)).otherwise(range_bounds_lo)
        range_bounds_hi = F.when(F.col("source") == s.name, F.lit(s.upper)).otherwise(range_bounds_hi)

    null_status = rate_status(F.col("null_rows"), total, DQ_NULL_RATE)
    dup_status = rate_status(dup_rows, total, DQ_DUPLICATE_RATE)
    late_status = rate_status(F.col("late_rows"), total, DQ_LATE_RATE)
    range_status = rate_status(F.col("range_rows"), total, DQ_RANGE_RATE)
    key_status = F.when(F.col("unique_keys") > DQ_MAX_KEYS, "WARN").otherwise("PASS")
    statuses = F.array(null_status, dup_status, late_status, range_status, key_status)
    g = g.withColumn("_st", statuses)
    st = F.col("_st")
    worst = (F.when(F.array_contains(st, "FAIL"), "FAIL").when(F.array_contains(st, "WARN"), "WARN")
             .otherwise("PASS"))
    score = F.aggregate(st, F.lit(0.0), lambda acc, x: acc + F.when(x == "PASS", 1.0).when(x == "WARN", 0.5)
                        .otherwise(0.0)) / 5.0

    def check(name, status, failed, details) -> Column:
        return F.struct(F.lit(name).cast("string").alias("check_name") if isinstance(name, str) else
                        name.alias("check_name"),
                        status.alias("status"), failed.cast("long").alias("failed_rows"),
                        F.to_json(details).alias("details_json"))

    def rate(x):
        return x / total

    six = F.array(
        check(CHECK_NULLS, st[0], F.col("null_rows"),
              F.struct(rate(F.col("null_rows")).alias("missing_rate"),
                       F.array(*[F.lit(c) for c in ("event_id", "event_ts", "key", "value")]).alias("required_cols"))),
        check(CHECK_DUPLICATES, st[1], dup_rows, F.struct(rate(dup_rows).alias("duplicate_rate"))),
        check(CHECK_LATE, st[2], F.col("late_rows"),
              F.struct(rate(F.col("late_rows")).alias("late_rate"),
                       F.lit(DQ_LATE_SECONDS).alias("threshold_seconds"),
                       F.col("late_p95").alias("lateness_p95_seconds"))),
        check(range_name, st[3], F.col("range_rows"),
              F.struct(range_bounds_lo.alias("min_allowed"), range_bounds_hi.alias("max_allowed"),
                       rate(F.col("range_rows")).alias("bad_rate"))),
        check(CHECK_KEYS, st[4], F.lit(0), F.struct(F.col("unique_keys").alias("unique_keys"),
                                                    F.lit(DQ_MAX_KEYS).alias("warn_if_gt"))),
        check(CHECK_SUMMARY, worst, F.lit(0),
              F.struct(F.round(score, 3).alias("overall_score_0_1"), F.round(score * 100, 1).alias("overall_score_0_100"),
                       F.aggregate(st, F.lit(0), lambda a, x: a + F.when(x == "PASS", 1).otherwise(0)).alias("pass"),
                       F.aggregate(st, F.lit(0), lambda a, x: a + F.when(x == "WARN", 1).otherwise(0)).alias("warn"),
                       F.aggregate(st, F.lit(0), lambda a, x: a + F.when(x == "FAIL", 1).otherwise(0)).alias("fail"))),
    )
    presence = F.array(check(CHECK_PRESENCE, F.lit("WARN"), F.lit(0),
                             F.struct(F.lit("no rows in window").alias("note"))))
    checks = F.when(total.isNull() | (total == 0), presence).otherwise(six)
    out = g.select("window_start", "window_end", "source", F.coalesce(total, F.lit(0)).cast("long").alias("total_rows"),
                   F.inline(checks))
    return out.select(
        stable_uuid(F.lit("dq"), F.col("source"), F.col("window_start"), F.col("window_end")).alias("run_id"),
        "window_start", "window_end", "source", "check_name", "status", "total_rows", "failed_rows",
        "details_json", (created_ts if created_ts is not None else F.current_timestamp()).alias("created_ts"),
    )


def dq_run(silver: DataFrame, as_of, window_minutes: int = 5,
           sources: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """One DQ pass over ``[as_of - window, as_of)`` of silver, per source."""
    spark = silver.sparkSession
    end = parse_instant(as_of)
    start = end - timedelta(minutes=window_minutes)
    rows = (silver.where((F.col("event_ts") >= ts_literal(start)) & (F.col("event_ts") < ts_literal(end)))
            .select(ts_literal(start).alias("window_start"), "source", "event_id", "event_ts", "ingest_ts", "key", "value"))
    names = spark.createDataFrame([(s.name,) for s in sources], "source string")
    grid = names.select(ts_literal(start).alias("window_start"), ts_literal(end).alias("window_end"), "source")
    return grade_windows(rows, grid, sources)


def dq_backfill(silver: DataFrame, start, as_of, window_minutes: int = 5,
                sources: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """DQ checks for every epoch-aligned window from ``start`` up to ``as_of`` on event time."""
    spark = silver.sparkSession
    width = window_minutes * 60
    rows = (silver.where((F.col("event_ts") >= ts_literal(start)) & (F.col("event_ts") < ts_literal(as_of)))
            .select(floor_ts(F.col("event_ts"), width).alias("window_start"), "source", "event_id", "event_ts",
                    "ingest_ts", "key", "value"))
    return grade_windows(rows, window_grid(spark, start, as_of, width, sources), sources)


def dq_prevalidation(parsed: DataFrame, start, as_of, window_minutes: int = 5,
                     sources: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """DQ checks over messages before validation, per source and arrival window.

    ``parsed`` is :func:`pulsewatch.operators.ingest.parse_messages` output;
    rows are distinct messages whose source is one of ``sources``.
    """
    spark = parsed.sparkSession
    width = window_minutes * 60
    names = [s.name for s in sources]
    rows = (parsed.where(kept_above_parse(F.col("env_source").isin(names)))
            .dropDuplicates(["topic", "partition", "offset"])
            .where((F.col("timestamp") >= ts_literal(start)) & (F.col("timestamp") < ts_literal(as_of)))
            .select(floor_ts(F.col("timestamp"), width).alias("window_start"), F.col("env_source").alias("source"),
                    F.col("env_event_id").alias("event_id"), "event_ts", F.col("timestamp").alias("ingest_ts"),
                    F.col("pre_key").alias("key"), F.col("pre_value").alias("value")))
    return grade_windows(rows, window_grid(spark, start, as_of, width, sources), sources)


# Views over the stored DQ results.

def status_score():
    """PASS 1, WARN 0.5, anything else (FAIL, lower case, ERROR) 0."""
    return F.when(F.col("status") == "PASS", 1.0).when(F.col("status") == "WARN", 0.5).otherwise(0.0)


def dq_latest(dq: DataFrame) -> DataFrame:
    """Latest result per (source, check_name), ties to the greater run id, ordered by source and check."""
    latest = latest_per_key(
        dq.select("source", "check_name", "status", "total_rows", "failed_rows", "details_json", "created_ts", "run_id"),
        ["source", "check_name"], ["created_ts", "run_id"])
    return latest.select("source", "check_name", "status", "total_rows", "failed_rows", "details_json",
                         "created_ts").orderBy("source", "check_name")


def dq_latest_scored(dq: DataFrame) -> DataFrame:
    """Latest result per (source, check_name) with PASS 1, WARN 0.5 and anything else 0."""
    latest = latest_per_key(
        dq.select("source", "check_name", "status", "total_rows", "failed_rows", "details_json", "created_ts", "run_id"),
        ["source", "check_name"], ["created_ts", "run_id"])
    return latest.select("source", "check_name", "status", "total_rows", "failed_rows", "details_json",
                         "created_ts", status_score().alias("score"))


def dq_source_health(scored: DataFrame) -> DataFrame:
    """Health 0-100 from the mean check score, with counts per status and last run time."""
    return scored.groupBy("source").agg(
        F.round(F.avg("score") * 100).cast("int").alias("health_score_0_100"),
        F.count_if(F.col("status") == "PASS").cast("int").alias("pass_checks"),
        F.count_if(F.col("status") == "WARN").cast("int").alias("warn_checks"),
        F.count_if(F.col("status") == "FAIL").cast("int").alias("fail_checks"),
        F.max("created_ts").alias("last_run_ts"),
    )


def dq_status_pivot(dq: DataFrame) -> DataFrame:
    """Latest lateness and duplicate statuses per source, side by side."""
    wanted = dq.where(F.col("check_name").isin(CHECK_LATE, CHECK_DUPLICATES)).select(
        "source", "check_name", "status", "created_ts", "run_id")
    latest = latest_per_key(wanted, ["source", "check_name"], ["created_ts", "run_id"])
    return latest.groupBy("source").agg(
        F.max(F.when(F.col("check_name") == CHECK_LATE, F.col("status"))).alias("dq_late_status"),
        F.max(F.when(F.col("check_name") == CHECK_DUPLICATES, F.col("status"))).alias("dq_dup_status"),
        F.max("created_ts").alias("dq_last_ts"),
    )


def dq_open_issues(scored: DataFrame, limit: int = 50) -> DataFrame:
    """The newest failing or warning latest checks."""
    issues = scored.where(F.col("status").isin("FAIL", "WARN"))
    top = top_ranked(issues, [F.col("created_ts").desc(), F.col("source"), F.col("check_name")], limit)
    return top.select("rank", "source", "check_name", "status", "total_rows", "failed_rows", "created_ts")


def dq_recent_results(dq: DataFrame, limit: int = 100) -> DataFrame:
    """The newest stored result rows, identical repeats counted once."""
    distinct = dq.select("run_id", "source", "check_name", "status", "total_rows", "failed_rows",
                         "created_ts").dropDuplicates(["run_id", "check_name"])
    top = top_ranked(distinct, [F.col("created_ts").desc(), F.col("run_id"), F.col("check_name")], limit)
    return top.select("rank", "source", "check_name", "status", "total_rows", "failed_rows", "created_ts")
