"""Detector evaluation: labelled anomalies against stored alert predictions.

Truth and predictions are both turned into ``(window, source, method,
event_id)`` rows and fully outer-joined once; tp, fp and fn are conditional
counts of that join, so every window, source and method is scored in one
plan.  Throughput and latency come from one aggregation of silver.  A
generated grid of windows x sources x methods guarantees a row even where
there is no data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DETECTOR_METHODS, METHOD_ALL, SOURCES, SourceSpec
from ..functions.ids import stable_uuid
from ..functions.timefn import MICROS_PER_SECOND, floor_ts, micros_between, parse_instant, ts_literal
from . import series as S
from .quality import window_grid
from .quantiles import exact_quantiles
from .rollup import LATENCY_QUANTILES


def _is_injected() -> Column:
    return F.coalesce(F.expr("to_json(try_variant_get(try_parse_json(attributes_json), '$.injected_anomaly', 'variant')) = 'true'"), F.lit(False))


def ground_truth(silver: DataFrame) -> DataFrame:
    """Distinct event ids whose attributes hold ``injected_anomaly`` equal to JSON true."""
    kind = F.expr("try_variant_get(try_parse_json(attributes_json), '$.injected_anomaly_type', 'string')")
    labelled = silver.where(_is_injected()).select("event_id", "source", kind.alias("injected_anomaly_type"), "event_ts")
    return labelled


def safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def f1(p: Column, r: Column) -> Column:
    return F.when(p.isNotNull() & r.isNotNull() & ((p + r) != 0), 2 * p * r / (p + r))


def _predictions(alerts: DataFrame, methods: tuple[str, ...]) -> DataFrame:
    """(source, method, event_id, event_ts) of alerts, with ALL covering every method."""
    rows = alerts.where(F.col("event_id").isNotNull()).select("source", "method", "event_id", "event_ts")
    tagged = rows.select("source", "event_id", "event_ts",
                         F.explode(F.array_compact(F.array(
                             F.when(F.col("method").isin(*[m for m in methods if m != METHOD_ALL]), F.col("method")),
                             F.lit(METHOD_ALL)))).alias("method"))
    return tagged.where(F.col("method").isin(*methods))


def confusion(truth: DataFrame, pred: DataFrame, keys: list[str]) -> DataFrame:
    """tp, fp, fn, truth and prediction counts per ``keys`` from distinct id sets."""
    t = truth.select(*keys, "event_id").distinct().withColumn("_t", F.lit(True))
    p = pred.select(*keys, "event_id").distinct().withColumn("_p", F.lit(True))
    joined = t.join(p, [*keys, "event_id"], "full")
    both = F.col("_t").isNotNull() & F.col("_p").isNotNull()
    return joined.groupBy(*keys).agg(
        F.count_if(F.col("_t").isNotNull()).alias("gt_injected_count"),
        F.count_if(F.col("_p").isNotNull()).alias("pred_alert_count"),
        F.count_if(both).alias("tp"),
        F.count_if(F.col("_p").isNotNull() & F.col("_t").isNull()).alias("fp"),
        F.count_if(F.col("_t").isNotNull() & F.col("_p").isNull()).alias("fn"),
    )


def _with_ratios(df: DataFrame) -> DataFrame:
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (df.withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", f1(F.col("precision"), F.col("recall"))))


def _method_grid(grid: DataFrame, methods: tuple[str, ...]) -> DataFrame:
    return grid.select("*", F.explode(F.array(*[F.lit(m) for m in methods])).alias("method"))


def _volume(rows: DataFrame, group_cols) -> DataFrame:
    """Rows (``throughput_events``) and exact latency quantiles per group."""
    lat = rows.withColumn("latency_us", micros_between(F.col("ingest_ts"), F.col("event_ts")))
    return (exact_quantiles(lat, group_cols, "latency_us", LATENCY_QUANTILES, MICROS_PER_SECOND)
            .withColumnRenamed("n_rows", "throughput_events").drop("n_values"))


def evaluate_windows(silver: DataFrame, alerts: DataFrame, start, end, window_minutes: int,
                     sources: tuple[SourceSpec, ...] = SOURCES,
                     methods: tuple[str, ...] = DETECTOR_METHODS) -> DataFrame:
    """Scores for every window of ``window_minutes`` from ``start`` up to ``end``, per source and method."""
    spark = silver.sparkSession
    width = window_minutes * 60
    lo, hi = parse_instant(start), parse_instant(end)
    in_range = (F.col("event_ts") >= ts_literal(lo)) & (F.col("event_ts") < ts_literal(hi))

    def windowed(df: DataFrame) -> DataFrame:
        return df.where(in_range).withColumn("window_start", floor_ts(F.col("event_ts"), width))

    rows = windowed(silver.select("source", "event_ts", "ingest_ts"))
    volume = _volume(rows, ["window_start", "source"])
    truth = windowed(ground_truth(silver)).select("window_start", "source", "event_id")
    truth = truth.select("*", F.explode(F.array(*[F.lit(m) for m in methods])).alias("method"))
    pred = windowed(_predictions(alerts, methods)).select("window_start", "source", "method", "event_id")
    counts = confusion(truth, pred, ["window_start", "source", "method"])

    grid = _method_grid(window_grid(spark, lo, hi, width, sources), methods)
    out = (grid.join(volume, ["window_start", "source"], "left")
           .join(counts, ["window_start", "source", "method"], "left"))
    zero = F.lit(0).cast("long")
    out = out.select(
        "window_start", "window_end", "source", "method",
        F.coalesce(F.col("throughput_events"), zero).alias("throughput_events"),
        (F.coalesce(F.col("throughput_events"), zero) / F.lit(float(width))).alias("eps"),
        "latency_p50_seconds", "latency_p95_seconds",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("gt_injected_count", "pred_alert_count", "tp", "fp", "fn")],
    )
    return _with_ratios(out)


def evaluate_detectors(silver: DataFrame, alerts: DataFrame, as_of, minutes: int = 10,
                       sources: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """One evaluation pass over ``[as_of - minutes, as_of)``: six rows for two sources x three methods."""
    end = parse_instant(as_of)
    start = end - timedelta(minutes=minutes)
    spark = silver.sparkSession
    lo, hi = start, end
    in_range = (F.col("event_ts") >= ts_literal(lo)) & (F.col("event_ts") < ts_literal(hi))
    rows = silver.where(in_range).select("source", "event_ts", "ingest_ts")
    volume = _volume(rows, ["source"])
    truth = ground_truth(silver).where(in_range).select("source", "event_id")
    truth = truth.select("*", F.explode(F.array(*[F.lit(m) for m in DETECTOR_METHODS])).alias("method"))
    pred = _predictions(alerts, DETECTOR_METHODS).where(in_range).select("source", "method", "event_id")
    counts = confusion(truth, pred, ["source", "method"])
    grid = spark.createDataFrame([(s.name, m) for s in sources for m in DETECTOR_METHODS], "source string, method string")
    out = grid.join(volume, ["source"], "left").join(counts, ["source", "method"], "left")
    zero = F.lit(0).cast("long")
    secs = float(minutes * 60)
    out = out.select(
        ts_literal(lo).alias("window_start"), ts_literal(hi).alias("window_end"), "source", "method",
        F.coalesce(F.col("throughput_events"), zero).alias("throughput_events"),
        (F.coalesce(F.col("throughput_events"), zero) / F.lit(secs)).alias("eps"),
        "latency_p50_seconds", "latency_p95_seconds",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("gt_injected_count", "pred_alert_count", "tp", "fp", "fn")],
    )
    return _with_ratios(out)


def confusion_counts(silver: DataFrame, alerts: DataFrame, sources: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """Whole-history scorecard per source and method."""
    spark = silver.sparkSession
    truth = ground_truth(silver).select("source", "event_id")
    truth = truth.select("*", F.explode(F.array(*[F.lit(m) for m in DETECTOR_METHODS])).alias("method"))
    pred = _predictions(alerts, DETECTOR_METHODS).select("source", "method", "event_id")
    counts = confusion(truth, pred, ["source", "method"])
    grid = spark.createDataFrame([(s.name, m) for s in sources for m in DETECTOR_METHODS], "source string, method string")
    zero = F.lit(0).cast("long")
    out = grid.join(counts, ["source", "method"], "left").select(
        "source", "method",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("gt_injected_count", "pred_alert_count", "tp", "fp", "fn")])
    return _with_ratios(out)


def evaluation_runs(scores: DataFrame, window_minutes: int, match_method: str = "event_id") -> DataFrame:
    """Evaluation rows in the stored log's shape, with a deterministic run id and details."""
    details = F.to_json(F.struct(
        F.lit(window_minutes).alias("window_minutes"), F.lit(match_method).alias("match_method"),
        F.col("gt_injected_count"), F.col("pred_alert_count"), F.col("method"),
        F.lit(None).cast("string").alias("notes")))
    return scores.select(
        stable_uuid(F.lit("eval"), F.col("source"), F.col("method"), F.col("window_start"), F.col("window_end")).alias("run_id"),
        "window_start", "window_end", "source", "throughput_events", "eps", "latency_p50_seconds",
        "latency_p95_seconds", "tp", "fp", "fn", "precision", "recall", "f1",
        F.current_timestamp().alias("created_ts"), details.alias("details_json"), "method")


def tune_ewma_threshold(silver: DataFrame, lowest: float = 2.0, step: float = 0.5, steps: int = 21, from_point: int = 30,
                        sources: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """Score every threshold for the prior z-score against the labels, and mark the best of each source.

    All thresholds come from one pass: rows are counted by the highest threshold that they reach, and sums over the higher
    ones give the flagged rows of each. A row without a z-score, or before a series' 30th point, is never flagged.
    """
    spark = silver.sparkSession
    scored = S.ewma_scores(silver.withColumn("truth", _is_injected()), keep=("truth",))
    z = F.when(F.col("point_index") >= from_point, F.abs("prior_z"))
    reached = F.when(z >= lowest, F.least(F.floor((z - lowest) / step), F.lit(steps - 1))).otherwise(-1).cast("int")
    counts = scored.groupBy("source", reached.alias("reached")).agg(F.count_if("truth").alias("hits"), F.count_if(~F.col("truth")).alias("misses"))
    grid = spark.createDataFrame([(s.name, k) for s in sources for k in range(steps)], "source string, k int")
    at_least = lambda c: F.coalesce(F.sum(F.when(F.col("reached") >= F.col("k"), F.col(c))), F.lit(0))
    out = grid.join(counts, "source", "left").groupBy("source", "k").agg(
        at_least("hits").alias("tp"), at_least("misses").alias("fp"), F.coalesce(F.sum("hits"), F.lit(0)).alias("labels"))
    out = _with_ratios(out.withColumn("fn", F.col("labels") - F.col("tp")))
    own = Window.partitionBy("source")
    top = F.max("f1").over(own)
    out = out.withColumn("_top", top).withColumn("_best", F.max(F.when(F.col("f1") >= F.col("_top") - 1e-9, F.col("k"))).over(own))
    return out.select("source", (F.col("k") * step + lowest).alias("threshold"), "tp", "fp", "fn", "precision", "recall", "f1",
                      F.coalesce(F.col("k") == F.col("_best"), F.lit(False)).alias("best"))
