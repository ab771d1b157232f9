"""Trends over long histories: failure rates, shifted baselines, and attention that precedes price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import SERIES_COLS
from ..functions.timefn import floor_ts, ts_literal, utc_date


def dq_history_window(dq: DataFrame, start=None, end=None) -> DataFrame:
    """Stored data-quality results per hour, source and check, with the rate of failed rows among all rows graded."""
    if start is not None:
        dq = dq.where(F.col("window_start") >= ts_literal(start))
    if end is not None:
        dq = dq.where(F.col("window_start") < ts_literal(end))
    status = lambda name: F.count_if(F.col("status") == name).alias(f"{name.lower()}_results")
    out = dq.dropDuplicates(["run_id", "check_name"]).groupBy(floor_ts(F.col("window_start"), 3600).alias("hour"), "source", "check_name").agg(
        F.count("*").alias("results"), F.sum("total_rows").alias("total_rows"), F.sum("failed_rows").alias("failed_rows"), *map(status, ("PASS", "WARN", "FAIL")))
    rate = F.when(F.col("total_rows") != 0, F.col("failed_rows") / F.col("total_rows"))
    return out.withColumn("failure_rate", rate).select("hour", "source", "check_name", "results", "total_rows", "failed_rows", "failure_rate", "pass_results", "warn_results", "fail_results")


def value_drift(silver: DataFrame) -> DataFrame:
    """How far each series' values of a day are from those of the day before.

    ``distance`` is the greatest difference between the two days' shares of values up to any number (Kolmogorov-Smirnov).
    Equal values are counted before anything is ordered, so a task holds the distinct values of one series and day.
    """
    own = silver.groupBy(*SERIES_COLS, utc_date(F.col("event_ts")).alias("date"), "value").agg(F.count("*").alias("n"))
    both = own.select(*SERIES_COLS, "value", F.inline(F.array(
        F.struct(F.col("date").alias("date"), F.col("n").alias("now"), F.lit(0).cast("long").alias("prior")),
        F.struct(F.date_add("date", 1).alias("date"), F.lit(0).cast("long").alias("now"), F.col("n").alias("prior")))))
    day = [*SERIES_COLS, "date"]
    merged = both.groupBy(*day, "value").agg(F.sum("now").alias("now"), F.sum("prior").alias("prior"))
    whole, upto = Window.partitionBy(*day), Window.partitionBy(*day).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: F.try_divide(F.sum(c).over(upto), F.sum(c).over(whole))
    out = merged.withColumn("apart", F.abs(share("now") - share("prior"))).groupBy(*day).agg(
        F.sum("now").alias("events"), F.sum("prior").alias("prior_events"), F.sum(F.col("value") * F.col("now")).alias("sum"),
        F.sum(F.col("value") * F.col("prior")).alias("prior_sum"), F.max("apart").alias("distance"))
    return out.where("events > 0 and prior_events > 0").select(
        *SERIES_COLS, F.timestamp_seconds(F.unix_date("date").cast("long") * 86_400).alias("day"), "events", "prior_events",
        (F.col("sum") / F.col("events")).alias("mean_value"), (F.col("prior_sum") / F.col("prior_events")).alias("prior_mean_value"), "distance")


def social_price_lead(silver: DataFrame, width_minutes: int = 10, most_lag: int = 6) -> DataFrame:
    """Correlation of the size of each stock's price moves with the social attention some windows earlier."""
    width = width_minutes * 60
    window = F.expr(f"unix_seconds(event_ts) div {width}").alias("slot")
    attention = silver.where("source = 'social'").groupBy(window).agg(F.sum("value").alias("attention"))
    prices = silver.where("source = 'stock'").groupBy("key", window).agg(F.avg("value").alias("price"))
    w = Window.partitionBy("key").orderBy("slot")
    follows = F.lag("slot").over(w) == F.col("slot") - 1
    moves = prices.withColumn("move", F.when(follows, F.abs(F.col("price") / F.lag("price").over(w) - 1)))
    lagged = moves.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(most_lag)))).withColumn("slot", F.col("slot") - F.col("lag"))
    pairs = lagged.join(attention, "slot", "left").withColumn("both", F.col("move").isNotNull() & F.col("attention").isNotNull())
    a, m = F.when(F.col("both"), F.col("attention")), F.when(F.col("both"), F.col("move"))
    out = pairs.groupBy("key", "lag").agg(F.count_if("both").alias("pairs"), F.corr(a, m).alias("r"),
                                          F.least(F.max(a) - F.min(a), F.max(m) - F.min(m)).alias("range"))
    known = (F.col("pairs") >= 3) & (F.col("range") >= 1e-9)
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    return out.select("key", (F.col("lag") * width_minutes).alias("lag_minutes"), "pairs", F.when(known, bounded).alias("correlation"))


def hourly_overview(silver: DataFrame, gold: DataFrame, dq: DataFrame, alerts: DataFrame, truth: DataFrame) -> DataFrame:
    """One row per source and hour with events: its series, minute windows, failed quality windows, alerts, and labelled events caught.

    ``alerts`` are those of one detector. ``truth`` has the labelled events; one is caught if an alert names it.
    """
    key = ["source", "hour"]

    def per_hour(rows: DataFrame, column: str, *sums) -> DataFrame:
        return rows.groupBy("source", floor_ts(F.col(column), 3600).alias("hour")).agg(*sums)

    failed = dq.where("check_name = 'dq_overall_summary' and status = 'FAIL'")
    named = truth.join(alerts.select("event_id").distinct().withColumn("named", F.lit(True)), "event_id", "left")
    parts = [per_hour(gold, "window_start", F.count("*").alias("windows")), per_hour(failed, "window_start", F.count("*").alias("dq_failed")),
             per_hour(alerts, "event_ts", F.count("*").alias("alerts")), per_hour(named, "event_ts", F.count("*").alias("injected"), F.count("named").alias("caught"))]
    out = per_hour(silver, "event_ts", F.count("*").alias("events"), F.count_distinct("key").alias("series"))
    for part in parts:
        out = out.join(part, key, "left")
    counts = ("windows", "dq_failed", "alerts", "injected", "caught")
    return out.select(*key, "events", "series", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
