"""Batch jobs over a data folder holding ``raw_messages`` and the monitoring logs.

``as_of`` is the report time of a pass; it defaults to the end of the
bundled example data and should be set to the trigger time in production.

Jobs that store their result take ``lake``, the folder of the stored tables,
and return the rows of this run; without one they write to a new folder under
the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF, METHOD_EWMA
from ..operators import audit as AU
from ..operators import detect as D
from ..operators import evaluate as E
from ..operators import forest as FO
from ..operators import incidents as IN
from ..operators import ingest as I
from ..operators import quality as Q
from ..operators import reconcile as R
from ..operators import reports as V
from ..operators import rollup as A
from ..operators import series as S
from ..operators import trends as T
from ..session import new_run_dir, written
from ..sources import sinks
from ..sources.tables import read_history, read_raw
from . import writers as W

# Start of the history that backfills grade window by window.
DEFAULT_HISTORY_START = "2024-05-06 00:00:00"


#: What rollups and detectors need of an event.
POINT = ("event_id", "source", "key", "event_ts", "value")


def _silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Silver rows of the landed topic; with ``columns``, only those are shuffled to find each event's first arrival."""
    return I.silver_ingest(read_raw(spark, data_dir), columns or I.SILVER_COLUMNS)


def _alerts(spark, data_dir):
    return read_history(spark, data_dir, "alert_history")


def _dq(spark, data_dir):
    return read_history(spark, data_dir, "dq_history")


def _saved(rows: DataFrame, lake: str | None, name: str, save) -> DataFrame:
    """Let ``save(rows, lake)`` store the rows in table ``name`` and return them, computed once."""
    if lake is None:
        # Nothing else is in a new folder, so the stored table is the result.
        lake = new_run_dir(rows.sparkSession, name)
        save(rows, lake)
        path = W.table(lake, name)
        return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns) if sinks.table_exists(rows.sparkSession, path) else rows.limit(0)
    rows = written(rows, name)
    save(rows, lake)
    return rows


def _save_alerts(rows: DataFrame, lake: str) -> None:
    sinks.insert_if_absent(rows, W.table(lake, "alerts"), ["alert_id"])


# Ingest

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.bronze_ingest(read_raw(spark, data_dir))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.validate_events(read_raw(spark, data_dir))


def silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir)


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.route_dead_letters(read_raw(spark, data_dir))


def dead_letter_republish(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Send every rejected message once to the ``dead_letter_topic`` folder of ``lake``; returns the messages."""
    dead = I.dead_letters_from_parsed(I.parse_messages(read_raw(spark, data_dir)))
    sent = _saved(dead.select("value", *sinks.DEAD_POSITION), lake, "dead_letter_topic",
                  lambda rows, to: sinks.republish_dead_letters(rows, W.table(to, "dead_letter_topic")))
    return I.dead_letter_messages(sent)


def dead_letter_recovery(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Mend rejected messages and insert those that now pass into silver."""
    rows = written(AU.dead_letter_recovery(read_raw(spark, data_dir)), "recovered")
    W.insert_silver(rows.drop("repaired"), lake or new_run_dir(spark, "recovered"))
    return rows


def silver_replay_from_bronze(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Store bronze, then rebuild silver and the dead letters from the stored table alone."""
    lake = lake or new_run_dir(spark, "replay")
    W.insert_bronze(bronze_ingest(spark, data_dir), lake)
    return W.replay_silver(spark, lake)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.ingest_audit(read_raw(spark, data_dir))


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.payload_profile(read_raw(spark, data_dir))


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.inject_anomalies(_silver(spark, data_dir))


# Rollups

def minute_aggregates(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    return A.minute_aggregates(_silver(spark, data_dir, *POINT), width_seconds)


def batch_recompute(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 6.0) -> DataFrame:
    return A.batch_recompute(_silver(spark, data_dir, *POINT), as_of, hours)


def throughput(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    return A.throughput(_silver(spark, data_dir, "event_id", "source", "event_ts"), minutes)


def latency_stats(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    return A.latency_stats(_silver(spark, data_dir, "event_id", "source", "event_ts", "ingest_ts"), minutes)


def latency_quantiles_approx(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    return A.latency_quantiles_approx(_silver(spark, data_dir, "event_id", "source", "event_ts", "ingest_ts"), minutes)


def rebuild_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=DEFAULT_HISTORY_START, lake: str | None = None) -> DataFrame:
    """Rebuild every table of ``lake`` from the raw topic and report on each source and hour.

    Alerts of both detectors are raised anew and scored against the labels. A rerun adds no rows to any table.
    """
    lake = lake or new_run_dir(spark, "history")
    W.land_topic(spark, data_dir, lake)
    silver = W.read_silver(spark, lake)
    W.upsert_gold(spark, lake)
    sinks.append_log(Q.dq_backfill(silver, start, as_of), W.table(lake, "dq_results"), ["run_id", "check_name"])
    for alerts in (D.ewma_backfill(silver), FO.iforest_backfill(silver)):
        _save_alerts(alerts, lake)
    alerts = spark.read.parquet(W.table(lake, "alerts"))
    scores = E.evaluation_runs(E.evaluate_windows(silver, alerts, start, as_of, 10), 10)
    sinks.append_log(scores, W.table(lake, "evaluation_runs"), ["run_id"])
    return T.hourly_overview(silver, spark.read.parquet(W.table(lake, "gold")), spark.read.parquet(W.table(lake, "dq_results")),
                             alerts.where(f"method = '{METHOD_EWMA}'"), E.ground_truth(silver))


# Data quality

def dq_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.dq_run(_silver(spark, data_dir, *POINT, "ingest_ts"), as_of)


def dq_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=DEFAULT_HISTORY_START, lake: str | None = None) -> DataFrame:
    return _saved(Q.dq_backfill(_silver(spark, data_dir, *POINT, "ingest_ts"), start, as_of), lake, "dq_results",
                  lambda rows, to: sinks.append_log(rows, W.table(to, "dq_results"), ["run_id", "check_name"]))


def dq_history_window(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return T.dq_history_window(_dq(spark, data_dir), start, end)


def dq_prevalidation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     start=DEFAULT_HISTORY_START) -> DataFrame:
    return Q.dq_prevalidation(I.parse_messages(read_raw(spark, data_dir)), start, as_of)


def dq_latest_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_latest_scored(_dq(spark, data_dir))


def dq_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_source_health(Q.dq_latest_scored(_dq(spark, data_dir)))


def dq_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_status_pivot(_dq(spark, data_dir))


def dq_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_open_issues(Q.dq_latest_scored(_dq(spark, data_dir)))


def dq_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_latest(_dq(spark, data_dir))


def dq_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_recent_results(_dq(spark, data_dir))


# Series and detectors

def ewma_zscores(spark: SparkSession, data_dir: str, span: float = 20.0) -> DataFrame:
    return S.ewma_zscores(_silver(spark, data_dir, *POINT), span)


def ewma_prior_zscores(spark: SparkSession, data_dir: str, span: float = 20.0) -> DataFrame:
    return S.ewma_prior_zscores(_silver(spark, data_dir, *POINT), span)


def series_tail(spark: SparkSession, data_dir: str, min_points: int = 30, n: int = 20) -> DataFrame:
    return S.series_tail(_silver(spark, data_dir, *POINT), min_points, n)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rolling_features(_silver(spark, data_dir, *POINT))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.alert_cooldown(_silver(spark, data_dir, *POINT), _alerts(spark, data_dir))


def detect_ewma(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return D.detect_ewma(_silver(spark, data_dir, *POINT), _alerts(spark, data_dir), as_of)


def ewma_backfill(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    return _saved(D.ewma_backfill(_silver(spark, data_dir, *POINT)), lake, "alerts", _save_alerts)


def percentile_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.percentile_cut_standin(_silver(spark, data_dir, *POINT))


def explain_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.explain_anomaly(_silver(spark, data_dir, *POINT))


def iforest_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FO.iforest_scores(_silver(spark, data_dir, *POINT), as_of).select("event_id", "source", "key", "event_ts", "score")


def detect_iforest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FO.detect_iforest(_silver(spark, data_dir, *POINT), _alerts(spark, data_dir), as_of)


def iforest_backfill(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    return _saved(FO.iforest_backfill(_silver(spark, data_dir, *POINT)), lake, "alerts", _save_alerts)


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.value_drift(_silver(spark, data_dir, *POINT))


def social_price_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.social_price_lead(_silver(spark, data_dir, *POINT))


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.alert_severity(_alerts(spark, data_dir))


# Evaluation

def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.ground_truth(_silver(spark, data_dir)).select("event_id", "source", "injected_anomaly_type")


def evaluate_detectors(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: int = 10) -> DataFrame:
    return E.evaluate_detectors(_silver(spark, data_dir), _alerts(spark, data_dir), as_of, minutes)


def evaluation_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        start=DEFAULT_HISTORY_START, minutes: int = 10) -> DataFrame:
    return E.evaluate_windows(_silver(spark, data_dir), _alerts(spark, data_dir), start, as_of, minutes)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_counts(_silver(spark, data_dir), _alerts(spark, data_dir))


def tune_ewma_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.tune_ewma_threshold(_silver(spark, data_dir))


def evaluation_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.evaluation_recent(read_history(spark, data_dir, "evaluation_history"), as_of)


def evaluation_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.evaluation_latest(read_history(spark, data_dir, "evaluation_history"))


def evaluation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.evaluation_matrix(V.evaluation_latest(read_history(spark, data_dir, "evaluation_history")))


def metrics_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.metrics_recent(read_history(spark, data_dir, "metric_history"), as_of)


# Alert reports

def alert_search(spark: SparkSession, data_dir: str, min_score=None, source=None, method=None,
                 limit: int = 100) -> DataFrame:
    return V.alert_search(_alerts(spark, data_dir), min_score, source, method, limit)


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.alert_explanations(_alerts(spark, data_dir))


def alert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.alert_scores(V.alert_search(_alerts(spark, data_dir)))


def alert_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, by: str = "method") -> DataFrame:
    return V.alert_rate(_alerts(spark, data_dir), as_of, 60, by)


def alert_rate_wide(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.alert_rate_wide(_alerts(spark, data_dir), as_of)


def alert_rate_total(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.alert_rate_total(_alerts(spark, data_dir), as_of)


def alert_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.alert_counts(_alerts(spark, data_dir), as_of)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.alert_incidents(_alerts(spark, data_dir))


# Reconciliation

def reconcile_stream_batch(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 6.0) -> DataFrame:
    return R.reconcile(_silver(spark, data_dir, *POINT, "ingest_ts"), _dq(spark, data_dir), as_of, hours)


def reconcile_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.reconcile(_silver(spark, data_dir, *POINT, "ingest_ts"), _dq(spark, data_dir), as_of, None)


def reconcile_stored(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lake: str | None = None) -> DataFrame:
    """Compare the stored minute aggregates of stream and batch, and upsert the comparison table."""
    rows = R.reconcile_stored(*_aggregates(spark, data_dir), _dq(spark, data_dir), as_of)
    return _saved(rows, lake, "stream_batch_comparison", W.store_comparison)


def repair_gold(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Fill the holes of the stored stream aggregates from the batch aggregates, and upsert the gold table."""
    rows = written(R.repair_gold(*_aggregates(spark, data_dir)), "repaired")
    W.store_gold(rows.drop("taken_from", "stream_count"), lake or new_run_dir(spark, "repaired"))
    return rows


def _aggregates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir, "gold_aggregates"), read_history(spark, data_dir, "batch_aggregates")


def root_cause_tags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 6.0) -> DataFrame:
    silver = _silver(spark, data_dir, *POINT, "ingest_ts")
    start = A.batch_window_start(as_of, hours)
    pairs = R.paired_sides(silver, 120.0, 60, start, as_of)
    tagged = R.root_cause_tags(R.reconcile_diffs(pairs), Q.dq_status_pivot(_dq(spark, data_dir)), as_of)
    return tagged.select("window_start", "source", "key", "root_cause_tags", "dq_late_status", "dq_dup_status")


def reconciliation_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **filters) -> DataFrame:
    return R.reconciliation_summary(reconcile_stream_batch(spark, data_dir, as_of), as_of, **filters)


def reconciliation_details(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **filters) -> DataFrame:
    return R.reconciliation_details(reconcile_stream_batch(spark, data_dir, as_of), as_of, **filters)


def reconciliation_tags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.reconciliation_tags(reconciliation_details(spark, data_dir, as_of))


# System health and overview

def dlq_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    dead = I.dead_letters_from_parsed(I.parse_messages(read_raw(spark, data_dir)))
    return V.dlq_recent(dead)


def system_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from ..operators.metrics import pipeline_metrics

    parsed = I.parse_messages(read_raw(spark, data_dir))
    return pipeline_metrics(I.bronze_from_parsed(parsed), I.silver_from_parsed(parsed),
                            I.dead_letters_from_parsed(parsed), _alerts(spark, data_dir), as_of)


def kpi_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    parsed = I.parse_messages(read_raw(spark, data_dir))
    silver = I.silver_from_parsed(parsed)
    return V.kpi_counts(I.bronze_from_parsed(parsed), silver, A.minute_aggregates(silver), as_of)


def recent_aggregates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.recent_aggregates(A.minute_aggregates(_silver(spark, data_dir, *POINT)), as_of)


def key_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, source: str = "stock",
               key: str = "QOVRA") -> DataFrame:
    return V.key_series(A.minute_aggregates(_silver(spark, data_dir, *POINT)), as_of, source, key)


def export_results(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Export alerts, DQ results, evaluation runs and the comparison as CSV folders with a header.

    ``out_dir`` defaults to a new run folder under the session's shared folder.
    """
    target = out_dir or new_run_dir(spark, "export")
    tables = {
        "alerts": _alerts(spark, data_dir),
        "dq_results": _dq(spark, data_dir),
        "evaluation_runs": read_history(spark, data_dir, "evaluation_history"),
        "stream_batch_comparison": reconcile_stream_batch(spark, data_dir, as_of),
    }
    counts = [(name, sinks.export_csv(df, f"{target.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")
