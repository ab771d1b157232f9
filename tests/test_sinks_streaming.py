import os
from datetime import datetime

import pytest

from pulsewatch.operators import ingest as I
from pulsewatch.session import shared_dir
from pulsewatch.sources import sinks
from pulsewatch.sources.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA
from pulsewatch.sources.tables import read_history


def test_upsert_is_idempotent_and_keeps_other_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([("d1", "k1", 1), ("d1", "k2", 2), ("d2", "k3", 3)], "day string, k string, v int")
    sinks.upsert_by_key(a, path, ["k"], ["day"])
    b = spark.createDataFrame([("d1", "k1", 10), ("d1", "k4", 4)], "day string, k string, v int")
    sinks.upsert_by_key(b, path, ["k"], ["day"])
    sinks.upsert_by_key(b, path, ["k"], ["day"])
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("k1", 10), ("k2", 2), ("k3", 3), ("k4", 4)]


def test_insert_if_absent_rerun_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "a")
    df = spark.createDataFrame([("x", 1), ("y", 2)], "id string, v int")
    assert sinks.insert_if_absent(df, path, ["id"]) == 2
    assert sinks.insert_if_absent(df, path, ["id"]) == 0
    assert spark.read.parquet(path).count() == 2


def test_csv_export_round_trip(spark, tmp_path, small_dir):
    alerts = read_history(spark, small_dir, "alert_history")
    path = str(tmp_path / "alerts")
    assert sinks.export_csv(alerts, path) == alerts.count()
    sinks.export_csv(alerts, path)
    back = sinks.read_csv_export(spark, path, ALERT_SCHEMA)
    assert back.exceptAll(alerts).count() == 0 and alerts.exceptAll(back).count() == 0


def _split_topic(spark, data_dir, folder, parts):
    """Write the topic as several files in arrival order, to be fed as micro-batches."""
    raw = spark.read.parquet(f"{data_dir}/raw_messages.parquet").orderBy("timestamp", "partition", "offset")
    rows = raw.collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return len(rows)


@pytest.fixture
def uncached(spark, monkeypatch):
    """Fail where rows are cached: a task reads a cached block whole, however large the part of the input behind it."""
    def refuse(*_args):
        raise AssertionError("rows are cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    before = set(os.listdir(shared_dir(spark)))
    yield
    left = {name.split("-")[0] for name in set(os.listdir(shared_dir(spark))) - before}
    assert not left & {"parsed", "touched"}


#: Made up: an event and a message that is not JSON.
ONE_OF_EACH = ('{"event_id": "a", "source": "stock", "event_ts": "2024-05-07T00:00:00Z", "symbol": "K", "price": 2.5, "volume": 3}', "{")


def _messages(spark):
    return spark.createDataFrame([(None, bytearray(text.encode()), "events", 0, i, datetime(2024, 5, 7)) for i, text in enumerate(ONE_OF_EACH)], MESSAGE_SCHEMA)


def test_upsert_caches_no_rows(spark, tmp_path, uncached):
    for value in (1, 2):
        sinks.upsert_by_key(spark.createDataFrame([("d", "k", value)], "day string, k string, v int"), str(tmp_path / "t"), ["k"], ["day"])
    assert [r.v for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [2]
