import json
from collections import defaultdict
from datetime import datetime, timedelta

from conftest import T0, messages
from pulsewatch.operators import audit as A
from pulsewatch.operators import ingest as I
from pulsewatch.plans import jobs, writers

KINDS = {type(None): 0, str: 1, int: 2, float: 2, bool: 3, dict: 4, list: 5}


def test_payload_profile_equals_a_loop(spark):
    """Payloads made up for the test, with odd field names and types."""
    payloads = ['{"source": "stock", "price": 1.5, "a b": {"price": 1}, "$.x": [], "é": true}', '{"source": "stock", "price": "1.5", "Price": null}',
                '{"source": " Stock", "big": 123456789012345678901234567890, "tiny": 1e-300}', '{"source": 7, "": "empty name"}', "{}",
                "not json", '["array"]', None, b"\xff\xfe", '{"price": 1} x']
    rows = messages(spark, payloads)
    want = defaultdict(lambda: [0] * 6)
    totals, seen = defaultdict(int), defaultdict(list)
    for i, p in enumerate(payloads[:5]):
        doc = json.loads(p)
        source = doc["source"] if isinstance(doc.get("source"), str) else ""
        totals[source] += 1
        for name, value in doc.items():
            want[source, name][KINDS[type(value)]] += 1
            seen[source, name].append(T0 + timedelta(seconds=i))
    got = {(r.source, r.field): r for r in A.payload_profile(rows.union(rows)).collect()}
    assert got.keys() == want.keys()
    for key, counts in want.items():
        r = got[key]
        assert [r.nulls, r.texts, r.numbers, r.booleans, r.objects, r.arrays] == counts
        assert (r.present, r.share) == (sum(counts), sum(counts) / totals[key[0]])
        assert (r.first_seen_ts, r.last_seen_ts) == (min(seen[key]), max(seen[key]))


def test_profile_covers_every_object(spark, odd_dir):
    profile = A.payload_profile(spark.read.parquet(f"{odd_dir}/raw_messages.parquet")).collect()
    assert profile and all(r.nulls + r.texts + r.numbers + r.booleans + r.objects + r.arrays == r.present and 0 < r.share <= 1 for r in profile)


def _event(event_id, source, ts, price=5.5, **more):
    return json.dumps({"event_id": event_id, "source": source, "event_ts": ts, "symbol": "K", "price": price, **more})


def test_rejects_that_are_only_written_differently_are_recovered(spark):
    """Events made up for the test."""
    good = "2024-05-06T10:00:00Z"
    rows = messages(spark, [
        _event("a", " Stock", good, volume=3), _event("b", "stock", "2024/05/06 10:00:00"), _event("c", "STOCK ", 1715000000),
        _event("d", "stock", "2024/02/31 10:00:00"), _event("e", "weather", good), _event("f", "Stock", good, price=-1),
        _event("g", "Stock", good), _event("g", "stock", good), _event("h", "Stock", good, price=7), _event("h", "Stock", good, price=8),
        _event("i", "\tstock", good), _event("j", "stock", 17150000000), _event("k", "stock", 0), "{broken"])
    got = {r.event_id: r for r in A.dead_letter_recovery(rows).collect()}
    assert {k: r.repaired for k, r in got.items()} == {"a": ["source"], "b": ["event_ts"], "c": ["event_ts", "source"], "h": ["source"]}
    assert got["b"].event_ts == datetime(2024, 5, 6, 10) and got["c"].event_ts == datetime(2024, 5, 6, 12, 53, 20)
    assert got["h"].value == 7.0 and got["a"].source == "stock" and json.loads(got["a"].attributes_json)["volume"] == 3
    assert got["a"].ingest_ts == T0


def test_recovered_events_enter_silver_once(spark, small_dir, tmp_path):
    lake = str(tmp_path)
    writers.land_topic(spark, small_dir, lake)
    before = writers.read_silver(spark, lake).count()
    found = jobs.dead_letter_recovery(spark, small_dir, lake).count()
    jobs.dead_letter_recovery(spark, small_dir, lake)
    after = writers.read_silver(spark, lake)
    assert found > 0 and after.count() == before + found == after.select("event_id").distinct().count()


def test_each_reject_is_sent_once(spark, small_dir, tmp_path):
    sent = [jobs.dead_letter_republish(spark, small_dir, str(tmp_path)).count() for _ in range(2)]
    stored = spark.read.parquet(f"{tmp_path}/dead_letter_topic")
    assert sent == [stored.count()] * 2 and stored.where("key is not null").isEmpty()
    assert stored.count() == I.route_dead_letters(spark.read.parquet(f"{small_dir}/raw_messages.parquet")).count()
