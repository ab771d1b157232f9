import json

import pyarrow.parquet as pq
import pytest

from conftest import messages
from pulsewatch.operators import ingest as I
from pulsewatch.plans import jobs
from rules_in_python import silver_rows, validate


def stock(**over):
    e = {"event_id": "s1", "source": "stock", "event_ts": "2024-01-01T00:00:01.250000+00:00", "symbol": "AAPL",
         "price": 185.25, "volume": 5100, "injected_anomaly": False, "injected_anomaly_type": None}
    e.update(over)
    return json.dumps({k: v for k, v in e.items() if v is not ...})


def social(**over):
    e = {"event_id": "m1", "source": "social", "event_ts": "2024-01-01T00:00:02+00:00", "topic": "Space",
         "sentiment": 0.2, "mentions": 3000, "engagement": 790, "injected_anomaly": True,
         "injected_anomaly_type": "spike"}
    e.update(over)
    return json.dumps({k: v for k, v in e.items() if v is not ...})


def reasons(spark, payloads):
    df = I.validate_events(messages(spark, payloads)).orderBy("offset")
    return [r.reason for r in df.collect()]


def test_price_bounds(spark):
    got = reasons(spark, [stock(price=p) for p in (0, 0.01, 5000, 5000.01)])
    assert got == ["price_out_of_range", None, None, "price_out_of_range"]


def test_price_text_and_junk(spark):
    got = reasons(spark, [stock(price="12.5"), stock(price="abc"), stock(price="NaN"), stock(price=None),
                          stock(price=" 212 "), stock(price=True), stock(price="inf")])
    assert got == [None, "invalid_value", "invalid_value", "missing_price", None, "invalid_value",
                   "price_out_of_range"]


def test_mentions_bounds(spark):
    got = reasons(spark, [social(mentions=m) for m in (-1, 0, 100000, 100001)])
    assert got == ["mentions_out_of_range", None, None, "mentions_out_of_range"]


def test_envelope_rules(spark):
    got = reasons(spark, [
        stock(event_id="", source=...),
        stock(event_id=0), stock(event_id=False), stock(source="Stock"), stock(source=" stock"),
        stock(source="weather", event_ts="yesterday"), stock(source="weather"),
        stock(event_ts="2024/05/06 10:00:00"), stock(event_ts="2024-W19-1T10:00:00Z"),
        stock(event_ts="20240506T100000Z"), stock(event_ts="2024-05-32T10:00:00Z"), stock(event_ts=1715000000),
        stock(symbol=""), stock(symbol=...),
    ])
    assert got == ["missing_event_id", "missing_event_id", "missing_event_id", "unknown_source", "unknown_source",
                   "invalid_event_ts", "unknown_source", "invalid_event_ts", "invalid_event_ts",
                   "invalid_event_ts", "invalid_event_ts", "invalid_event_ts", "missing_symbol", "missing_symbol"]


def test_malformed_payloads(spark):
    # Deliberately broken payloads, made up for the test.
    got = reasons(spark, ["{bad", "[1]", b"\xff\xfe", None, "", '{"event_id": "a", "event_id": "b"}',
                          '{"event_id": "x", "price": NaN}'])
    assert got == ["invalid_json", "invalid_json", "invalid_utf8", "invalid_json", "invalid_json", "invalid_json",
                   "invalid_json"]


def test_first_valid_arrival_wins(spark):
    msgs = messages(spark, [stock(event_id="d", price=-1), stock(event_id="d", price=10),
                            stock(event_id="d", price=20)])
    silver = I.silver_ingest(msgs).collect()
    dead = I.route_dead_letters(msgs).collect()
    assert [(r.event_id, r.value) for r in silver] == [("d", 10.0)]
    assert [(r.event_id, r.error_type) for r in dead] == [("d", "price_out_of_range")]


def test_attributes_as_sent(spark):
    msgs = messages(spark, [stock(event_id="a", injected_anomaly=...), social(event_id="b", injected_anomaly=None),
                            stock(event_id="c", injected_anomaly="yes", volume=...)])
    rows = {r.event_id: json.loads(r.attributes_json) for r in I.silver_ingest(msgs).collect()}
    assert rows["a"] == {"volume": 5100, "injected_anomaly": False, "injected_anomaly_type": None}
    assert rows["b"] == {"sentiment": 0.2, "engagement": 790, "injected_anomaly": None, "injected_anomaly_type": "spike"}
    assert rows["c"] == {"volume": None, "injected_anomaly": "yes", "injected_anomaly_type": None}


def test_bronze_keeps_redeliveries_and_malformed(spark):
    msgs = messages(spark, [stock(), stock(), "{bad"])
    rows = I.bronze_ingest(msgs.unionByName(msgs.limit(1))).orderBy("offset").collect()
    assert [r.offset for r in rows] == [0, 1, 2]
    assert rows[2].event_id is None and rows[2].payload_json == "{bad"
    assert rows[0].event_id == "s1" and rows[0].source == "stock"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_table_matches_python_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(f"{data_dir}/raw_messages.parquet").to_pylist()
    seen, expected = set(), {}
    for m in table:
        pos = (m["topic"], m["partition"], m["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        expected[pos] = validate(m["value"])[0]
    got = {(r.topic, r.partition, r.offset): r.reason for r in jobs.validate_events(spark, data_dir).collect()}
    assert got == expected

    want = {r["event_id"]: r for r in silver_rows(table)}
    rows = jobs.silver_ingest(spark, data_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[r.event_id]
        assert (r.source, r.key, r.value) == (w["source"], w["key"], w["value"])
        assert r.event_ts.replace(tzinfo=None) == w["event_ts"]
        assert json.loads(r.attributes_json) == w["attributes"]


def test_every_message_is_stored_rejected_or_duplicate(spark, odd_dir):
    parsed = I.parse_messages(jobs.read_raw(spark, odd_dir))
    distinct = I.bronze_from_parsed(parsed).count()
    dead = I.dead_letters_from_parsed(parsed).count()
    valid = I.valid_rows(parsed).dropDuplicates(["topic", "partition", "offset"]).count()
    silver = I.silver_from_parsed(parsed).count()
    assert distinct == dead + valid
    assert silver <= valid


def test_replay_from_bronze_equals_live(spark, small_dir):
    live = jobs.silver_ingest(spark, small_dir)
    replay = jobs.silver_replay_from_bronze(spark, small_dir)
    assert live.exceptAll(replay).count() == 0 and replay.exceptAll(live).count() == 0


def test_inject_anomalies_rule(spark, small_dir):
    import hashlib

    rows = jobs.inject_anomalies(spark, small_dir).collect()
    silver = {r.event_id: r.value for r in jobs.silver_ingest(spark, small_dir).collect()}
    for r in rows:
        h = hashlib.md5(r.event_id.encode("utf-8")).hexdigest()
        u = int(h[:8], 16) / 2 ** 32
        rate = 0.005 if r.source == "stock" else 0.01
        assert r.injected_anomaly == (u < rate)
        if not r.injected_anomaly:
            assert r.value == silver[r.event_id] and r.injected_anomaly_type is None
        elif r.source == "social":
            assert r.injected_anomaly_type == "spike" and r.value == pytest.approx(silver[r.event_id] * 15)
        else:
            spike = int(h[8], 16) < 8
            assert r.injected_anomaly_type == ("spike" if spike else "drop")
            assert r.value == pytest.approx(round(silver[r.event_id] * (1.6 if spike else 0.6), 2))


def test_dead_letter_republish_keeps_bytes(spark):
    # A made-up invalid byte sequence.
    msgs = messages(spark, [b"\xff\xfe", "{bad", None, stock()])
    out = jobs.I.dead_letter_messages(I.dead_letters_from_parsed(I.parse_messages(msgs))).collect()
    assert sorted((bytes(r.value) if r.value is not None else b"") for r in out) == sorted([b"\xff\xfe", b"{bad", b""])
    assert all(r.key is None for r in out)


def test_text_after_the_object_is_invalid_json(spark):
    """The payloads are made up for the test."""
    from pulsewatch.operators.ingest import parse_messages

    good = '{"event_id":"e1","source":"stock","event_ts":"2024-01-01T00:00:00Z","symbol":"A","price":1.5}'
    ends = ["", " \n", " x", "}", ' {"a":1}', ', {"a":1}', ", null", "]", "],"]
    rows = parse_messages(messages(spark, [good + end for end in ends])).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None, None] + ["invalid_json"] * 7


def test_the_parse_is_small_enough_to_be_compiled(spark, data_root):
    """The JVM only interprets a method of more than 8,000 bytes, which doubles the time that a message takes."""
    parsed = I.parse_messages(spark.read.parquet(f"{data_root}/sf0.001/raw_messages.parquet")).drop("key_bytes", "pre_key", "pre_value")
    code = parsed._jdf.queryExecution().debug().codegenToSeq()
    assert max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) <= 8000
