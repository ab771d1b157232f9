from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pulsewatch.operators import series as S
from pulsewatch.plans import jobs

T0 = datetime(2024, 1, 1)


def series_rows(spark, values, key="K", source="stock", step=1.0):
    rows = [(f"e{i:05d}", source, key, T0 + timedelta(seconds=i * step), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "event_id string, source string, key string, event_ts timestamp, value double")


def test_ewma_example(spark):
    rows = S.ewma_zscores(series_rows(spark, [10, 10, 20, 10])).orderBy("event_ts").collect()
    assert [round(r.ewma_mean, 6) for r in rows] == [10.0, 10.0, 10.952381, 10.861678]
    assert rows[0].z is None and rows[1].z is None
    assert round(rows[2].z, 6) == 3.24037 and round(rows[3].z, 6) == -0.322829


def test_ewma_never_exceeds_its_ceiling(spark, small_dir):
    top = jobs.ewma_zscores(spark, small_dir).agg(F.max(F.abs("z"))).collect()[0][0]
    assert top <= (21 / 2) ** 0.5 + 1e-9


def test_prior_zscore(spark):
    rows = S.ewma_prior_zscores(series_rows(spark, [10, 10, 20, 10])).orderBy("event_ts").collect()
    assert rows[0].prior_mean is None and rows[0].z is None
    assert rows[1].prior_mean == 10.0 and rows[1].z is None
    assert rows[2].prior_mean == 10.0 and rows[2].prior_std == 0.0 and rows[2].z is None
    assert round(rows[3].prior_mean, 6) == 10.952381


def test_chunked_ewma_equals_one_pass(spark):
    import random

    rnd = random.Random(7)
    values = [100 + rnd.gauss(0, 3) for _ in range(3000)]
    df = series_rows(spark, values)
    idx = S.index_series(df, bucket_seconds=60)
    one = {r.event_id: (r.ewma_mean, r.z) for r in S.ewma_indexed(idx, chunk_rows=1_000_000).collect()}
    many = {r.event_id: (r.ewma_mean, r.z) for r in S.ewma_indexed(idx, chunk_rows=700).collect()}
    assert one.keys() == many.keys()
    for k, (m, z) in one.items():
        assert many[k][0] == pytest.approx(m, rel=1e-12)
        if z is not None:
            assert many[k][1] == pytest.approx(z, rel=1e-9, abs=1e-9)


def test_wide_span_equals_a_loop(spark):
    import random

    rnd = random.Random(2)
    values = [50 + rnd.gauss(0, 1) for _ in range(900)] + [50.0] * 500 + [49.0] * 3
    a, mean, var, want = 2 / 2001, values[0], 0.0, []
    for x in values:
        mean += a * (x - mean)
        var += a * ((x - mean) ** 2 - var)
        want.append((mean, var**0.5))
    rows = S.ewma_indexed(S.index_series(series_rows(spark, values)), span=2000, chunk_rows=130).orderBy("point_index").collect()
    assert [(r.ewma_mean, r.ewma_std) for r in rows] == [(pytest.approx(m, rel=1e-10), pytest.approx(s, rel=1e-7)) for m, s in want]


def test_index_counts_across_buckets(spark):
    df = series_rows(spark, range(500), step=7.3).unionByName(series_rows(spark, range(40), key="J"))
    rows = S.index_series(df, bucket_seconds=60).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, []).append((r.event_ts, r.point_index, r.series_points))
    for key, items in by_key.items():
        items.sort()
        assert [p for _, p, _ in items] == list(range(1, len(items) + 1))
        assert {n for _, _, n in items} == {len(items)}


def test_series_tail_lengths(spark):
    df = (series_rows(spark, range(29), key="a").unionByName(series_rows(spark, range(30), key="b"))
          .unionByName(series_rows(spark, range(80), key="c")))
    rows = S.series_tail(df, min_points=30).collect()
    assert {r.key for r in rows} == {"b", "c"}
    tails = sorted(r.point_index for r in rows if r.key == "c" and r.is_tail)
    assert tails == list(range(61, 81))
    forest = S.series_tail(df, min_points=80).collect()
    assert {r.key for r in forest} == {"c"}


def test_rolling_features_example(spark):
    rows = S.rolling_features(series_rows(spark, [10, 10, 10, 10, 20])).orderBy("event_ts").collect()
    for r in rows[:4]:
        assert (r.roll_mean_10, r.roll_std_10, r.z_approx) == (0.0, 0.0, 0.0)
    assert rows[4].roll_mean_10 == 12.0
    assert round(rows[4].roll_std_10, 6) == 4.472136 and round(rows[4].z_approx, 6) == 1.788854
    assert rows[4].delta == 10.0 and rows[0].delta == 0.0


def test_rolling_features_chunked(spark):
    import random

    rnd = random.Random(3)
    df = series_rows(spark, [rnd.random() for _ in range(400)])
    idx = S.index_series(df)
    a = {r.event_id: r for r in S.rolling_features_indexed(idx, chunk_rows=100_000).collect()}
    b = {r.event_id: r for r in S.rolling_features_indexed(idx, chunk_rows=37).collect()}
    for k, r in a.items():
        for c in S.FEATURE_COLS:
            assert getattr(b[k], c) == pytest.approx(getattr(r, c), rel=1e-12, abs=1e-12)
