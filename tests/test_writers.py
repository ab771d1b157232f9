from pulsewatch.plans import writers as W


def test_reruns_change_nothing(spark, tmp_path, small_dir):
    lake = str(tmp_path / "lake")
    first = W.land_topic(spark, small_dir, lake)
    assert first["bronze"] > 0 and first["silver"] > 0 and first["dlq"] > 0
    assert W.land_topic(spark, small_dir, lake) == {"bronze": 0, "silver": 0, "dlq": 0}

    W.upsert_gold(spark, lake)
    gold = sorted(map(tuple, spark.read.parquet(f"{lake}/gold").drop("last_updated_ts").collect()), key=str)
    W.upsert_gold(spark, lake)
    again = sorted(map(tuple, spark.read.parquet(f"{lake}/gold").drop("last_updated_ts").collect()), key=str)
    assert gold == again

    as_of = "2024-05-07 12:00:00"
    assert W.append_dq_run(spark, lake, as_of) in (2, 6, 7, 12)
    assert W.append_dq_run(spark, lake, as_of) == 0
    assert W.append_evaluation(spark, lake, as_of) == 6
    assert W.append_evaluation(spark, lake, as_of) == 0
    W.insert_ewma_alerts(spark, lake, as_of)
    assert W.insert_ewma_alerts(spark, lake, as_of) == 0
    W.upsert_comparison(spark, lake, as_of)
    n = spark.read.parquet(f"{lake}/stream_batch_comparison").count()
    W.upsert_comparison(spark, lake, as_of)
    assert spark.read.parquet(f"{lake}/stream_batch_comparison").count() == n
    assert W.append_pipeline_metrics(spark, lake, as_of) == 4
    assert W.append_pipeline_metrics(spark, lake, as_of) == 0


def test_replay_from_bronze_is_stored_not_cached(spark, tmp_path, small_dir, monkeypatch):
    """A task reads a cached block whole, however large the part of the input behind it."""
    def refuse(*_args):
        raise AssertionError("rows are cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    lake = str(tmp_path / "lake")
    live = W.land_topic(spark, small_dir, lake)
    assert W.replay_silver(spark, lake).count() == live["silver"]
