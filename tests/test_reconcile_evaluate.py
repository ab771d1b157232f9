from datetime import datetime

from pulsewatch.operators import evaluate as E

AS_OF = datetime(2024, 1, 1, 12, 0)
W = datetime(2024, 1, 1, 10, 0)


def agg(spark, rows):
    return spark.createDataFrame(rows, "window_start timestamp, source string, key string, count bigint, "
                                       "avg_value double, min_value double, max_value double")


def test_confusion_example(spark):
    truth = spark.createDataFrame([("stock", "ALL", x) for x in "abc"], "source string, method string, event_id string")
    pred = spark.createDataFrame([("stock", "ALL", x) for x in "bccd"], "source string, method string, event_id string")
    row = E._with_ratios(E.confusion(truth, pred, ["source", "method"])).first()
    assert (row.tp, row.fp, row.fn) == (2, 1, 1)
    assert abs(row.precision - 2 / 3) < 1e-12 and abs(row.recall - 2 / 3) < 1e-12 and abs(row.f1 - 2 / 3) < 1e-12


def test_zero_denominators(spark):
    truth = spark.createDataFrame([("stock", "ALL", "a")], "source string, method string, event_id string")
    pred = spark.createDataFrame([("stock", "ALL", "b")], "source string, method string, event_id string")
    empty = spark.createDataFrame([], "source string, method string, event_id string")
    r1 = E._with_ratios(E.confusion(truth, pred, ["source", "method"])).first()
    assert (r1.precision, r1.recall, r1.f1) == (0.0, 0.0, None)
    r2 = E._with_ratios(E.confusion(truth, empty, ["source", "method"])).first()
    assert (r2.precision, r2.recall, r2.f1) == (None, 0.0, None)


def test_scorecard_law(spark, small_dir):
    from pulsewatch.plans import jobs

    truth = jobs.ground_truth(spark, small_dir)
    rows = jobs.confusion_counts(spark, small_dir).collect()
    assert len(rows) == 6
    for r in rows:
        n = truth.where(f"source = '{r.source}'").count()
        assert r.tp + r.fn == n == r.gt_injected_count


def test_evaluation_backfill_grid(spark, small_dir):
    from pulsewatch.plans import jobs

    assert jobs.evaluation_backfill(spark, small_dir).count() == 1728
