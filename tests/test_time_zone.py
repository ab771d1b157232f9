import time

import pytest
from pyspark.sql import functions as F

from pulsewatch.plans import jobs

CLOCK = {"created_ts", "compared_ts", "last_updated_ts"}


@pytest.mark.parametrize("job", [jobs.dq_run, jobs.root_cause_tags, jobs.reconciliation_summary, jobs.evaluate_detectors,
                                 jobs.system_metrics, jobs.alert_search])
def test_result_does_not_depend_on_the_time_zone_of_the_process(spark, small_dir, monkeypatch, job):
    found = []
    for zone in ("UTC", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        rows = job(spark, small_dir)
        found.append(sorted(r[0] for r in rows.select(F.to_json(F.struct(*(c for c in rows.columns if c not in CLOCK)))).collect()))
    monkeypatch.undo()
    time.tzset()
    assert found[0] and found[0] == found[1]
