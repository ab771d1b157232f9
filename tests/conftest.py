import os
from datetime import datetime

import pytest

from pulsewatch.session import build_session
from pulsewatch.sources.schemas import MESSAGE_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", "pulsewatch-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


T0 = datetime(2024, 1, 1, 0, 0, 0)


def messages(spark, payloads, start=T0, step_seconds=1.0, partition=0):
    """Messages from payloads: text is UTF-8 encoded, bytes kept, None a tombstone."""
    from datetime import timedelta

    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((None, bytearray(value) if value is not None else None, "events", partition, i,
                     start + timedelta(seconds=i * step_seconds)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
