"""Table sinks: append logs, insert-if-absent, keyed upsert, CSV export and
the dead-letter republish.

Tables are Parquet folders.  Every write is idempotent so that a retried
task, job or micro-batch changes nothing:

* :func:`append_log` skips rows whose run key is already stored;
* :func:`insert_if_absent` appends only unseen keys (an anti join);
* :func:`upsert_by_key` rewrites only the partitions that the new rows
  touch, keeping every other key of those partitions, by staging the merged
  partitions next to the table and swapping them in.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import written, written_for_now


def _local(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    local = _local(path)
    if local is not None:
        if not os.path.isdir(local):
            return False
        for root, dirs, files in os.walk(local):
            dirs[:] = [d for d in dirs if not d.startswith(("_", "."))]
            if any(f.endswith(".parquet") for f in files):
                return True
        return False
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _write_counted(df: DataFrame, write) -> int:
    """Pass the rows to ``write`` and return how many there were, counted while they are written."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get.get("rows", 0)


def append_log(df: DataFrame, path: str, run_keys: Sequence[str], partition_by: Sequence[str] = (), distinct: bool = False) -> int:
    """Append result rows unless their run key is already in the log; returns rows written.

    With ``distinct`` the caller states that no run key is twice in ``df``, which saves sorting whole rows by it.
    Of a partitioned log only the keys in the partitions of the new rows are read.
    """
    existing = read_table(df.sparkSession, path)
    rows = df.dropDuplicates(list(run_keys)) if run_keys and not distinct else df
    if existing is not None:
        if partition_by:
            rows = written(rows, "new-rows")
            places = [tuple(r) for r in rows.select(*partition_by).distinct().collect()]
            existing = existing.where(reduce(or_, (reduce(and_, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partition_by, place, strict=True)))
                                                   for place in places), F.lit(False)))
        rows = rows.join(existing.select(*run_keys), list(run_keys), "left_anti")
    return _write_counted(rows, lambda new: new.write.mode("append").partitionBy(*partition_by).parquet(path))


def insert_if_absent(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (), distinct: bool = False) -> int:
    """Append the rows whose key is not stored yet (first write wins). Equal keys must lie in equal partitions."""
    return append_log(df, path, keys, partition_by, distinct)


def upsert_by_key(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str],
                  staging_root: str | None = None) -> int:
    """Replace stored rows by key, insert new keys, leave all other rows untouched.

    Only the partitions present in ``df`` are rewritten: their stored rows
    minus the replaced keys, plus the new rows, are first written to a new
    staging folder (the table cannot be read and overwritten in one job) and
    then written over those partitions with dynamic partition overwrite.
    Not atomic across partitions; assumes one writer per table.
    """
    spark = df.sparkSession
    with written_for_now(df.dropDuplicates(list(keys)), "new-rows") as rows:
        n = rows.count()
        if n == 0:
            return 0
        existing = read_table(spark, path)
        if existing is None:
            rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
            return n
        touched = rows.select(*partition_by).distinct()
        kept = (existing.join(touched, list(partition_by), "left_semi")
                .join(rows.select(*keys), list(keys), "left_anti"))
        merged = kept.unionByName(rows.select(*existing.columns))
        if staging_root is None:
            from ..session import new_run_dir

            staging = new_run_dir(spark, "upsert-staging")
        else:
            staging = f"{staging_root.rstrip('/')}/upsert-{uuid.uuid4().hex[:12]}"
        merged.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
        (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))
        local = _local(staging)
        if local is not None and os.path.isdir(local):
            shutil.rmtree(local)
        return n


def nested_as_json(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, so the frame can be written as CSV."""
    from pyspark.sql.types import ArrayType, MapType, StructType

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> int:
    """Write a CSV folder with a header, replacing the previous export; returns rows written.

    Timestamps are ISO-8601 in UTC, nulls are empty fields, and text with
    commas, quotes or line breaks is quoted with doubled quotes.
    """
    def write(rows: DataFrame) -> None:
        (rows.write.mode("overwrite")
         .option("header", "true").option("quote", '"').option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""')
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .csv(path))

    return _write_counted(nested_as_json(df), write)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("nullValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").schema(schema).csv(path))


#: Where a dead letter was in the topic.
DEAD_POSITION = ("kafka_topic", "kafka_partition", "kafka_offset")


def republish_dead_letters(dead: DataFrame, path: str) -> int:
    """Append the original bytes of dead letters, without a key, to a folder; returns the number sent.

    The folder keeps each message's position in the topic, so a message is sent once, however often the job is repeated.
    """
    return insert_if_absent(dead.select(F.lit(None).cast("binary").alias("key"), "value", *DEAD_POSITION), path, DEAD_POSITION)


def send_dead_letters(dead: DataFrame, topic: str, kafka_options: dict[str, str]) -> None:
    """Send the original bytes of dead letters, without a key, to a Kafka topic."""
    dead.select("value").write.format("kafka").options(**kafka_options).option("topic", topic).save()
