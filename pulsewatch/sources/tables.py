"""Batch readers for the message topic and the monitoring logs.

Every reader declares its schema (no inference) and selects columns by name,
so Catalyst prunes the Parquet scan to what the caller uses and pushes time
predicates down to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import parse_instant, ts_literal
from .schemas import HISTORY_SCHEMAS, MESSAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Splits below which a scan may be dealt out anew; at the usual split size that is 2 GB, on a cluster of any size.
FEW_SPLITS = 16


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a small scan that yields fewer splits than there are cores.

    Parsing payloads is the costliest per-row step; a landed table stored as
    one row group would otherwise be parsed by a single task.  Larger tables
    are never redistributed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed message topic: ``key, value, topic, partition, offset, timestamp``."""
    df = spark.read.parquet(path)
    df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])
    return spread_small_scan(df)


def time_slice(df: DataFrame, column: str, date_column: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= column < end``, of a table partitioned by the UTC date of that column.

    Spark cannot derive the dates from a condition on the time, so both are stated; partitions outside are not read.
    """
    if start is not None:
        df = df.where((F.col(date_column) >= F.lit(parse_instant(start).date())) & (F.col(column) >= ts_literal(start)))
    if end is not None:
        df = df.where((F.col(date_column) <= F.lit(parse_instant(end).date())) & (F.col(column) < ts_literal(end)))
    return df


def read_history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table that earlier passes stored: alerts, DQ results, evaluation runs, metrics or minute aggregates."""
    schema = HISTORY_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "raw_messages"))
