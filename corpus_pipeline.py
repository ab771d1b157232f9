"""From raw documents to sharded training text: a stage's rows are written and are the next stage's documents.

``STAGES`` lists the stages in order; each takes the session, the documents so far and the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.llm import queries
from pulsewatch.llm.benchmark_decontamination import drop_contaminated
from pulsewatch.llm.frames import stored
from pulsewatch.llm.jaccard_join import keep_one_per_group
from pulsewatch.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop poor and toxic documents."""
    return queries.drop_low_quality(spark, docs, data_dir)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents towards the wanted shares of sources, languages and topics."""
    return queries.sample_mixture(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard."""
    return queries.into_shards(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
