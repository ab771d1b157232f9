"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.tables import table_path
from . import benchmark_decontamination, centroid_clustering, domain_rules, jaccard_join, license_scan, quality_classifier, sharding, source_mixing, substring_dedup, token_counts

SHARDS = 8

#: How far the mixture follows the corpus: 1 keeps its shares, 0 makes all sources, languages and topics equal.
MIXING_POWER = 0.9
TOPICS = 4


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and labels of every document."""
    found = license_scan.scan(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "license.n_words", F.col("license.n_phrases").alias("n_base"), "license.first_word", "license.last_word",
                        F.col("license.phrase_labels").alias("base_labels"), "license.labels", "license.score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = benchmark_decontamination.scan(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hits = F.size("leak.hit_words").cast("long")
    return found.select("doc_id", "leak.n_words", hits.alias("n_hit"), F.size("leak.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def _graded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    grades = quality_classifier.usability_grades(_table(spark, data_dir, "labels"))
    return quality_classifier.grade(docs, quality_classifier.fit(_table(spark, data_dir, "documents"), grades, n_grades=3))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good rather than poor or toxic. Without ratings all are kept, ungraded."""
    found = _graded(spark, _table(spark, data_dir, "documents"), data_dir)
    return found.select("doc_id", "quality.expected_grade", "quality.p_top", F.expr("coalesce(quality.p_top >= 0.5, true)").alias("kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than poor or toxic; all of them if no document is rated."""
    return _graded(spark, docs, data_dir).where("coalesce(quality.p_top >= 0.5, true)").drop("quality")


def _mixed(docs: DataFrame) -> DataFrame:
    axes = {"source": F.col("source"), "language": F.col("lang"), "topic": source_mixing.leading_word_topic(F.col("text"), TOPICS)}
    shares = source_mixing.tempered_shares(docs, axes, MIXING_POWER)
    return source_mixing.mix(docs, {axis: (column, shares[axis]) for axis, column in axes.items()})


def mixing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of every document for the wanted shares of sources, languages and topics."""
    return _mixed(_table(spark, data_dir, "documents")).select("doc_id", "mixing.*")


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The documents drawn for the wanted shares; ``repeats`` says how often each counts."""
    return _mixed(docs).where("mixing.sampled").withColumn("repeats", F.col("mixing.repeats")).drop("mixing")


def domain_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts and wording of every document, judged against good documents."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return domain_rules.judge(_table(spark, data_dir, "documents"), trusted)


def _slot_map(docs: DataFrame, folder: str | None) -> DataFrame:
    """The stored slot map in ``folder``, kept up to date; without a folder, a first map in a new one."""
    return sharding.keep_map(docs, folder or f"{shared_dir(docs.sparkSession)}/slot-map-{uuid.uuid4().hex}", SHARDS)


def shard_assignment(spark: SparkSession, data_dir: str, map_folder: str | None = None) -> DataFrame:
    """Shard of every document and its place there; the shards hold nearly equal bytes."""
    docs = _table(spark, data_dir, "documents")
    sized = sharding.place(docs, _slot_map(docs, map_folder)).select(
        "doc_id", "virtual_slot", "shard", sharding.text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    numbered = sharding.number_in_shard(sized, ["doc_id", "size", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place_in_shard").cast("long").alias("slot"),
                           F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def into_shards(docs: DataFrame, map_folder: str | None = None) -> DataFrame:
    """Every document with its virtual slot and shard. A map kept in ``map_folder`` leaves most documents where an earlier run put them."""
    return sharding.place(docs, _slot_map(docs, map_folder))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per encoded length, with the sums that answer every context limit."""
    return token_counts.length_histogram(token_counts.token_lengths(_table(spark, data_dir, "documents"), token_counts.default_ranks()))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are removed."""
    found = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed", F.sha2("deduplicated.text", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the squared distances summed over its cluster and over all."""
    vector = centroid_clustering.integer_vector(F.col("embedding"), dimensions=64, scale=256)
    found, centroids = centroid_clustering.cluster(_table(spark, data_dir, "embeddings").select("vec_id", vector.alias("vector")), k=40, rounds=5)
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(k, sums.get(k, 0), sum(sums.values()), d) for k, d in enumerate(digests)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
