"""Deal records into shards through a fixed number of virtual slots.

A record's slot depends on its id alone and never changes. A small stored table maps slots to shards. It is first filled so
that the shards hold nearly equal bytes; rebalancing writes a new version in which only as many slots as needed move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import sheltered

VIRTUAL_SLOTS = 8192


def virtual_slot(record_id: Column, slots: int = VIRTUAL_SLOTS) -> Column:
    """The slot of a record; all records without an id share one."""
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = VIRTUAL_SLOTS) -> dict[int, int]:
    """Bytes per virtual slot: at most one number for each slot reaches the driver."""
    sizes = docs.groupBy(virtual_slot(F.col(id_col), slots).alias("slot")).agg(F.sum(text_bytes(F.col(text_col))).alias("bytes"))
    return {r["slot"]: r["bytes"] for r in sizes.collect()}


def assign(sizes: dict[int, int], shards: int, slots: int = VIRTUAL_SLOTS) -> dict[int, int]:
    """A first map: the largest slots first, each to the shard with the fewest bytes."""
    heap, out = [(0, 0, shard) for shard in range(shards)], {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        held, count, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + sizes.get(slot, 0), count + 1, shard))
    return out


def rebalance(current: dict[int, int], sizes: dict[int, int], shards: int, slack: float = 0.01) -> dict[int, int]:
    """Edit a map for new sizes or another number of shards.

    Slots of shards that no longer exist move, and so do slots of shards that hold more than the mean and ``slack`` of it, as long
    as a move leaves both shards nearer to the mean. All other slots stay.
    """
    held = [0] * shards
    own: list[list[int]] = [[] for _ in range(shards)]
    moving = []
    for slot, shard in sorted(current.items(), key=lambda x: (-sizes.get(x[0], 0), x[0])):
        if shard < shards:
            own[shard].append(slot)
            held[shard] += sizes.get(slot, 0)
        else:
            moving.append(slot)
    most = sum(sizes.values()) / shards * (1 + slack)
    for shard in range(shards):
        for slot in list(own[shard]):
            size = sizes.get(slot, 0)
            if held[shard] > most and size and held[shard] - size >= min(held):
                own[shard].remove(slot)
                held[shard] -= size
                moving.append(slot)
    out = dict(current)
    for slot in sorted(moving, key=lambda s: (-sizes.get(s, 0), s)):
        out[slot] = min(range(shards), key=lambda s: (held[s], s))
        held[out[slot]] += sizes.get(slot, 0)
    return out


def save_map(spark: SparkSession, slot_map: dict[int, int], folder: str, version: int) -> DataFrame:
    """Store a version of the map, ``(slot, shard)``, in a folder of its own; a version is never overwritten."""
    path = f"{folder}/version={version}"
    spark.createDataFrame(sorted(slot_map.items()), "slot int, shard int").coalesce(1).write.parquet(path)
    return load_map(spark, folder, version)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, or the latest."""
    if version is None:
        version = spark.read.parquet(folder).agg(F.max("version")).first()[0]
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def keep_map(docs: DataFrame, folder: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The slot map of a folder, brought up to date with the documents and the number of shards.

    The first call fills it; later ones load the latest version, move as few slots as needed and store the result as the next
    version. If nothing has to move, no version is added.
    """
    spark, sizes = docs.sparkSession, slot_bytes(docs, id_col, text_col)
    folder_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not folder_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder_path):
        return save_map(spark, assign(sizes, shards), folder, version=1)
    version = spark.read.parquet(folder).agg(F.max("version")).first()[0]
    current = {r.slot: r.shard for r in load_map(spark, folder, version).collect()}
    edited = rebalance(current, sizes, shards)
    return load_map(spark, folder, version) if edited == current else save_map(spark, edited, folder, version + 1)


def place(docs: DataFrame, slot_map: DataFrame, id_col: str = "doc_id", slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to every record, replacing columns of these names; no record moves for it."""
    out = docs.drop("virtual_slot", "shard").withColumn("virtual_slot", virtual_slot(F.col(id_col), slots))
    return out.join(F.broadcast(slot_map.withColumnRenamed("slot", "virtual_slot")), "virtual_slot")


def number_in_shard(placed: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place_in_shard``, without gaps from 0 in each shard, in order of virtual slot and then of the given columns.

    Rows are numbered within their virtual slot; the slots' offsets come from a table of one row per slot.
    """
    return sheltered(placed, ["shard", "virtual_slot", *order], "place_in_shard", lambda rows: _number(rows, order))


def _number(placed: DataFrame, order: list[str]) -> DataFrame:
    counts = placed.groupBy("shard", "virtual_slot").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("count")
    offsets = counts.select("virtual_slot", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    numbered = placed.withColumn("_within", within).join(F.broadcast(offsets), "virtual_slot")
    return numbered.withColumn("place_in_shard", F.col("_before") + F.col("_within") - 1).drop("_before", "_within")
