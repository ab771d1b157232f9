"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

#: Bytes that a broadcast side may hold. A larger side is joined by a shuffle.
BROADCAST_BYTES = 64 << 20
#: Rows of a few numbers that one file holds, where the table's size is known before it is written.
FILE_ROWS = 1 << 20

#: Folders that ``stored`` made, by the table read from each.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, label: str, at_most: int | None = None) -> DataFrame:
    """Write the rows to the cluster's shared folder and read them back: lineage ends there, executors may go.

    A known bound on the number of rows, ``at_most``, keeps a small table from being cut into a file per shuffle partition.
    """
    path = f"{shared_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    if at_most is not None:
        df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-at_most // FILE_ROWS)))
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more; other DataFrames are left alone."""
    for table in tables:
        path = _folders.pop(table, None)
        if path is not None:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(df: DataFrame, row_bytes: int | Column = 16, max_bytes: int = BROADCAST_BYTES, at_most: int | None = None) -> DataFrame:
    """Mark a stored table for broadcast if its size allows, and leave the join to a shuffle if not.

    The table is measured unless a known bound on its rows, ``at_most``, is small enough already.
    """
    if at_most is not None and isinstance(row_bytes, int) and at_most * row_bytes <= max_bytes:
        return F.broadcast(df)
    size = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``, ids of one sortable type: each linked node with its smallest reachable id.

    Each pass takes the smallest label among a node's neighbours and then the label of that label, so long
    chains shrink by halves. The labels stay in Spark.
    """
    most = 2 * links.count()
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "edges", most)
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels", most)
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        pulled = labels.join(near, "node").select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = stored(pulled.join(jump, "label", "left").select("node", F.least("label", "further").alias("label"), "old"), "labels", most)
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels


def lists(values, bounds) -> pa.Array:
    """An Arrow list array: row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def quoted(name: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col(f"`{name.replace('`', '``')}`")


def sheltered(docs: DataFrame, used: list[str], added: str | None, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator to the columns it uses and give back all columns of ``docs``, with ``added`` at the end.

    The others travel through it inside one column, so none can clash with a name that the operator uses itself. An
    existing column ``added`` is replaced.
    """
    used = list(dict.fromkeys(used))
    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in used and c != added}
    carried = F.struct(F.lit(True).alias("row"), *(quoted(c).alias(name) for c, name in others.items()))
    out = operator(docs.select(*map(quoted, used), carried.alias("carried_columns")))
    own = [F.col(f"carried_columns.{others[c]}").alias(c) if c in others else quoted(c) for c in docs.columns if c != added]
    return out.select(*own, *([quoted(added)] if added else []))
