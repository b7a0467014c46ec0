"""Connected components of a graph whose edges lie in a DataFrame.

First each task contracts its own edges to a forest.  Then rounds of two grouped steps hang
every node on the smallest node it can see, until nothing changes (the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
Each round is written to the shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from custodia.session import run_folder

CHUNK = 1 << 20


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (node, smallest node of its part) that connect what the edges (a, b) connect."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all() and (new[left] == new[right]).all():
            break
        label = new
    child = label != np.arange(len(nodes))
    return nodes[child], nodes[label[child]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def joined():
        return forest(np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]))

    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        size += batch.num_rows
        if size >= CHUNK:
            a, b = joined()
            if len(a) > CHUNK // 2:  # nothing more to gain here: pass it on
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                held, size = [], 0
            else:
                held, size = [(a, b)], len(a)
    if size:
        a, b = joined()
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node reachable) of every node that has an edge.

    ``edges`` has two long columns.  Edges may repeat, point either way or join a node to
    itself; a node with no other edge than that is left out.  NULL ends are ignored.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns[:2])
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull()).where("a <> b")
    current, before, step = edges.mapInArrow(_contract, "a long, b long"), None, 0
    while True:
        path = f"{folder}/{step}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            roots = current.select(F.col("b").alias("a"), "b").distinct()
            return current.union(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = now, step + 1
        # Large star: everything above a node hangs on the smallest node the node sees.
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a node and all below it hang on the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        below = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = below.union(low).distinct()
