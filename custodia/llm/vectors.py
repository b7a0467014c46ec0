"""Near-duplicate embeddings through a product-quantised inverted index.

Every vector lies in the inverted list of its nearest coarse centroid, with the residual kept
as one code per subspace.  As a query it probes the lists of its nearest centroids.  Distances
come from per-query look-up tables over the codes.  Because each code's quantisation error is
stored, the triangle inequality gives a bound below which no true neighbour of a probed list is
lost.  What passes is compared by exact cosine in double precision.

The codebooks are fitted on a bounded sample; all vectors are indexed and all are queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from custodia.llm.components import connected_components, forest
from custodia.session import run_folder

SAMPLE = 20_000       # vectors that the codebooks are fitted on, at most
PER_LIST = 1_000      # vectors per inverted list, on average
MAX_LISTS = 4_096
PROBES = 8            # lists that a vector searches
SUBSPACES = 8
LIST_BLOCK = 4_096    # longer lists are cut into blocks of about this size
QUERY_BLOCK = 32_768  # and the queries of a list into such blocks
ROWS_AT_ONCE = 256


@dataclass
class Codebooks:
    centroids: np.ndarray          # lists x dimension
    parts: list[slice]             # the dimensions of each subspace
    codes: list[np.ndarray]        # per subspace: codes x its dimensions


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T, 0)


def k_means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of at most ``k`` clusters; an empty cluster takes the farthest point."""
    k = min(k, len(x))
    centers = x[np.random.default_rng(7).choice(len(x), k, replace=False)].copy()
    for _ in range(rounds):
        d = _distances(x, centers)
        nearest = d.argmin(1)
        count = np.bincount(nearest, minlength=k)
        for j in range(x.shape[1]):
            centers[:, j] = np.bincount(nearest, x[:, j], k) / np.maximum(count, 1)
        empty = np.flatnonzero(count == 0)
        centers[empty] = x[np.argsort(-d.min(1))[:len(empty)]]
    return centers


def fit_codebooks(sample: np.ndarray, lists: int, subspaces: int = SUBSPACES) -> Codebooks:
    centroids = k_means(sample, lists)
    residual = sample - centroids[_distances(sample, centroids).argmin(1)]
    edges = np.linspace(0, sample.shape[1], min(subspaces, sample.shape[1]) + 1).astype(int)
    parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
    return Codebooks(centroids, parts, [k_means(residual[:, p], 256) for p in parts])


def unit_vectors(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that are usable, and those vectors at length 1 in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.flatnonzero(np.array([n == dimension for n in column.value_lengths().to_pylist()], bool))
    x = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = x.reshape(len(rows), dimension)
    with np.errstate(all="ignore"):
        top = np.abs(x).max(1, initial=0)
        good = np.isfinite(x).all(1) & (top > 0)
        x = x[good] / top[good, None]
    return rows[good], x / np.sqrt((x * x).sum(1))[:, None]


def _index(batches: Iterator[pa.RecordBatch], books: Broadcast, dimension: int, probes: int):
    b: Codebooks = books.value
    for batch in batches:
        rows, x = unit_vectors(batch.column(1), dimension)
        if not len(rows):
            continue
        near = np.argsort(_distances(x, b.centroids), 1, kind="stable")[:, :probes]
        residual = x - b.centroids[near[:, 0]]
        codes = np.empty((len(x), len(b.parts)), np.uint8)
        error = np.zeros(len(x))
        for m, p in enumerate(b.parts):
            d = _distances(residual[:, p], b.codes[m])
            codes[:, m] = d.argmin(1)
            error += d.min(1)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(rows)), pa.array(near[:, 0].astype(np.int32)),
            pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32())),
            pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(np.sqrt(error)),
            pa.array([v.tobytes() for v in x], pa.binary())],
            names=["id", "list", "probes", "codes", "error", "vector"])


def _matrix(values: list[bytes], kind) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def search(b: Codebooks, members: dict, queries: dict, low: float):
    """Links from queries to one list's members: counts per id, and a forest of the links."""
    reach = math.sqrt(2 - 2 * low) + members["error"] + 1e-6
    center = b.centroids[members["list"]]
    counts = {"ids": [], "n": []}
    found_a, found_b = [], []
    for start in range(0, len(queries["id"]), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        x, ids = queries["vector"][part], queries["id"][part]
        table = np.zeros((len(x), len(members["id"])), np.float32)
        for m, p in enumerate(b.parts):
            table += _distances((x - center)[:, p], b.codes[m]).astype(np.float32)[:, members["codes"][:, m]]
        i, j = np.nonzero(table <= (reach * reach * (1 + 1e-5)).astype(np.float32))
        if 4 * len(i) > table.size:
            keep = (x @ members["vector"].T)[i, j] >= low
        else:
            keep = np.concatenate([np.zeros(0, bool)] + [
                np.einsum("ij,ij->i", x[i[s:s + 65536]], members["vector"][j[s:s + 65536]]) >= low
                for s in range(0, len(i), 65536)])
        i, j = i[keep], j[keep]
        other = ids[i] != members["id"][j]
        i, j = i[other], j[other]
        if not len(i):
            continue
        # A member that does not probe the query's own list would never see this link.
        unseen = ~(members["probes"][j] == queries["list"][part][i][:, None]).any(1)
        counts["ids"] += [ids[i], members["id"][j[unseen]]]
        a, c = forest(ids[i], members["id"][j])
        found_a.append(a)
        found_b.append(c)
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids, n = np.unique(np.concatenate(counts["ids"]), return_counts=True)
    return ids, n, *forest(np.concatenate(found_a), np.concatenate(found_b))


def _search_blocks(batches: Iterator[pa.RecordBatch], books: Broadcast, low: float):
    """Rows arrive sorted by block, members before queries; queries are taken as they come."""
    key, members, rows = None, None, []

    def as_members(rows):
        return {"id": np.array([r[2] for r in rows]), "list": rows[0][3], "probes": np.array([r[4] for r in rows]),
                "codes": _matrix([r[5] for r in rows], np.uint8), "error": np.array([r[6] for r in rows]),
                "vector": _matrix([r[7] for r in rows], np.float64)}

    def answer(rows):
        queries = {"id": np.array([r[2] for r in rows]), "list": np.array([r[3] for r in rows]),
                   "vector": _matrix([r[7] for r in rows], np.float64)}
        ids, n, a, b = search(books.value, members, queries, low)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids, a])), pa.array(np.concatenate([n, b])),
                                          pa.array(np.repeat([False, True], [len(ids), len(a)]))],
                                         names=["a", "b", "edge"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in range(8))):
            if row[0] != key or (row[1] and rows and not rows[-1][1]) or len(rows) >= 8192 and row[1]:
                if rows and rows[-1][1]:
                    yield from answer(rows)
                elif rows:
                    members = as_members(rows)
                rows = []
            key = row[0]
            rows.append(row)
    if rows and rows[-1][1]:
        yield from answer(rows)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 low: float = 0.9, probes: int = PROBES) -> DataFrame:
    """``id_col, n_links, component_id, kept`` of every row of ``vectors``.

    Two vectors link when their cosine is at least ``low``.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the rows whose own id that is.

    A vector that is NULL, zero, of another length than most, or that holds NULL or a
    non-finite number links with nothing.  A row with a NULL id is returned with a NULL
    component.  Rows that repeat an id are one node, and not linked with each other.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    usable = rows.where("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
    common = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    nothing = rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                          F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    if common is None:
        return nothing
    dimension, count = common
    parts = max(1, math.ceil(count / SAMPLE))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0).select("vector").limit(2 * SAMPLE).toArrow()
    _, x = unit_vectors(sample.column(0), dimension)
    if not len(x):
        return nothing
    books = spark.sparkContext.broadcast(fit_codebooks(x, min(MAX_LISTS, max(1, count // PER_LIST))))

    usable.mapInArrow(lambda b: _index(b, books, dimension, probes),
                      "id long, list int, probes array<int>, codes binary, error double, vector binary"
                      ).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    lengths = index.groupBy("list").agg(F.ceil(F.count("*") / LIST_BLOCK).alias("blocks"))
    asked = index.select(F.explode("probes").alias("list")).groupBy("list").agg(
        F.ceil(F.count("*") / QUERY_BLOCK).alias("turns"))
    cuts = F.broadcast(lengths.join(asked, "list"))  # MAX_LISTS rows at most
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    key = F.concat_ws("/", "at", "block", "turn").alias("key")
    members = index.withColumn("at", F.col("list")).join(cuts, "list").withColumn("block", own("blocks")).withColumn(
        "turn", upto("turns")).select(key, F.lit(False).alias("asks"), "id", "list", "probes", "codes", "error", "vector")
    queries = index.select("id", F.col("list").alias("home"), "vector", F.explode("probes").alias("list")).join(
        cuts, "list").withColumn("at", F.col("list")).withColumn("turn", own("turns")).withColumn(
        "block", upto("blocks")).select(key, F.lit(True).alias("asks"), "id", F.col("home").alias("list"),
                                        F.lit(None).cast("array<int>").alias("probes"), F.lit(None).cast("binary").alias("codes"),
                                        F.lit(None).cast("double").alias("error"), "vector")
    members.union(queries).repartition("key").sortWithinPartitions("key", "asks").mapInArrow(
        lambda b: _search_blocks(b, books, low), "a long, b long, edge boolean").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.where("NOT edge").groupBy("a").agg(F.sum("b").alias("n_links"))
    groups = connected_components(links.where("edge").select("a", "b"))
    return (rows.select("id").join(counts, F.col("id") == F.col("a"), "left")
            .join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))
