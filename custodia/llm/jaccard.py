"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

The join is a blocked sparse matrix product: rows are documents, columns are n-grams, and
the product of the incidence matrix with its transpose holds the overlap of every pair.

1. Documents with equal n-gram sets collapse to one representative.
2. A bound that follows from the sizes keeps most rows out of the product.  A document of n
   n-grams can only link if all but ``n - ceil(p * n)`` of them occur elsewhere, so it is
   enough to index its rarest n-grams (counted over all documents).  Documents that meet in
   no index list are finished.
3. Documents that meet, directly or through others, form a block.  The blocks' products are
   accumulated exactly, and pairs below the size-derived overlap are discarded.  Large blocks
   are cut into pairs of smaller ones, and only pairs of similar size meet.  A block returns
   a forest of its links, never all pairs.

The result is exact, apart from collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from custodia.llm.components import connected_components, forest
from custodia.llm.words import find_words, hash_words, mix, slices, text_buffer
from custodia.session import run_folder

BLOCK_SHINGLES = 1_000_000
PRODUCT_BYTES = 32_000_000  # of overlaps held at once
DENSE_CELLS = 10_000_000
BROADCAST_IDS = 2_000_000  # up to so many ids go to every task; for more, the texts are shuffled
TOP = 1 << 63

# Share of all n-grams that are counted, per unit of allowed distance: 1 is what the bound needs
# at least, and more of them tell common from rare ones better.
SHARE = 1.7

# The index holds n-grams without these low bits.  Two that fall together can only add candidates.
DROPPED_BITS = 15


def _counted_below(share: float) -> int:
    """N-grams below this hash are counted; a multiple of 2**DROPPED_BITS."""
    return (min(TOP, int(TOP * share)) >> DROPPED_BITS) << DROPPED_BITS


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes (below 2**63) of each text's word n-grams."""
    data, offsets = text_buffer(column)
    starts, ends, first = find_words(data, offsets)
    h = hash_words(data, starts, ends)
    odd = [np.uint64(2 * i + 3) for i in range(words)]
    grams = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for i in range(words):
        grams = mix(grams * odd[i] + h[i:i + len(grams)])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            s = np.sort(grams[a:b - words + 1] >> np.uint64(1))
            s = s[np.concatenate([[True], s[1:] != s[:-1]])]
        elif b > a:  # fewer words than an n-gram has: the whole sequence is one
            whole = np.full(1, b - a, np.uint64)
            for x in h[a:b]:
                whole = mix(whole * np.uint64(31) + x)
            s = whole >> np.uint64(1)
        else:
            s = np.zeros(0, np.uint64)
        out.append(s.astype(np.int64))
    return out


def _describe(batches: Iterator[pa.RecordBatch], words: int, percent: int, share: float):
    """Per text: set size, a 128-bit signature of the set, and its lowest hashes."""
    limit = min(_counted_below(share), TOP - 1)
    for batch in slices(batches, 1):
        n, one, two, inside, low = [], [], [], [], []
        for s in shingle_sets(batch.column(1), words):
            u = s.view(np.uint64)
            n.append(len(s))
            one.append(int(mix(u).sum().view(np.int64)) if len(s) else 0)
            two.append(int(mix(u ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)) if len(s) else 0)
            k = int(np.searchsorted(s, limit))
            inside.append(k)
            low.append(s[:max(k, prefix_length(len(s), percent))] >> DROPPED_BITS)
        ends = np.cumsum([0] + [len(x) for x in low]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(low) if low else np.zeros(0, np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
             pa.array(inside, pa.int64()), lists], names=["id", "n", "s1", "s2", "inside", "low"])


def prefix_length(n: int, percent: int) -> int:
    """Two sets that link share one of this many first elements, in any common order."""
    return n + (-percent * n // 100) + 1 if n else 0


def _sets(batches: Iterator[pa.RecordBatch], words: int):
    for batch in slices(batches, 1):
        sets = shingle_sets(batch.column(1), words)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                         names=["id", "grams"])


def link_block(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int):
    """A forest over the links of one block; with two sides, over those between them."""
    size = np.array([len(s) for s in sets])
    m, flat, owner = len(sets), np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(new) - 1
    often = np.bincount(column)
    keep = often[column] > 1  # an n-gram of one document adds to no overlap
    column, owner = column[keep], owner[keep]
    if not len(column):
        return ids[:0], ids[:0]
    _, column = np.unique(column, return_inverse=True)
    often = np.bincount(column)
    first = np.cumsum(often) - often
    by_row = np.argsort(owner, kind="stable")
    row_columns, row_end = column[by_row], np.cumsum(np.bincount(owner, minlength=m))
    dense = None
    if m * len(often) <= DENSE_CELLS and 20 * float((often.astype(float) ** 2).sum()) > float(m) * m * len(often) / 2:
        dense = np.zeros((m, len(often)), np.float32)
        dense[owner, column] = 1
    label, found_a, found_b = np.arange(m), [], []
    rows = np.flatnonzero(side == 0)
    across = (side == 1).any()
    at_once = max(1, PRODUCT_BYTES // (8 * m))
    for start in range(0, len(rows), at_once):
        part = rows[start:start + at_once]
        if dense is not None:
            overlap = np.rint(dense[part] @ dense.T).astype(np.int64)
        else:
            overlap = np.zeros((len(part), m), np.int64)
            for k, row in enumerate(part):
                cols = row_columns[(row_end[row - 1] if row else 0):row_end[row]]
                counts = often[cols]
                at = np.repeat(first[cols] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                overlap[k] = np.bincount(owner[at], minlength=m)
        links = overlap * (100 + percent) >= percent * (size[part][:, None] + size[None, :])
        links &= label[part][:, None] != label[None, :]
        if across:
            links &= side[None, :] == 1
        i, j = np.nonzero(links)
        if len(i):
            a, b = forest(np.concatenate([part[i], np.arange(m)]), np.concatenate([j, label]))
            label = np.arange(m)
            label[a] = b
            a, b = forest(part[i], j)
            found_a.append(ids[a])
            found_b.append(ids[b])
    if not found_a:
        return ids[:0], ids[:0]
    return forest(np.concatenate(found_a), np.concatenate(found_b))


def _link(batches: Iterator[pa.RecordBatch], percent: int):
    """Blocks arrive sorted by key; a run of small ones is multiplied at once."""
    keys, ids, sides, sets, held = [], [], [], [], 0

    def product(upto: int):
        two = np.array([s is not None and s == 1 for s in sides[:upto]], np.int8)
        a, b = link_block(np.array(ids[:upto]), sets[:upto], two, percent)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        for key, i, side, grams in zip(*(batch.column(c).to_pylist() for c in range(4))):
            if keys and key != keys[-1] and (held >= BLOCK_SHINGLES // 4 or "/" in key or "/" in keys[-1]):
                yield product(len(keys))
                keys, ids, sides, sets, held = [], [], [], [], 0
            keys.append(key)
            ids.append(i)
            sides.append(side)
            sets.append(np.frombuffer(grams, np.int64))
            held += len(sets[-1])
    if keys:
        yield product(len(keys))


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """``key, side`` of every block product a document takes part in.

    A group of up to BLOCK_SHINGLES n-grams is one block.  A larger one is cut by size class
    (documents can only link inside a class or with the next one) and then by a hash.
    """
    step = -math.log(percent / 100) if percent < 100 else 1e-9
    members = members.withColumn("class", F.floor(F.log(F.col("n").cast("double")) / step + 1e-9))
    parts = members.groupBy("group", "class").agg(F.sum("n").alias("mass"))
    parts = parts.select("group", "class", F.ceil(F.col("mass") / BLOCK_SHINGLES).alias("cuts"), "mass")
    whole = parts.groupBy("group").agg(F.sum("mass").alias("total"), F.map_from_entries(
        F.collect_list(F.struct("class", "cuts"))).alias("cuts"))
    cut = members.join(whole, "group")
    small = cut.where(F.col("total") <= BLOCK_SHINGLES).select(
        "id", F.col("group").cast("string").alias("key"), F.lit(0).alias("side"))
    cuts = lambda c: F.coalesce(F.try_element_at("cuts", c), F.lit(0))
    own = F.pmod(F.xxhash64("id"), cuts(F.col("class")))
    name = lambda c, i, d, j: F.concat_ws("/", "group", c, i, d, j)
    upto = lambda c: F.when(cuts(c) > 0, F.sequence(F.lit(0).cast("long"), cuts(c) - 1)).otherwise(
        F.array().cast("array<bigint>"))
    here, above, below = F.col("class"), F.col("class") + 1, F.col("class") - 1
    pairs = F.concat(
        F.transform(upto(here), lambda j: F.struct(
            name(here, F.least(own, j), here, F.greatest(own, j)).alias("key"), (own > j).cast("int").alias("side"))),
        F.transform(upto(above), lambda j: F.struct(name(here, own, above, j).alias("key"), F.lit(0).alias("side"))),
        F.transform(upto(below), lambda j: F.struct(name(below, j, here, own).alias("key"), F.lit(1).alias("side"))))
    large = cut.where(F.col("total") > BLOCK_SHINGLES).select("id", F.explode(pairs).alias("p")).select("id", "p.*")
    return small.union(large)


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id`` of every row of ``docs``.

    Texts are cut at white space, with A-Z in lower case.  A text's set holds its distinct
    runs of ``words`` words; a shorter text is one run.  Two documents link when their sets
    have a Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    id that links reach, the document's own if there is none.

    NULL or empty texts have an empty set and link with nothing.  A row with a NULL id is
    returned with a NULL component.  Rows that repeat an id are one document with several
    texts.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    share = min(1.0, SHARE * (1 - percent / 100) + 0.02)

    texts.mapInArrow(partial(_describe, words=words, percent=percent, share=share),
                     "id long, n long, s1 long, s2 long, inside long, low array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    linkable = sets.where("n > 0 AND id IS NOT NULL")

    same = linkable.groupBy("n", "s1", "s2").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    copies = linkable.join(same.where("copies > 1"), ["n", "s1", "s2"]).where("id <> rep").select("id", "rep")
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    single = linkable.select("id", "n", "inside", "low").join(copies.select("id").distinct(), "id", "left_anti")

    entries = single.select("id", F.explode("low").alias("gram"))
    often = entries.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    shared = entries.join(often, "gram").join(single.select("id", "n", "inside"), "id").withColumn(
        "outside", F.col("gram") >= F.lit(_counted_below(share) >> DROPPED_BITS))
    by_doc = Window.partitionBy("id")
    rank = F.row_number().over(by_doc.orderBy("outside", "df", "gram"))
    common = F.sum((~F.col("outside")).cast("long")).over(by_doc)
    prefix = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1
    room = prefix - (F.col("inside") - F.col("common"))  # after the n-grams that no other document has
    step = -math.log(percent / 100) if percent < 100 else 1e-9
    (shared.withColumn("rank", rank).withColumn("common", common)
     .where((room > 0) & (F.col("outside") | (F.col("rank") <= room)))
     .select("id", "gram", F.floor(F.log(F.col("n").cast("double")) / step + 1e-9).alias("class"))
     .write.parquet(f"{folder}/index"))
    lists = spark.read.parquet(f"{folder}/index").select("id", F.explode(F.array(
        F.xxhash64("gram", "class"), F.xxhash64("gram", F.col("class") + 1))).alias("list"))
    # All documents of a list meet its first one.  Near copies share many lists, but meet once.
    heads = lists.groupBy("list").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    met = connected_components(lists.join(heads.select("list", "head"), "list").where("id <> head").select("id", "head").distinct())
    members = met.join(single.select(F.col("id").alias("node"), "n"), "node").select(
        F.col("node").alias("id"), "n", F.col("component").alias("group"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    wanted = members.select("id").distinct()
    wanted = F.broadcast(wanted) if members.count() <= BROADCAST_IDS else wanted
    grams = texts.join(wanted, "id", "left_semi").mapInArrow(
        partial(_sets, words=words), "id long, grams binary")
    links = (_blocks(members, percent).join(grams, "id").select("key", "id", "side", "grams")
             .repartition("key").sortWithinPartitions("key").mapInArrow(partial(_link, percent=percent), "a long, b long"))
    groups = connected_components(links.union(copies))
    return sets.join(groups, sets["id"] == groups["node"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))
