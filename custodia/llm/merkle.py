"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group, in order, are hashed in runs of three, the results
again, and so on until one digest is left.  The groups' digests form a tree of the same kind,
whose end is the root.  A row and the digests beside its path are enough to compute the root, so
a single changed row is found without reading any other.

Trees are built in blocks of ``3**LEVELS`` consecutive nodes.  A node's rank, written in base 3,
has one digit per level of its block.  Grouping by all digits but the last nests three sibling
structs in their parent, grouping again nests three parents, until one struct holds the block.
The digests of whole blocks are the nodes of the next blocks.  Inside a block, the struct is
transformed and exploded level by level into one proof per node, without a join.  The part of a
proof above a block is the same for all its nodes and is joined once per block.  So no value grows with the table,
however large a group is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from custodia.session import run_folder

LEVELS = 5
WIDTH = 3 ** LEVELS

STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 byte count, ``:`` and text; NULL is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ranked(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their rank in the group, from 0, and the group's size ``n``.

    Rows are range-partitioned by group and order, so a large group is spread over tasks.  They
    are written once, as a second evaluation could cut the ranges elsewhere.
    """
    placed = _saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("at", F.monotonically_increasing_id()), f"{folder}/placed")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(
        F.min("at").alias("first"), F.count("*").alias("here"))
    whole = Window.partitionBy("g")
    before = F.coalesce(F.sum("here").over(whole.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("g", "p", (before - F.col("first")).alias("shift"), F.sum("here").over(whole).alias("n"))
    return (placed.join(parts, placed[group].eqNullSafe(parts["g"]) & (placed["part"] == parts["p"]))
            .withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "g", "p", "shift"))


def _nest(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """One row per block of ``nodes`` (``group, n, rank, h``): ``block``, its digest ``h`` and its ``tree``."""
    digits = [F.expr(f"rank div {3 ** level} % 3").cast("int").alias(f"d{level}") for level in range(LEVELS)]
    rows = nodes.select("group", "n", F.expr(f"rank div {WIDTH}").alias("block"), *digits, "h", *payload)
    rows = rows.repartition("group", "block")  # once: the groupings below keep these keys
    inner = payload
    for level in range(LEVELS):
        above = ["group", "n", "block", *(f"d{i}" for i in range(level + 1, LEVELS))]
        siblings = F.collect_list(F.struct(F.col(f"d{level}").alias("digit"), "h", *inner))
        rows = rows.groupBy(*above).agg(F.array_sort(siblings, lambda a, b: a["digit"] - b["digit"]).alias("kids"))
        # A digest that is alone on its level is the end of its tree and not hashed again.
        rows = rows.withColumn("h", F.when(F.col("n") > 3 ** level, digest(F.array_join("kids.h", "")))
                               .otherwise(F.col("kids")[0]["h"]))
        inner = ["kids"]
    return rows.select("group", "n", "block", "h", F.col("kids").alias("tree"))


def _step(level: int) -> Column:
    """The siblings of child ``i`` of ``tree``, if its level is hashed: none or one entry of a path."""
    side = lambda chosen: F.array_join(F.filter("tree.h", chosen), "")
    both = F.struct(side(lambda _, j: j < F.col("i")).alias("left"), side(lambda _, j: j > F.col("i")).alias("right"))
    return F.when(F.col("n") > 3 ** level, F.array(both)).otherwise(F.array().cast(STEPS))


def _grown(nodes: DataFrame, payload: list[str], folder: str) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of those, and so on, until each group has a single one."""
    tiers = [_saved(_nest(nodes, payload), f"{folder}/0")]
    while (tiers[-1].agg(F.max("n")).first()[0] or 0) > WIDTH:
        upper = tiers[-1].select("group", F.ceil(F.col("n") / WIDTH).alias("n"), F.col("block").alias("rank"),
                                 F.col("block").alias("of"), "h")
        tiers.append(_saved(_nest(upper, ["of"]), f"{folder}/{len(tiers)}"))
    return tiers


def merkle_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with its ``subroot`` (the digest of its group), the ``root`` and its ``path``.

    ``leaf`` holds the rows' digests, for instance from ``leaf_digest``.  Groups are ordered by
    name and rows by ``order``, NULL first, texts by their bytes; rows that tie are ordered by
    digest, so repeated rows give the same tree in any partitioning.  ``path`` is an array from the
    leaf up; an entry holds the concatenated digests ``left`` and ``right`` of the node, both empty
    if it was hashed alone.  An empty table gives no rows.  Other columns of ``leaves`` are
    returned as they are.
    """
    folder = run_folder(leaves.sparkSession, "merkle")
    row = F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("row")
    rows = _saved(leaves.select(F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"),
                                F.col(f"`{leaf}`").alias("h"), row), f"{folder}/leaves")
    tiers = _grown(_ranked(rows, "group", ["order", "h"], f"{folder}/rows"), ["row"], f"{folder}/blocks")
    subroots = tiers[-1].select(F.lit(0).alias("all"), F.col("group").alias("of"), "h")
    groups = _ranked(subroots, "all", ["of"], f"{folder}/groups").withColumnRenamed("all", "group")
    top = _grown(groups, ["of"], f"{folder}/top")

    # From the root down: each tier's nodes get their path, and with it the blocks that they are.
    known = top[-1].select("group", "block", F.array().cast(STEPS).alias("above"), F.col("h").alias("root"))
    for tier in reversed(top):
        found = _below(tier, known, ["of"], ["root"])
        known = found.select("group", F.col("of").alias("block"), F.col("path").alias("above"), "root")
    known = found.select(F.col("of").alias("group"), F.lit(0).cast("long").alias("block"),
                         F.col("path").alias("above"), F.col("h").alias("subroot"), "root")
    for tier in reversed(tiers[1:]):
        found = _below(tier, known, ["of"], ["subroot", "root"])
        known = found.select("group", F.col("of").alias("block"), F.col("path").alias("above"), "subroot", "root")
    return _below(tiers[0], known, ["row"], ["subroot", "root"]).select("row.*", "subroot", "root", "path")


def _below(tier: DataFrame, known: DataFrame, payload: list[str], kept: list[str]) -> DataFrame:
    """The nodes in the blocks of ``tier``, whose own paths are ``known``, with their ``path``."""
    known = known.withColumnsRenamed({"group": "g", "block": "b"})
    rows = tier.drop("h").join(known, tier["group"].eqNullSafe(known["g"]) & (tier["block"] == known["b"]))
    for level in reversed(range(LEVELS)):
        inner = ["kids"] if level else payload
        rows = rows.select("group", "n", *kept, "above", "tree", F.posexplode("tree").alias("i", "kid")).select(
            "group", "n", *kept, F.concat(_step(level), "above").alias("above"), "kid.h", *(f"kid.{c}" for c in inner))
        rows = rows.withColumnRenamed("kids", "tree")
    return rows.withColumnRenamed("above", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda h, step: digest(step["left"], h, step["right"]))


def proof_digest(path: Column) -> Column:
    """One digest of all sibling digests in a path."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))
