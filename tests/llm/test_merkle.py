"""Merkle roots and proofs against a plain recursive version."""

import hashlib

from pyspark.sql import functions as F

from custodia.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The end of the tree over ``nodes`` and the siblings on each node's way."""
    if len(nodes) < 2:
        return nodes[0], [[] for _ in nodes]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    end, above = tree([sha("".join(run)) for run in runs])
    return end, [[("".join(run[:i]), "".join(run[i + 1:]))] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def test_roots_and_proofs(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)  # blocks of 9 rows, so that 100 rows need several tiers
    monkeypatch.setattr(merkle, "WIDTH", 9)
    sizes = {None: 1, "": 3, "a": 100, "b": 10, "z": 28, "é": 9}
    rows = [(i, group, f"text {i}", "x") for group, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, source string, text string, n string").repartition(5)
    leaves = table.select("*", merkle.leaf_digest(F.col("id"), F.col("text")).alias("leaf"))
    got = merkle.merkle_proofs(leaves, "source", "id").withColumn("end", merkle.folded(F.col("leaf"), F.col("path"))).collect()

    leaf = lambda i: sha(f"{len(str(i))}:{i}{len(f'text {i}')}:text {i}")
    trees = {g: tree([leaf(i) for i in range(n)]) for g, n in sizes.items()}
    root, above = tree([end for end, _ in trees.values()])
    expected = {(g, i): (trees[g][0], trees[g][1][i] + above[k]) for k, (g, n) in enumerate(sizes.items()) for i in range(n)}
    assert {(r["source"], r["id"]): (r["subroot"], [tuple(p) for p in r["path"]]) for r in got} == expected
    assert {(r["root"], r["end"], r["n"]) for r in got} == {(root, root, "x")}


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = spark.createDataFrame([(1, "a\nb"), (2, None), (2, None)], "id long, text string").withColumn("g", F.lit(1))
    leaves = rows.select("g", "id", merkle.leaf_digest(F.col("id"), F.col("text")).alias("leaf"),
                         merkle.leaf_digest(F.col("id"), F.replace("text", F.lit("\n"), F.lit(""))).alias("received"))
    proofs = merkle.merkle_proofs(leaves, "g", "id")
    same = proofs.select("id", (merkle.folded(F.col("received"), F.col("path")) == F.col("root")).alias("same"))
    assert sorted(map(tuple, same.collect())) == [(1, False), (2, True), (2, True)]
    assert merkle.merkle_proofs(leaves.limit(0), "g", "id").count() == 0
