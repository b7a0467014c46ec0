"""Similarity joins against brute force, on made-up rows with odd ones among them."""

from collections import defaultdict
import random

import numpy as np
import pytest

from custodia.llm.components import connected_components
from custodia.llm.jaccard import BLOCK_SHINGLES, jaccard_groups
import custodia.llm.jaccard as jaccard
from custodia.llm.vectors import near_vectors


def smallest_reachable(nodes, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(nodes):
        todo = [start] if start not in out else []
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 160), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [e for e in edges if None not in e and e[0] != e[1]]
    assert got == smallest_reachable({x for e in real for x in e}, real)


def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", "   ", "one", "One", "one two", "x " * 3000]
    common = " ".join(rng.choice(words) for _ in range(60))   # a passage that many texts share
    for size in (8, 30, 120):
        base = [rng.choice(words) for _ in range(size)]
        for edits in range(12):
            copy = list(base)
            for _ in range(edits // 2):
                copy[rng.randrange(size)] = rng.choice(words)
            out.append(" ".join(copy))
    out += [common + " " + " ".join(rng.choice(words) for _ in range(rng.choice([3, 20, 60]))) for _ in range(40)]
    return out


@pytest.mark.parametrize("words, percent, block", [(3, 90, BLOCK_SHINGLES), (5, 80, BLOCK_SHINGLES), (2, 60, 300)])
def test_groups_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)   # a small block cuts groups into pairs of blocks
    made = dict(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in made.items()], "doc_id long, text string, n string")
    sets = {}
    for i, t in made.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = jaccard_groups(docs, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def test_no_documents(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(30, 16))
    x = np.concatenate([centers + s * rng.normal(size=(30, 16)) for s in (0, 0.1, 0.2, 0.4)])
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] + [1.0] * 15), (904, [None] + [1.0] * 15),
             (905, [1.0]), (None, rows[0][1])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    want = smallest_reachable(range(len(x)), zip(*np.nonzero(near)))
    assert near.sum() > 50 and len(got) == len(rows)
    assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert [got[i].component_id for i in range(len(x))] == [want[i] for i in range(len(x))]
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 906))
