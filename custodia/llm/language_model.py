"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a word from the vectors of the two words before it (Mnih and Hinton, 2007).
It is trained by noise-contrastive estimation (Mnih and Teh, 2012) over all training texts: each
task runs through its own texts from common starting weights, and the weights are averaged.

Its output has one symbol for each of the most frequent words and one for each class of similar
endings among the rest.  With so few symbols the normalising sums of all contexts are a few
matrix products.  Inside a class, words share its probability by their smoothed counts, which
cover the whole corpus.  So every word has a probability, unseen ones included, and they add up
to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, functions as F

from custodia.llm.samples import held_out
from custodia.llm.words import VALUES, find_words, hash_words, mix, slices, text_buffer
from custodia.session import run_folder

WORDS = 384           # output symbols for single words
CLASSES = 128         # output symbols for classes of the rest
SYMBOLS = WORDS + CLASSES
WIDTH = 24            # length of a word's vector
NOISE = 64            # noise words per batch of training words
BATCH = 4_096
LEAST_TOKENS = 1_000_000  # a task with fewer words goes through them again, up to 8 times
SMOOTHING = 0.1
BROADCAST_COUNTS = 200_000  # counts of so many frequent words go to every task; the rest is joined
END = -1              # the token that ends every text; word hashes are not negative


def token_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts with an END after each, the class of each, and where texts start."""
    data, offsets = text_buffer(column)
    starts, ends, first = find_words(data, offsets)
    words = (hash_words(data, starts, ends) >> np.uint64(1)).astype(np.int64)
    last, before = data[ends - 1], data[np.maximum(ends - 2, starts)]
    kind = (mix(VALUES[last] * np.uint64(3) + VALUES[before]) % np.uint64(CLASSES)).astype(np.int64)
    at = first[1:]
    return np.insert(words, at, END), np.insert(kind, at, 0), first + np.arange(len(first))


@dataclass
class Vocabulary:
    """The words with their own symbol, by hash, and how often each symbol occurs."""
    words: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    def encode(self, words: np.ndarray, kind: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.symbols[at], WORDS + kind)


def contexts(symbols: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each; before a text there are ends."""
    one, two = np.roll(symbols, 1), np.roll(symbols, 2)
    starts = first[:-1][first[:-1] < len(symbols)]
    one[starts] = two[starts] = end
    second = starts + 1
    two[second[second < len(symbols)]] = end
    return one, two


def first_weights(noise: np.ndarray) -> dict[str, np.ndarray]:
    """``r`` and ``q``: vectors of words as context and as target; ``c1, c2``: weight of each place."""
    rng = np.random.default_rng(5)
    w = {"r": rng.normal(0, 0.5, (SYMBOLS, WIDTH)), "q": np.zeros((SYMBOLS, WIDTH)), "b": np.log(noise),
         "c1": np.ones(WIDTH), "c2": np.full(WIDTH, 0.5)}
    return {name: x.astype(np.float32) for name, x in w.items()}


def add_rows(to: np.ndarray, index: np.ndarray, rows: np.ndarray) -> None:
    """``to[index] += rows`` where ``index`` may repeat."""
    order = np.argsort(index, kind="stable")
    index = index[order]
    first = np.flatnonzero(np.diff(index, prepend=-1))
    to[index[first]] += np.add.reduceat(rows[order], first)


def train_batch(w: dict, squares: dict, log_noise: np.ndarray, target, one, two, drawn, rate: float = 0.15) -> None:
    """One Adagrad step: tell each target from the ``drawn`` noise words in its context."""
    r1, r2, q, noise_q = w["r"][one], w["r"][two], w["q"][target], w["q"][drawn]
    h = r1 * w["c1"] + r2 * w["c2"]
    bias = w["b"] - log_noise - np.float32(math.log(len(drawn)))
    chance = lambda s: 1 / (1 + np.exp(-np.clip(s, -30, 30)))
    up = 1 - chance((h * q).sum(1) + bias[target])
    down = -chance(h @ noise_q.T + bias[drawn])
    back = up[:, None] * q + down @ noise_q
    slope = {"r": np.zeros_like(w["r"]), "q": np.zeros_like(w["q"]), "c1": (back * r1).sum(0), "c2": (back * r2).sum(0),
             "b": (np.bincount(target, up, SYMBOLS) + np.bincount(drawn, down.sum(0), SYMBOLS)).astype(np.float32)}
    add_rows(slope["r"], one, back * w["c1"])
    add_rows(slope["r"], two, back * w["c2"])
    add_rows(slope["q"], target, up[:, None] * h)
    add_rows(slope["q"], drawn, down.T @ h)
    for name, g in slope.items():
        g /= len(target)
        squares[name] += g * g
        w[name] += np.float32(rate) * g / np.sqrt(squares[name] + np.float32(1e-10))


def _train(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast):
    v: Vocabulary = vocabulary.value
    noise = (v.counts + 1) / (v.counts + 1).sum()
    w, rng, seen = first_weights(noise), np.random.default_rng(3), 0
    squares, log_noise = {name: np.full_like(x, 1e-6) for name, x in w.items()}, np.log(noise).astype(np.float32)
    end = int(v.symbols[np.searchsorted(v.words, END)])
    for batch in slices(batches, 0):
        words, kind, first = token_stream(batch.column(0))
        if not len(words):
            continue
        symbols = v.encode(words, kind)
        one, two = contexts(symbols, first, end)
        for _ in range(min(8, -(-LEAST_TOKENS // len(words))) if not seen else 1):
            order = rng.permutation(len(symbols))
            for start in range(0, len(order), BATCH):
                part = order[start:start + BATCH]
                train_batch(w, squares, log_noise, symbols[part], one[part], two[part],
                            rng.choice(SYMBOLS, NOISE, p=noise))
        seen += len(words)
    if seen:
        flat = np.concatenate([w[name].ravel() for name in sorted(w)])
        yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([flat.tolist()], pa.list_(pa.float64()))],
                                         names=["seen", "weights"])


@dataclass
class Model:
    """Log10 probabilities as tables over symbols: ``near[s1, w] + far[s2, w] - norm[s1, s2]``."""
    near: np.ndarray
    far: np.ndarray
    norm: np.ndarray

    @classmethod
    def from_weights(cls, flat: np.ndarray) -> Model:
        shapes, w, at = first_weights(np.ones(SYMBOLS)), {}, 0
        for name in sorted(shapes):
            w[name] = flat[at:at + shapes[name].size].reshape(shapes[name].shape)
            at += shapes[name].size
        w = {name: x.astype(np.float64) for name, x in w.items()}
        near = (w["r"] * w["c1"]) @ w["q"].T + w["b"]
        far = (w["r"] * w["c2"]) @ w["q"].T
        norm = np.empty((SYMBOLS, SYMBOLS))
        for s in range(SYMBOLS):  # all contexts that share the nearer word at once
            z = near[s] + far
            top = z.max(1)
            norm[s] = top + np.log(np.exp(z - top[:, None]).sum(1))
        return cls(*((x / math.log(10)).astype(np.float32) for x in (near, far, norm)))

    def log10(self, symbols: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return (self.near[one, symbols] + self.far[two, symbols] - self.norm[one, two]).astype(np.float64)


def _count(batches: Iterator[pa.RecordBatch]):
    for batch in slices(batches, 0, 30_000_000):
        words, kind, _ = token_stream(batch.column(0))
        unique, at, n = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(unique), pa.array(kind[at]), pa.array(n)], names=["word", "kind", "n"])


def _score(batches: Iterator[pa.RecordBatch], shared: Broadcast):
    """Per text, what the frequent words give; the hashes of its other words are left to a join."""
    vocabulary, model, known, counts, class_log = shared.value
    end = int(vocabulary.symbols[np.searchsorted(vocabulary.words, END)])
    row = TaskContext.get().partitionId() << 33
    for batch in slices(batches, 2):
        words, kind, first = token_stream(batch.column(2))
        symbols = vocabulary.encode(words, kind)
        value = model.log10(symbols, *contexts(symbols, first, end))
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        frequent = known[at] == words
        base = np.where(frequent, np.log10(counts[at] + SMOOTHING), 0)
        in_class = symbols >= WORDS
        value += np.where(in_class, base - class_log[np.maximum(symbols - WORDS, 0)], 0)
        rare = np.concatenate([[0], np.cumsum(~frequent)])[first].astype(np.int32)
        total = lambda x: np.add.reduceat(x, first[:-1]) if batch.num_rows else np.zeros(0)
        yield pa.RecordBatch.from_arrays([
            pa.array(row + np.arange(batch.num_rows)), batch.column(0), batch.column(1),
            pa.array(np.diff(first)), pa.array(total(frequent.astype(np.int64)).astype(np.int64)),
            pa.array(total(base)), pa.array(total(value)),
            pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~frequent]))],
            names=["row", "id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
        row += batch.num_rows


def frequent_words(counts: DataFrame) -> pd.DataFrame:
    """Up to BROADCAST_COUNTS of the most frequent words, most frequent first.

    A least frequency is found from a small histogram, so the driver gets no more rows than it keeps.
    """
    level = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > BROADCAST_COUNTS:
            break
        least = row["level"]
    found = counts.where(level >= least if least is not None else F.lit(False)).toPandas()
    return found.sort_values(["n", "word"], ascending=[False, True])


def text_log_probabilities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    Texts are words between white space, with A-Z in lower case, and one end.  ``score`` is the
    text's total log10 probability under the model, and ``base_score`` that under smoothed word
    counts.  ``n_known`` counts the tokens that occur in training texts, which are those with a
    crc32 of their id that ``folds`` does not divide.

    NULL texts are empty: just an end.  Rows with a NULL id are scored and learned from.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    kind = docs.select(F.col(f"`{id_col}`")).dtypes[0][1]
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).withColumn(
        "held_out", held_out(folds=folds))
    learn = rows.where("NOT held_out").select("text")
    learn.mapInArrow(_count, "word long, kind long, n long").groupBy("word").agg(
        F.min("kind").alias("kind"), F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts)

    own = np.union1d(top["word"].to_numpy(np.int64)[:WORDS - 1], [END])
    words = counts.join(F.broadcast(spark.createDataFrame([(int(x),) for x in own], "word long")), "word", "left_anti")
    classes = {r["kind"]: (r["n"], r["v"]) for r in words.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    frequency = np.zeros(SYMBOLS)
    frequency[:len(own)] = top.set_index("word")["n"].reindex(own).fillna(0).to_numpy()
    for k, (n, _) in classes.items():
        frequency[WORDS + k] = n
    class_log = np.array([math.log10(n + SMOOTHING * (v + 1)) for n, v in (classes.get(k, (0, 0)) for k in range(CLASSES))])
    vocabulary = Vocabulary(own, np.arange(len(own)), frequency)

    sent = spark.sparkContext.broadcast(vocabulary)
    trained = learn.mapInArrow(lambda b: _train(b, sent), "seen double, weights array<double>").select(
        "seen", F.posexplode("weights").alias("i", "w")).groupBy("i").agg(
        (F.sum(F.col("seen") * F.col("w")) / F.sum("seen")).alias("w")).toPandas().sort_values("i")["w"].to_numpy()
    if not len(trained):
        start = first_weights((frequency + 1) / (frequency + 1).sum())
        trained = np.concatenate([start[name].ravel() for name in sorted(start)])
    top = top.sort_values("word")
    known, n = (top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)) if len(top) else (np.array([-2]), np.array([0]))
    shared = spark.sparkContext.broadcast((vocabulary, Model.from_weights(trained), known, n, class_log))
    rows.select("doc_id", "held_out", "text").mapInArrow(
        lambda b: _score(b, shared), f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, "
                                     "base double, score double, rare array<long>").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    each = math.log10(tokens + SMOOTHING * (distinct + 1))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + more - each * F.col("n_tokens")).alias("base_score"),
        (F.col("score") + more).alias("score"))
