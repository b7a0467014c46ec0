"""A text quality score learned from trusted good texts and unlabelled web text.

No text is marked as bad for the learner.  A small network minimises the non-negative unbiased
risk of Kiryo et al. ("Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017):
the unlabelled texts count as bad, and what the good ones among them add to that is taken off
again with the help of the class prior.  The prior comes from the data as well: it is the
smallest ratio of unlabelled to trusted texts above any score of a first classifier (Garg et
al., "Mixture Proportion Estimation and PU Learning", 2021).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from custodia.llm.samples import held_out, sampled_texts
from custodia.llm.words import find_words, hash_words, slices, text_buffer

SAMPLE = 3_000   # texts of either kind that the model is fitted on, at most
CHUNK = 1 << 21

# One class per ASCII punctuation mark, and classes for other kinds of characters.
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASS = np.zeros(256, np.int64)
_CLASS[_MARKS] = np.arange(1, len(_MARKS) + 1)
_CLASS[48:58] = len(_MARKS) + 1
_CLASS[65:91] = len(_MARKS) + 2
_CLASS[10] = len(_MARKS) + 3
_CLASS[[32, 9, 13]] = len(_MARKS) + 4
_CLASS[128:] = len(_MARKS) + 5
_CLASS[:9] = len(_MARKS) + 6
CLASSES = len(_MARKS) + 7
FEATURES = CLASSES + 5


def features(column: pa.Array) -> np.ndarray:
    """Shares of character classes, repetition, word length and size of each text."""
    data, offsets = text_buffer(column)
    starts, ends, first = find_words(data, offsets)
    h = hash_words(data, starts, ends)
    out = np.zeros((len(offsets) - 1, FEATURES))
    size, words = np.diff(offsets), np.diff(first)
    for doc in range(len(size)):  # long texts are counted piece by piece
        for a in range(offsets[doc], offsets[doc + 1], CHUNK):
            out[doc, :CLASSES] += np.bincount(_CLASS[data[a:min(a + CHUNK, offsets[doc + 1])]], minlength=CLASSES)
        own = h[first[doc]:first[doc + 1]]
        if len(own):
            out[doc, CLASSES] = (own[1:] == own[:-1]).sum() / len(own)
            out[doc, CLASSES + 1] = 1 - len(np.unique(own)) / len(own)
    out[:, :CLASSES] /= np.maximum(size, 1)[:, None]
    out[:, :CLASSES + 2] = np.sqrt(out[:, :CLASSES + 2])
    out[:, CLASSES + 2] = np.log1p(size / np.maximum(words, 1))
    out[:, CLASSES + 3] = np.log1p(words) / 5
    out[:, CLASSES + 4] = words == 0
    return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Network:
    """One hidden layer over standardised features."""
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x):
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return x, np.tanh(x @ self.weights[0] + self.weights[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.hidden(x)[1] @ self.weights[2] + self.weights[3][0])


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, hidden: int = 16, steps: int = 1500) -> Network:
    """Minimise the risk with Adam.  Without ``prior``, just tell good from unlabelled texts."""
    rng = np.random.default_rng(11)
    every = np.concatenate([good, unlabelled])
    d = every.shape[1]
    net = Network(every.mean(0), every.std(0) + 0.02, [
        rng.normal(0, d ** -0.5, (d, hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)])
    m, v = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1):
        p, u = good[rng.integers(0, len(good), 256)], unlabelled[rng.integers(0, len(unlabelled), 256)]
        x, a = net.hidden(np.concatenate([p, u]))
        s = _sigmoid(a @ net.weights[2] + net.weights[3][0])
        is_good = np.arange(512) < 256
        # Slope of the logistic loss by the output, as a good (s - 1) and as a bad text (s).
        if prior is None:
            slope = np.where(is_good, s - 1, s) / 512
        else:
            bad_risk = -np.log1p(-np.minimum(s, 1 - 1e-12))
            rest = bad_risk[~is_good].mean() - prior * bad_risk[is_good].mean()
            as_bad = np.where(is_good, -prior * s, s) / 256
            # A negative risk of the bad texts means overfitting: step back up from it.
            slope = np.where(is_good, prior * (s - 1), 0) / 256 + as_bad if rest >= 0 else -as_bad
        back = slope[:, None] * net.weights[2] * (1 - a * a)
        gradients = [x.T @ back, back.sum(0), a.T @ slope, np.array([slope.sum()])]
        for i, g in enumerate(gradients):
            g = g + 1e-4 * net.weights[i]
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.999 * v[i] + 0.001 * g * g
            net.weights[i] -= 0.01 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return net


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones."""
    net = fit(good[::2], unlabelled[::2], None, steps=600)
    p, u = np.sort(net.score(good[1::2])), np.sort(net.score(unlabelled[1::2]))
    if not len(p) or not len(u):
        return 0.5
    over_p = 1 - np.searchsorted(p, p) / len(p)
    over_u = 1 - np.searchsorted(u, p) / len(u)
    slack = np.sqrt(np.log(20) / 2) * (len(p) ** -0.5 + len(u) ** -0.5)
    best = np.argmin((over_u + slack) / over_p)
    return float(np.clip(over_u[best] / over_p[best], 0.05, 0.98))


def _score(batches: Iterator[pa.RecordBatch], net: Broadcast):
    for batch in slices(batches, 2):
        score = net.value.score(features(batch.column(2))) if batch.num_rows else np.zeros(0)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)],
                                         names=["id", "held_out", "score"])


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """``id_col, held_out, score, predicted`` of every row of ``docs``.

    ``score`` is near 1 for texts like those that ``labels`` marks with 1.  The model sees up to
    ``sample`` such texts and as many without a label, none of them held out.  Whole texts are
    scored.  A NULL text counts as empty; both get the score of a text without words.  Rows with
    a NULL id are scored and never learned from.  Without any trusted text every score is 0.5.
    """
    spark = docs.sparkSession
    kind = docs.select(F.col(f"`{id_col}`")).dtypes[0][1]
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    marks = labels.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{label_col}`").alias("label"))
    every = rows.select("doc_id").where(~held_out())
    good = sampled_texts(rows, marks.where("label = 1").where(~held_out()), sample)
    others = sampled_texts(rows, every.join(marks.where("label IS NOT NULL"), "doc_id", "left_anti"), sample)
    if good and not others:
        others = sampled_texts(rows, every, sample)
    if not good:
        return rows.select(F.col("doc_id").alias(id_col), held_out().alias("held_out"), F.lit(0.5).alias("score"),
                           F.lit(int(0.5 >= threshold)).alias("predicted"))
    good, others = features(pa.array(good)), features(pa.array(others))
    net = spark.sparkContext.broadcast(fit(good, others, estimate_prior(good, others)))
    return rows.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        lambda b: _score(b, net), f"id {kind}, held_out boolean, score double").select(
        F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
