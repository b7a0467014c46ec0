"""Toxic text found by how well it compresses with two dictionaries.

One Zstandard dictionary is trained on toxic texts, the other on ordinary texts: each holds the
pieces of its sample, whole words or parts of words, that recur there and stand out from the other
sample.  A window of a text is a few words in a row.  If the toxic dictionary shortens it more than
the ordinary one does, that is evidence of toxicity, also when an inflected or compound word is new
and only its stem is known.  A window is written twice, so that the fixed size of a compressed block
does not hide the difference.  How much evidence makes a text toxic is calibrated on labelled texts,
each compressed with dictionaries that were trained without it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F
import zstandard

from custodia.llm.samples import held_out, sampled_rows
from custodia.llm.words import SPACES, find_words, mix, slices, text_buffer

SAMPLE = 2_500        # labelled texts of either kind that the model is fitted on, at most
WORDS = 3             # words in a window
PIECE = 6             # bytes that must recur; a piece is a run of such bytes
PIECE_BITS = 22       # so many bits tell pieces apart
OWN_BYTES = 96 * 1024
DISTINCT = 7.0        # standard errors by which a piece's share in a kind of text must stand out
FOLDS = 3             # parts of the sample; each is calibrated on with dictionaries from the others
LEVELS = (2, 3, 4, 6)  # bytes saved by which windows are counted

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PARAMETERS = dict(window_log=18, hash_log=16, chain_log=16, search_log=5, min_match=6,
                   strategy=zstandard.STRATEGY_LAZY2, write_checksum=False, write_content_size=False,
                   write_dict_id=False)


def _portions(texts: list[str]) -> Iterator[pa.Array]:
    """The texts as columns of up to 500 KB, so that fitting takes little memory."""
    for batch in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])], 0, 500_000):
        yield batch.column(0)


def _buffers(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in lower case as a few byte buffers, with the offsets of each."""
    for column in _portions(texts):
        data, offsets = text_buffer(column)
        if len(data) >= PIECE:
            yield _LOWER[data], offsets


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the PIECE bytes from each place on: their number, their text, and whether one word holds them.

    The space before and after a word counts as part of it.
    """
    n = len(data) - PIECE + 1
    hashes, places = np.zeros(n, np.uint64), np.arange(n)
    for k in range(PIECE):
        hashes = hashes * np.uint64(257) + data[k:n + k]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    spaces = np.concatenate([[0], np.cumsum(np.isin(data, list(SPACES)))])
    whole = (text[:n] == text[PIECE - 1:]) & (spaces[places + PIECE - 1] == spaces[places + 1])
    return (mix(hashes) >> np.uint64(64 - PIECE_BITS)).astype(np.int64), text[:n], whole


def count_pieces(texts: list[str]) -> np.ndarray:
    """In how many texts each piece occurs."""
    out = np.zeros(1 << PIECE_BITS, np.min_scalar_type(FOLDS * len(texts)))
    for data, offsets in _buffers(texts):
        piece, text, whole = _pieces(data, offsets)
        once = np.unique(text[whole] << PIECE_BITS | piece[whole])
        found, n = np.unique(once & ((1 << PIECE_BITS) - 1), return_counts=True)
        out[found] += n.astype(out.dtype)
    return out


def typical(own: np.ndarray, other: np.ndarray, n_own: int, n_other: int, least: float) -> np.ndarray:
    """By how many standard errors each piece stands out in one kind of text; 0 if by less than ``least``."""
    out = np.zeros(len(own), np.float32)
    found = np.flatnonzero(own >= 3)
    mine, theirs = own[found].astype(float), other[found].astype(float)
    a, b = mine / n_own, theirs / n_other
    share = (mine + theirs) / (n_own + n_other)
    error = np.sqrt(share * (1 - share) * (1 / n_own + 1 / n_other))
    stands_out = (a - b) / np.maximum(error, 1e-9)
    out[found] = np.where((a >= 3 * b) & (stands_out >= least), stands_out, 0)
    return out


def train_dictionary(texts: list[str], telling: np.ndarray) -> bytes:
    """The runs of telling pieces in the texts, the most telling last, where they are cheapest to refer to."""
    worth = Counter()
    for data, offsets in _buffers(texts):
        piece, _, whole = _pieces(data, offsets)
        value = np.where(whole, telling[piece], 0).astype(float)
        total, content = np.concatenate([[0], np.cumsum(value)]), data.tobytes()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], value > 0, [False]]).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            worth[content[start:end + PIECE - 1]] += total[end] - total[start]
    return b"".join(sorted(worth, key=lambda run: (worth[run], run)))[-OWN_BYTES:]


@dataclass
class Model:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
        out = []
        for content in (self.toxic, self.ordinary):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=parameters)
            out.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=words))
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def build_dictionaries(toxic: list[str], ordinary: list[str], bad: np.ndarray, good: np.ndarray,
                       distinct: float = DISTINCT) -> tuple[bytes, bytes]:
    """Two dictionaries of equal size from texts and the counts of their pieces."""
    n_bad, n_good = len(toxic), len(ordinary)
    for least in (distinct, 3.0):  # a small sample has nothing that stands out by much
        mine = train_dictionary(toxic, typical(bad, good, n_bad, n_good, least))
        if mine:
            break
    theirs = train_dictionary(ordinary, typical(good, bad, n_good, n_bad, distinct))
    size = max(len(mine), len(theirs), 8)
    return mine.rjust(size), theirs.rjust(size)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of WORDS words, with the space on either side, and its text."""
    starts, ends, first = find_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    head = np.flatnonzero((np.arange(len(starts)) - first[text]) % WORDS == 0)
    text = text[head]
    last = np.minimum(head + WORDS, first[text + 1]) - 1
    return np.maximum(starts[head] - 1, offsets[text]), np.minimum(ends[last] + 1, offsets[text + 1]), text


def evidence(column: pa.Array, model: Model) -> np.ndarray:
    """Per text: how many windows save so many bytes, in all and by length, and the largest saving."""
    data, offsets = text_buffer(column)
    data = _LOWER[data]
    starts, ends, text = windows(data, offsets)
    toxic, ordinary = (c.compress for c in model.compressors())
    content, n = data.tobytes(), len(offsets) - 1
    saved = np.empty(len(starts))
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        window = content[start:end] * 2
        saved[i] = len(ordinary(window)) - len(toxic(window))
    held = np.maximum(np.bincount(text, minlength=n), 1)
    most = np.zeros(n)
    np.maximum.at(most, text, np.minimum(saved, 12))
    sums = [np.bincount(text, saved >= least, n) for least in LEVELS] + [np.bincount(text, np.maximum(saved, 0), n)]
    return np.column_stack([np.log1p(x) for x in sums] + [np.log1p(1000 * x / held) / 3 for x in sums]
                           + [most / 10, np.log(held) / 5])


def calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept of a logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([0.1] * (len(w) - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def fit(toxic: list[str], ordinary: list[str]) -> Model:
    """Dictionaries from all texts; weights from texts that the dictionaries used for them have not seen."""
    kinds = [sorted(set(texts)) for texts in (toxic, ordinary)]
    parts = [[texts[k::FOLDS] for k in range(FOLDS)] for texts in kinds]
    counts = [[count_pieces(part) for part in kind] for kind in parts]
    x, y = [], []
    for k in range(FOLDS):
        rest = [[t for i, part in enumerate(kind) if i != k for t in part] for kind in parts]
        if not all(rest):
            continue
        seen = Model(*build_dictionaries(*rest, *(sum(c) - c[k] for c in counts), DISTINCT), np.zeros(0))
        for label, kind in ((1.0, parts[0]), (0.0, parts[1])):
            x += [evidence(column, seen) for column in _portions(kind[k])]
            y.append(np.full(len(kind[k]), label))
    # Errors shrink as the sample grows, so the same pieces stand out by more of them.
    distinct = DISTINCT * (FOLDS / (FOLDS - 1)) ** 0.5
    return Model(*build_dictionaries(*kinds, *map(sum, counts), distinct), calibrate(np.concatenate(x), np.concatenate(y)))


def _fit(rows: pa.Table) -> pa.Table:
    """The model as one row; none without enough texts of both labels."""
    toxic, ordinary = (rows.filter(pc.equal(rows["label"], k))["text"].to_pylist() for k in (1, 0))
    found = [fit(toxic, ordinary)] if min(len(toxic), len(ordinary)) >= 3 else []
    return pa.table([pa.array([m.toxic for m in found], pa.binary()), pa.array([m.ordinary for m in found], pa.binary()),
                     pa.array([m.weights.tolist() for m in found], pa.list_(pa.float64()))], names=["toxic", "ordinary", "weights"])


def fitted_model(docs: DataFrame, labels: DataFrame, sample: int) -> Model | None:
    """The model of up to ``sample`` texts of either label in ``doc_id, text`` and ``doc_id, label``.

    One task fits it, so the driver gets the finished dictionaries and never a text.
    """
    drawn = [sampled_rows(docs, labels.where(F.col("label") == k), sample).where("text IS NOT NULL")
             .select("text", F.lit(k).alias("label"), F.lit(1).alias("model")) for k in (1, 0)]
    found = drawn[0].union(drawn[1]).groupBy("model").applyInArrow(_fit, "toxic binary, ordinary binary, weights array<double>").collect()
    return Model(bytes(found[0].toxic), bytes(found[0].ordinary), np.array(found[0].weights)) if found else None


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast):
    for batch in slices(batches, 2):
        score = model.value.score(evidence(batch.column(2), model.value)) if batch.num_rows else np.zeros(0)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)],
                                         names=["id", "held_out", "score"])


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """``id_col, held_out, score, predicted`` of every row of ``docs``.

    ``score`` is near 1 for texts like those that ``labels`` marks with 1.  The model is fitted
    on up to ``sample`` texts of either label, none of them held out.  Whole texts are scored.
    A NULL text counts as empty, which is no evidence of toxicity.  Rows with a NULL id are
    scored and never learned from.  Without texts of both labels every score is 0.
    """
    spark = docs.sparkSession
    kind = docs.select(F.col(f"`{id_col}`")).dtypes[0][1]
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    marks = labels.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{label_col}`").alias("label"))
    fitted = fitted_model(rows, marks.where(~held_out()), sample)
    if fitted is None:
        return rows.select(F.col("doc_id").alias(id_col), held_out().alias("held_out"), F.lit(0.0).alias("score"),
                           F.lit(0).alias("predicted"))
    model = spark.sparkContext.broadcast(fitted)
    return rows.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        lambda b: _score(b, model), f"id {kind}, held_out boolean, score double").select(
        F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
