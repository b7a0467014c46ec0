"""Packing token sequences of fixed length with little padding.

Documents become token ids.  Those longer than a window are first cut into full windows.  What is
left of each document, the longest first, goes into the open window with the tightest room for it
(best fit decreasing).  A segment tree over the rooms finds that window in a few steps.

Each task packs the documents that it reads, a bounded number of tokens at a time, so nothing is
shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from custodia.llm.words import slices

TOKENS_AT_ONCE = 8_000_000
TOKENS_A_BATCH = 500_000

# How byte-level tokenizers cut a text before they merge bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes, if ids are those of plain byte-pair merges in order; else None."""
    model, cut = spec["model"], spec["pre_tokenizer"] or {}
    plain = (model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
             and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
             and not spec["normalizer"] and not spec["post_processor"] and not spec["truncation"]
             and all(t["special"] and not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in spec["added_tokens"]))
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]] if plain else []
    ids = [model["vocab"][m] for m in merged]
    special = {t["content"] for t in spec["added_tokens"]}
    if not plain or ids != sorted(set(ids)) or len(model["vocab"].keys() - special) != len(ids) + 256:
        return None
    letters = _byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


def load_encoder(spec: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, for the JSON text of a ``tokenizers`` file.

    A plain byte-level vocabulary is run by ``tiktoken``, which gives the same ids in a fraction
    of the time.  Other vocabularies, and texts that it refuses (such as megabytes of white
    space), are left to ``tokenizers``.
    """
    from tokenizers import Tokenizer
    import tiktoken

    whole = Tokenizer.from_str(spec)
    slow = lambda text: np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
    parsed = json.loads(spec)
    ranks = _merge_ranks(parsed)
    if ranks is None:
        return slow
    fast = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens={t["content"]: t["id"] for t in parsed["added_tokens"]})

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return slow(text)
    return encode


class OpenWindows:
    """Windows by the room that they have left; finds the one with the least room that is enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)  # of the windows below each node of the tree
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def add(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The tightest window for ``size`` tokens and its room; it is then no longer open."""
        node = size + self.leaves
        while not self.count[node]:
            while node % 2:  # nothing to the right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece of 1 to ``length`` tokens."""
    window, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free, n = OpenWindows(length), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = free.take(size)
        if found is None:
            found, n = (n, length), n + 1
        window[i], offset[i] = found[0], length - found[1]
        free.add(found[0], found[1] - size)
    return window, offset


def _packed(docs: list[tuple[object, np.ndarray]], length: int, first: int, kind: pa.DataType):
    """Pack documents into windows numbered from ``first``; yields batches, then returns their number."""
    owner, start = [], []
    for i, (_, ids) in enumerate(docs):
        cuts = range(0, len(ids), length)
        owner += [i] * len(cuts)
        start += cuts
    size = np.array([min(length, len(docs[i][1]) - s) for i, s in zip(owner, start)], np.int64)
    window, offset = best_fit(size, length)
    order = np.lexsort((offset, window))
    stops = np.searchsorted(np.cumsum(size[order]), np.arange(TOKENS_A_BATCH, size.sum() + TOKENS_A_BATCH, TOKENS_A_BATCH), "right")
    done = 0
    for stop in np.maximum(stops, np.arange(1, len(stops) + 1)).tolist():
        part, done = order[done:stop], max(stop, done)
        if len(part):
            pieces = [(*docs[owner[i]], start[i], int(size[i])) for i in part.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pieces], kind), pa.array([p[2] for p in pieces], pa.int64()),
                 pa.array([p[1][p[2]:p[2] + p[3]].astype("<u4").tobytes() for p in pieces], pa.binary()),
                 pa.array([len(p[1]) for p in pieces], pa.int64()),
                 pa.array(first + window[part]), pa.array(offset[part])],
                names=["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
    return int(window.max()) + 1 if len(window) else 0


def _pack(batches: Iterator[pa.RecordBatch], spec, length: int, end: int | None):
    encode = load_encoder(spec.value)
    tail = np.array([] if end is None else [end], np.uint32)
    first, docs, held = TaskContext.get().partitionId() << 40, [], 0
    for batch in slices(batches, 1, 2_000_000):
        kind = batch.schema.field(0).type
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            docs.append((i, np.concatenate([encode(text or ""), tail])))
            held += len(docs[-1][1])
            if held >= TOKENS_AT_ONCE:
                first += yield from _packed(docs, length, first, kind)
                docs, held = [], 0
    if docs:
        yield from _packed(docs, length, first, kind)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end: int | None = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of up to ``length`` tokens; one row per piece of a document.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the driver.  ``end`` is a token id
    that follows each text, or None.  Returns ``id_col``, ``start`` (the piece's position among its
    document's tokens), ``ids`` (its token ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in that sequence).  Each token
    lies in exactly one piece, and a sequence has no gaps before its padding.

    A NULL text is empty.  A document without tokens (only possible without ``end``) has no row.
    Repeated rows are packed as often as they occur.  Other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_pack, spec=spec, length=length, end=end),
        f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", id_col)
