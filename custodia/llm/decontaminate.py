"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Every run of ``window`` words of a test question or answer is a pattern.  The automaton holds
all patterns, so a document is scanned once, whatever the number of benchmark items.  Hits are
mapped back to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from custodia.session import run_folder

# Words are digits, letters and all characters beyond ASCII; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))

# Benchmark text that one automaton takes; its patterns need some 100 times as much memory.
PART_BYTES = 2_000_000

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """An automaton over the windows of ``(item id, text)``; values are ``(words, item ids)``."""
    automaton = ahocorasick.Automaton()
    owners: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            owners.setdefault(f" {b' '.join(part).decode('latin-1')} ", (len(part), set()))[1].add(item)
    for pattern, value in owners.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, np.ndarray, set]:
    """Number of words of a text, the indexes of those inside a pattern, and the items hit."""
    words = _words(text)
    if not words or not len(automaton):
        return len(words), np.zeros(0, np.int64), set()
    line = f" {b' '.join(words).decode('latin-1')} "
    hit, items, at, seen = None, set(), 0, 0
    for end, (length, owners) in automaton.iter(line):
        seen += line.count(" ", at, end)  # spaces before the pattern's last one: its last word's number
        at = end
        if hit is None:
            hit = np.zeros(len(words), bool)
        hit[seen - length:seen] = True
        items |= owners
    return len(words), np.zeros(0, np.int64) if hit is None else np.flatnonzero(hit), items


def word_runs(text: str, hit: np.ndarray) -> list[dict]:
    """The runs of hit words as ``start, end`` in the original text (code points, end exclusive)."""
    if not len(hit):
        return []
    first, last = hit[np.flatnonzero(np.diff(hit, prepend=-2) > 1)], hit[np.flatnonzero(np.diff(hit, append=hit[-1] + 2) > 1)]
    starts, ends, out = set(first.tolist()), set(last.tolist()), []
    for i, m in enumerate(WORD.finditer(text)):
        if i in starts:
            out.append({"start": m.start()})
        if i in ends:
            out[-1]["end"] = m.end()
    return out


def _scan_batches(batches: Iterator[pa.RecordBatch], items: Broadcast, window: int, last: bool):
    """Adds a part's hits to those of earlier parts; the last part drops the text."""
    automaton = build_automaton(items.value, window)
    for batch in batches:
        n, hits, found, spans = [], [], [], []
        for text, before, known in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            words, hit, more = scan(automaton, text)
            hit = np.union1d(hit, before).astype(np.int64) if before else hit
            n.append(words)
            hits.append(len(hit) if last else hit)
            found.append(sorted(x for x in more.union(known or ()) if x is not None))
            spans.append(word_runs(text, hit) if last else None)
        if last:
            columns = {"id": batch.column(0), "n_words": pa.array(n, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                       "items": pa.array(found, pa.list_(pa.string())), "spans": pa.array(spans, SPANS)}
        else:
            columns = {"id": batch.column(0), "text": batch.column(1), "hits": pa.array(hits, pa.list_(pa.int64())),
                       "items": pa.array(found, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 10) -> DataFrame:
    """``id_col, n_words, n_hit, items, spans`` of every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``.  ``n_hit`` counts the document's words that lie
    inside a run of ``window`` words of an item; an item of fewer words is one run.  ``items``
    are the ids of the items found, sorted as strings, and ``spans`` the hit passages'
    ``start`` and ``end`` in the original text.

    NULL texts and items without words have no words and no hits.  An item with a NULL id still
    marks words but is not listed.  Repeated items count once.  Rows of ``docs`` may repeat.

    The benchmark goes to the tasks in parts of up to PART_BYTES of text.  One part is the rule;
    for a larger benchmark the documents are scanned once per part.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // PART_BYTES))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                       F.lit(None).cast("array<long>").alias("hits"),
                       F.lit(None).cast("array<string>").alias("items"))
    kind = docs.select(F.col(f"`{id_col}`")).dtypes[0][1]
    folder = run_folder(spark, "decontaminate")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast([(r["item"], r["text"]) for r in own])
        last = part + 1 == parts
        rows = rows.mapInArrow(partial(_scan_batches, items=sent, window=window, last=last), f"id {kind}, " + (
            "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>" if last
            else "text string, hits array<long>, items array<string>"))
        if not last:  # so that tasks hold one automaton at a time
            rows.write.parquet(f"{folder}/{part}")
            rows = spark.read.parquet(f"{folder}/{part}")
    return rows.withColumnRenamed("id", id_col)
