"""Collocations: phrases whose words occur together far more often than apart.

1. Words are counted.  A phrase can only be frequent if its words are, so pairs of frequent words
   are counted next, and then the longer phrases all of whose pairs are frequent.  These sums work
   on 64-bit hashes and on bit filters of fixed size.  Both can only let too much through, so they
   give safe candidates.
2. Candidates become double-array tries, dealt out by their first two words.  One scan of the corpus
   deals out its windows, the words that follow each frequent pair, in the same way.  So each window
   meets one trie only, and the work grows with the corpus, not with corpus times tries.  The windows
   of a shard advance through their trie together, one level at a time.  The states that accept a
   phrase are counted per shard, and the shards' counts are added up.
3. Scores, contained phrases and ranks follow from these counts in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from custodia.llm.words import find_words, hash_text, hash_words, mix, slices, text_buffer
from custodia.session import run_folder

LONGEST = 4
KEYS = [f"w{i}" for i in range(LONGEST)]
NO_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FILTER_BITS = 26            # a filter has 2**26 bits (8 MB), however many keys it holds
PHRASES_IN_TRIE = 250_000   # more candidates are counted with several tries, each with its own windows
TEXT_AT_ONCE = 2_000_000

DIGIT_BITS = 6              # a trie reads a word's number in digits of so many bits
BLOCK = 1 << DIGIT_BITS

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(batch: pa.RecordBatch):
    """``data, starts, ends, text, piece, keys`` of a batch of ``lang, text``; a key hashes the language and the word."""
    data, offsets = text_buffer(batch.column(1))
    starts, ends, first = find_words(data, offsets, b" \t" + PIECE_ENDS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    is_end = np.zeros(256, bool)
    is_end[list(PIECE_ENDS)] = True
    piece = np.cumsum(is_end[data], dtype=np.int32)[starts] + text if len(starts) else starts  # grows from one piece to the next
    langs = batch.column(0).fill_null(NO_LANGUAGE).dictionary_encode()
    tongue = np.array([hash_text("/" + (l or "")) for l in langs.dictionary.to_pylist()] or [0], np.uint64)
    of_text = tongue[np.asarray(langs.indices)] if len(batch) else tongue[:0]
    return data, starts, ends, text, piece, mix(hash_words(data, starts, ends) ^ of_text[text])


def _count_words(batches: Iterator[pa.RecordBatch]):
    for batch in slices(batches, 1, TEXT_AT_ONCE):
        data, starts, ends, text, _, keys = _words(batch)
        keys, at, n = np.unique(keys, return_index=True, return_counts=True)
        length = ends[at] - starts[at]
        stop = np.cumsum(length)
        letters = _LOWER[data[np.repeat(starts[at] - (stop - length), length) + np.arange(stop[-1] if len(stop) else 0)]]
        words = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.concatenate([[0], stop]).astype(np.int32)),
                                            pa.py_buffer(letters))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).fill_null(NO_LANGUAGE).take(pa.array(text[at])), words, pa.array(keys.view(np.int64)),
             pa.array(n.astype(np.int64))], names=["lang", "word", "key", "n"])


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit filter of hashes, as bytes: ``among`` is true for all of them and for few others."""
    place = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    words = keys.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = words.toPandas()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out


def among(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bits.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _pairs(keys: np.ndarray, piece: np.ndarray, frequent: np.ndarray):
    """The hash of the pair at each word, and whether it is a pair of frequent words in one piece."""
    good = among(frequent, keys)
    both = good[:-1] & good[1:] & (piece[:-1] == piece[1:])
    return mix(keys[:-1] * np.uint64(3) + keys[1:]), both


def _count_pairs(batches: Iterator[pa.RecordBatch], frequent):
    for batch in slices(batches, 1, TEXT_AT_ONCE):
        *_, piece, keys = _words(batch)
        pairs, both = _pairs(keys, piece, frequent.value)
        pairs, n = np.unique(pairs[both], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])


def _frequent_pairs(batch: pa.RecordBatch, frequent, frequent_pairs):
    """The key of each word, and whether a frequent pair starts there."""
    *_, piece, keys = _words(batch)
    pairs, both = _pairs(keys, piece, frequent.value)
    return keys, both & among(frequent_pairs.value, pairs)


def _count_candidates(batches: Iterator[pa.RecordBatch], frequent, frequent_pairs):
    for batch in slices(batches, 1, TEXT_AT_ONCE):
        keys, both = _frequent_pairs(batch, frequent, frequent_pairs)
        run = np.flatnonzero(both)
        for length in range(2, LONGEST + 1):
            if length > 2:
                run = run[run + length - 2 < len(both)]
                run = run[both[run + length - 2]]
            yield _count_rows([keys[run + i] if i < length else np.zeros(len(run), np.uint64) for i in range(LONGEST)])


def _count_windows(batches: Iterator[pa.RecordBatch], frequent, frequent_pairs):
    """Each frequent pair with the words after it, up to ``LONGEST``, as long as these form frequent pairs too."""
    for batch in slices(batches, 1, TEXT_AT_ONCE):
        keys, both = _frequent_pairs(batch, frequent, frequent_pairs)
        both = np.concatenate([both, np.zeros(LONGEST, bool)])
        keys = np.concatenate([keys, np.zeros(LONGEST, np.uint64)])
        start = np.flatnonzero(both)
        window, inside = [keys[start]], np.ones(len(start), bool)
        for i in range(1, LONGEST):
            inside &= both[start + i - 1]
            window.append(np.where(inside, keys[start + i], np.uint64(0)))
        yield _count_rows(window)


def _count_rows(columns: list[np.ndarray]) -> pa.RecordBatch:
    """The distinct rows of word keys, and how often each occurs."""
    code = columns[0]
    for column in columns[1:]:
        code = mix(code * np.uint64(3) + column)
    _, at, n = np.unique(code, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([*(pa.array(c[at].view(np.int64)) for c in columns), pa.array(n.astype(np.int64))],
                                      names=[*KEYS, "n"])


class Trie:
    """A double-array trie of phrases, given as rows of word keys that end in zeros.

    Child ``d`` of state ``s`` is state ``t = base[s] ^ d`` if ``check[t] == s``.  A word is read as
    several digits of its number in ``words``.  ``phrase[t]`` is the row that ends at ``t``, or -1.
    """

    def __init__(self, phrases: np.ndarray):
        self.size = len(phrases)
        self.words = np.unique(phrases[phrases != 0])
        self.digits = max(1, -(-len(self.words).bit_length() // DIGIT_BITS))
        numbers = np.where(phrases != 0, np.searchsorted(self.words, phrases), -1).astype(np.int32)
        order = np.lexsort(numbers.T[::-1])
        numbers = numbers[order]
        parent, digit, ends = [], [], np.full(self.size, -1, np.int32)
        node, made = np.zeros(self.size, np.int32), 1  # node 0 is the root
        for column in numbers.T:
            inside = column >= 0
            for d in reversed(range(self.digits)):
                step = _digit(column, d)
                new = inside.copy()
                new[1:] &= ~(inside[:-1] & (node[1:] == node[:-1]) & (step[1:] == step[:-1]))
                parent.append(node[new])
                digit.append(step[new])
                node = np.where(inside, made - 1 + np.cumsum(new, dtype=np.int32), -1 - np.arange(self.size, dtype=np.int32))
                made += int(new.sum())
            ends[inside] = node[inside]
        parent, digit = np.concatenate(parent), np.concatenate(digit)
        base, slots = _place(parent, digit, made)
        slot = np.zeros(made, np.int32)
        slot[0] = slots  # the root has no place among the others
        slot[1:] = base[parent] ^ digit
        self.root = slots
        self.base, self.check, self.phrase = (np.full(slots + 1, -1, np.int32) for _ in range(3))
        self.base[slot] = base
        self.check[slot[1:]] = slot[parent]
        self.phrase[slot[ends]] = order

    def count(self, windows: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How often each phrase starts a window; windows are rows of word keys that end in zeros, and occur ``n`` times."""
        total = np.zeros(self.size, np.int64)
        if not self.size:
            return total
        row, state = np.arange(len(windows)), np.full(len(windows), self.root)
        for column in windows.T:
            word = column[row]
            number = np.searchsorted(self.words, word)
            number[number == len(self.words)] = 0
            go = self.words[number] == word
            row, state, number = row[go], state[go], number[go]
            for d in reversed(range(self.digits)):
                to = self.base[state] ^ _digit(number, d)
                go = self.check[to] == state
                row, state, number = row[go], to[go], number[go]
            accepted = self.phrase[state]
            np.add.at(total, accepted[accepted >= 0], n[row[accepted >= 0]])
        return total


def _digit(number: np.ndarray, d: int) -> np.ndarray:
    return (number >> (DIGIT_BITS * d)) & (BLOCK - 1)


def _place(parent: np.ndarray, digit: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node so that no two children share a slot, and the number of slots.

    Nodes with many children are placed first.  All nodes of one size try random bases together
    until few are left; these get blocks of their own.
    """
    draw = np.random.default_rng(1)
    slots = BLOCK * (2 + 3 * len(parent) // BLOCK)
    taken = np.zeros(slots, bool)
    base = np.zeros(nodes, np.int32)
    children = np.bincount(parent, minlength=nodes)
    for low, high in ((33, 64), (17, 32), (9, 16), (5, 8), (3, 4), (2, 2), (1, 1)):
        mine = (children[parent] >= low) & (children[parent] <= high)
        who, what = parent[mine], digit[mine]
        for _ in range(40):
            if not len(who):
                break
            base[who] = draw.integers(0, slots, nodes, np.int32)[who]
            to = base[who] ^ what
            claim = np.full(slots, -1, np.int32)
            claim[to] = who
            failed = np.zeros(nodes, bool)
            failed[who[taken[to] | (claim[to] != who)]] = True
            taken[to[~failed[who]]] = True
            who, what = who[failed[who]], what[failed[who]]
        left = np.unique(who)
        base[left] = slots + BLOCK * np.arange(len(left))
        slots += BLOCK * len(left)
        taken = np.concatenate([taken, np.zeros(BLOCK * len(left), bool)])
        taken[base[who] ^ what] = True
    return base, slots


def _count_phrases(batches: Iterator[pa.RecordBatch], trie):
    total = np.zeros(trie.value.size, np.int64)
    for batch in batches:
        *keys, n = (column.to_numpy() for column in batch.columns)
        total += trie.value.count(np.column_stack(keys), n)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["phrase", "n"])


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def phrase_counts(docs: DataFrame, least: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """``lang, word, key, n`` of all words, and ``words, a`` (keys, count) of all phrases that occur ``least`` times."""
    spark = docs.sparkSession
    send = spark.sparkContext.broadcast
    docs.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(
        F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    frequent = send(key_filter(words.where(F.col("n") >= least), "key"))

    docs.mapInArrow(partial(_count_pairs, frequent=frequent), "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least).select("pair").write.parquet(f"{folder}/pairs")
    pairs = send(key_filter(spark.read.parquet(f"{folder}/pairs"), "pair"))

    windows = ", ".join(f"{k} long" for k in KEYS) + ", n long"
    docs.mapInArrow(partial(_count_candidates, frequent=frequent, frequent_pairs=pairs), windows).groupBy(*KEYS).agg(
        F.sum("n").alias("n")).where(F.col("n") >= least).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    tries = max(1, -(-candidates.count() * 5 // (PHRASES_IN_TRIE * 4)))  # room for uneven shares

    def dealt(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.withColumn("trie", F.pmod(F.xxhash64(*KEYS[:2]), F.lit(tries)).cast("int"))
        rows.hint("rebalance", "trie").write.partitionBy("trie").parquet(f"{folder}/{name}")
        return spark.read.schema(f"{windows}, trie int").parquet(f"{folder}/{name}")

    candidates = dealt(candidates, "dealt")
    found = dealt(docs.mapInArrow(partial(_count_windows, frequent=frequent, frequent_pairs=pairs), windows), "windows")
    for i in range(tries):
        chosen = candidates.where(F.col("trie") == i).select(*KEYS).toPandas().to_numpy(np.int64)
        chosen = chosen[np.lexsort(chosen.T)]
        trie = send(Trie(chosen))
        counts = found.where(F.col("trie") == i).select(*KEYS, "n").mapInArrow(
            partial(_count_phrases, trie=trie), "phrase long, n long").groupBy("phrase").agg(
            F.sum("n").alias("a")).where(F.col("a") >= least)
        listed = spark.createDataFrame(_listed(chosen))
        counts.join(listed, "phrase").select("words", "a").write.parquet(f"{folder}/counts/trie={i}")
        trie.destroy()
    return words, spark.read.parquet(f"{folder}/counts").select("words", "a")


def _listed(phrases: np.ndarray) -> pa.Table:
    """The keys of each phrase, without the zeros at its end."""
    inside = phrases != 0
    ends = np.concatenate([[0], np.cumsum(inside.sum(1))]).astype(np.int32)
    return pa.table({"phrase": pa.array(np.arange(len(phrases))),
                     "words": pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases[inside]))})


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, contained: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The best phrases of 2 to 4 words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are cut at spaces and tabs, with A-Z in lower case.  A phrase lies between two marks
    (``.,;:!?`` or a line end) and occurs ``a >= least`` times.  Of all ways to cut it in two, the
    one with the lowest score ``2000000 * a / (l + r)`` counts, where ``l`` and ``r`` are the counts of
    its parts; a tie goes to the shortest first part.  A phrase is left out if ``contained`` percent
    of its occurrences, or more, lie in one longer phrase.  ``n`` counts the words of the language.

    A NULL text is empty and a NULL language is ``und``.  Repeated rows count as often as they
    occur.  No text gives no rows.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    texts = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    words, phrases = phrase_counts(texts, least, folder)
    counts = phrases.union(words.where(F.col("n") >= least).select(F.array("key"), "n"))

    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words))")})
    cuts = cuts.join(counts.select(F.col("words").alias("first"), F.col("a").alias("l")), "first").join(
        counts.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest")
    cuts = cuts.withColumns({"a2": _exact("a") * 2_000_000, "lr": _exact("l") + _exact("r")})
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(F.expr("a2 div lr").alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size("words") > 2).select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform("
        "sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")).alias("words"))
    longer = longer.groupBy("words").agg(F.max("a").alias("around"))
    kept = scored.join(longer, "words", "left").where(
        F.col("around").isNull() | (_exact("around") * 100 < _exact("a") * contained))

    # Only phrases that can be among the best get their texts, ties at the end included.
    named = kept.join(words.select(F.col("key").alias("start"), "lang"), F.col("words")[0] == F.col("start"))
    best = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a")))
    named = named.select("lang", "words", "a", "cut", best.alias("place")).where(F.col("place") <= top)
    spelled = named.select("words", F.posexplode("words").alias("i", "key")).join(words.select("key", "word"), "key")
    spelled = spelled.groupBy("words").agg(F.array_join(F.transform(F.sort_array(
        F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (named.join(spelled, "words").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
