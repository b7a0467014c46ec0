"""Packed sequences hold every token exactly once."""

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from custodia.llm.packing import best_fit, load_encoder, pack_documents

VOCABULARY = os.environ.get("TOKENIZER_DIR", "") + "/byte_bpe_50k.json"
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_piece_takes_the_tightest_window(sizes):
    window, offset = best_fit(np.array(sizes, np.int64), 20)
    rooms, expected = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [r for r in rooms if r >= sizes[i]]
        room = min(fitting) if fitting else 20
        if fitting:
            rooms.remove(room)
        expected[i] = 20 - room
        rooms.append(room - sizes[i])
    assert offset.tolist() == [expected[i] for i in range(len(sizes))]
    assert (len(set(window.tolist())) if sizes else 0) == len(rooms)


@needs_vocabulary
def test_ids_are_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(VOCABULARY)
    encode = load_encoder(open(VOCABULARY, encoding="utf-8").read())
    for text in ["", " ", "It's  a\n\n test, 123!", "naïve Straße 漢字 🙂‍", "a<|endoftext|>b", " " * 1_200_000 + "x"]:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


@needs_vocabulary
def test_documents_come_back_from_their_pieces(spark):
    rows = [(1, "short", "x"), (2, None, "x"), (3, "", "x"), (4, "long word " * 3000, "x"), (5, "twice", "x"), (5, "twice", "x"),
            (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    pieces = pack_documents(docs, VOCABULARY, length=64).toPandas()
    encode = load_encoder(open(VOCABULARY, encoding="utf-8").read())
    pieces["tokens"] = [np.frombuffer(i, "<u4").tolist() for i in pieces["ids"]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = sequence["tokens"].map(len)
        assert sequence["offset"].tolist() == (lengths.cumsum() - lengths).tolist() and lengths.sum() <= 64
    once = pieces[pieces["doc_id"].isin([1, 2, 3, 4])].sort_values("start").groupby("doc_id")["tokens"].sum()
    assert once.to_dict() == {i: encode(t or "").tolist() + [0] for i, t, _ in rows[:4]}
    assert (pieces["doc_id"] == 5).sum() == 2 and pieces["doc_id"].isna().sum() == 1
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
