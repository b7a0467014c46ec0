"""Collocations against a plain count of every phrase."""

from collections import Counter
import random
import re

from custodia.llm import phrases

CAPITALS = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain(rows, least, top, share):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            count.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in found.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        best = []
        for p, a in found.items():
            if not around[p] or 100 * around[p] < share * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES_IN_TRIE", 40)  # so that several tries are needed
    draw = random.Random(5)
    words = ["New", "new", "york", "É", "é", "city", "of", "x", "y", " z"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(draw.randrange(60)))
    rows = [(draw.choice(["en", "de", None, "und"]), text()) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", "only a few words"), ("de", "new york city hall " * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = phrases.collocations(docs, least=12, top=30)
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, 30, 80)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_more_tries_do_not_read_the_texts_again(spark, monkeypatch):
    text = " ".join(f"w{i % 7} w{i % 5}" for i in range(200))
    reads = []
    for size in (250_000, 10):
        monkeypatch.setattr(phrases, "PHRASES_IN_TRIE", size)
        seen = spark.sparkContext.accumulator(0)

        def noted(batches, seen=seen):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        docs = spark.createDataFrame([("en", text)] * 20, "lang string, text string").mapInArrow(noted, "lang string, text string")
        assert phrases.collocations(docs, least=12).count() > 0
        reads.append(seen.value)
    assert reads[0] == reads[1] > 0
