"""Operators on single texts and pages.  All texts, ids and numbers are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from custodia.llm.decontaminate import benchmark_hits
import custodia.llm.decontaminate as decontaminate
from custodia.llm.language_model import text_log_probabilities
from custodia.llm.mixing import mixing_rates
from custodia.llm.pages import extract_text
from custodia.llm.personal_data import describe_spans, mask_personal_data, personal_data
from custodia.llm.quality import quality_scores
from custodia.llm.toxicity import toxicity_scores
from custodia.llm.warc import parse_record, read_archives, write_archives

DOC = "doc_id long, text string"


@pytest.mark.parametrize("part_bytes", [2_000_000, 60])   # one automaton, or several in turn
def test_benchmark_passages_and_their_place(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    items = spark.createDataFrame([("b", "one two three four five six"), ("a", "Two  THREE, four five."), ("c", "zebra"),
                                   ("d", None), ("e", "...")], "item_id string, text string")
    text = "Éa one--Two three (four) five x zebra? zebras"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "two three four")], DOC)
    got = {r.doc_id: r for r in benchmark_hits(docs, items, window=4).collect()}
    assert (got[1].n_words, got[1].n_hit, got[1].items) == (9, 6, ["a", "b", "c"])
    assert [text[s.start:s.end] for s in got[1].spans] == ["one--Two three (four) five", "zebra"]
    assert [(got[i].n_words, got[i].n_hit, got[i].items) for i in (2, 3, 4)] == [(0, 0, []), (0, 0, []), (3, 0, [])]


def test_personal_data_is_confirmed_and_masked(spark):
    rows = [(1, "mail a.b@c.de or +49 30 1234567, card 4111 1111 1111 1111 not 4111 1111 1111 1112"),
            (2, "host 10.0.0.1 but not 300.1.1.1; account GB82 WEST 1234 5698 7654 32"),
            (3, "ssn 123-45-6789"), (4, "order 123-45-6789"), (5, None), (6, "1.1.1.1 " * 1000)]
    docs = spark.createDataFrame(rows, DOC)
    found = {r[0]: r[1] for r in docs.select("doc_id", describe_spans(personal_data(F.col("text")))).collect()}
    assert found[1] == "email:5:13,phone:17:31,card:38:57"
    assert found[2] == "ip:5:13,iban:41:68"
    assert (found[3], found[4], found[5]) == ("ssn:4:15", "", "")
    assert found[6] == ",".join(f"ip:{8 * i}:{8 * i + 7}" for i in range(1000))
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[1] == "mail [EMAIL] or [PHONE], card [CARD] not 4111 1111 1111 1112"
    assert masked[5] is None


def test_archives_round_trip(spark, workdir):
    page = "<p>é" + "x" * 200
    rows = [(3, "http://a/\n1", page), (1, None, page), (2, "http://b/", ""), (4, "http://c/", None), (5, "u", "short"),
            (6, "u", "short")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{workdir}/a")
    got = {int(r.record_id): r for r in read_archives(spark, f"{workdir}/a").collect()}
    assert all(r.error is None for r in got.values()) and len(got) == 6
    assert (got[3].record_type, got[3].refers_to, got[3].payload) == ("revisit", "1", None)
    for i, _, text in rows:
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert i == 3 or bytes(got[i].payload) == payload
    assert parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")["error"]


def test_main_text_without_the_site_template(spark):
    notice = "<div><p>We moved to a new building</p></div>"
    rows = [(i, f"http://h/{i}", f"<nav>menu</nav>{notice}<div class=text><h1>T &amp; {i}</h1><p>some  words\nof page {i}"
             f"<p>and a second longer paragraph {i}</div><div class=comments>nice</div>") for i in range(20)]
    rows += [(100, "http://other/", f"{notice}<p>own text"), (101, None, None), (102, "x", "<article><p>a<br>b</article>tail")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "T & 7\nsome words of page 7\nand a second longer paragraph 7"
    assert got[100] == "We moved to a new building\nown text"   # on one page only: no template
    assert (got[101], got[102]) == ("", "a b")


def corpus():
    good = ["the quick dog and the cat sat on a mat number {} in house {}", "we read a long book {} about old ships {}"]
    rows = []
    for i in range(300):
        text = good[i % 2].format(i, i * 7) + " with more plain words" * (i % 5)
        toxic = i % 4 == 0
        junk = i % 6 == 5
        text = text.replace("a ", "a stinkhead ", 1) if toxic else text
        rows.append((i, text.upper().replace(" ", "!! ") if junk else text, int(not junk), int(toxic)))
    return rows


def test_quality_and_toxicity_on_held_out_texts(spark):
    rows = corpus()
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "x")], DOC)
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows if r[0] % 7 < 5], "doc_id long, quality int, toxic int")
    for score, column in ((quality_scores(docs, labels), 2), (toxicity_scores(docs, labels), 3)):
        got = {r.doc_id: r for r in score.collect()}
        assert len(got) == 303 and all(0 <= r.score <= 1 for r in got.values())
        held = [r for r in rows if got[r[0]].held_out]
        assert sum(got[r[0]].predicted == r[column] for r in held) >= 0.9 * len(held)
    empty = labels.where("false")
    assert {r.score for r in quality_scores(docs, empty).collect()} == {0.5}
    assert {r.score for r in toxicity_scores(docs, empty).collect()} == {0.0}


def test_toxic_texts_are_found_by_parts_of_words_that_never_recur_whole(spark):
    """The insult is a made-up stem with a new ending each time."""
    ending = lambda i: "".join(chr(97 + int(d)) for d in str(7919 * (i + 13)))
    rows = [(i, " ".join(f"plain {'zornak' if i % 4 == 0 and k % 3 == 0 else 'ul'}{ending(10 * i + k)} words" for k in range(9)))
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    held = toxicity_scores(spark.createDataFrame(rows, DOC), labels).where("held_out").collect()
    assert sum(r.doc_id % 4 == 0 for r in held) > 10
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in held)


def test_the_language_model_beats_word_counts_and_adds_up(spark):
    rows = [(i, " ".join(["a b", "c d"][(i + k) % 2] for k in range(40))) for i in range(200)] + [(900, None), (901, "new")]
    got = {r.doc_id: r for r in text_log_probabilities(spark.createDataFrame(rows, DOC)).collect()}
    held = [r for r in got.values() if r.held_out and r.doc_id < 900]
    assert held and sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert (got[900].n_tokens, got[901].n_tokens) == (1, 2)
    assert all(r.score < 0 for r in got.values())


def test_rates_bring_domains_to_their_targets(spark):
    rows = [(i, "le chat et la maison" if i % 5 == 0 else "the cat and the house") for i in range(200)] + [(500, None)]
    docs = spark.createDataFrame(rows, DOC)
    labelled = docs.where("doc_id < 50").select(F.when(F.col("doc_id") % 5 == 0, "fr").otherwise("en").alias("domain"), "text")
    got = mixing_rates(docs, labelled, {"en": 1, "fr": 1}).collect()
    total = {d: sum(r.tokens * r.rate * r.domains[d] for r in got) for d in ("en", "fr")}
    assert len(got) == 201 and all(r.rate >= 0 for r in got)
    assert total["en"] == pytest.approx(500, abs=2) and total["fr"] == pytest.approx(500, abs=2)
    assert {r.rate for r in mixing_rates(docs, labelled.where("false"), {"en": 1}).collect()} == {1.0}


def test_the_training_mix_holds_the_texts_with_their_rates(spark, workdir):
    rows = [(i, "le chat et la maison" if i % 5 == 0 else "the cat and the house", "fr" if i % 5 == 0 else "en") for i in range(100)]
    rows += [(1, "le chat", "fr"), (2, "the cat and the house", "en"), (None, "the house", "en"), (500, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.select("doc_id").where("doc_id < 50").write.parquet(f"{workdir}/labels.parquet")
    got = corpus_pipeline.weigh_languages(spark, docs, workdir).collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.lang) for r in got))) == sorted(map(str, rows))
    rates = {(r.doc_id, r.text): r.rate for r in got}
    assert rates[1, "le chat"] != rates[1, "the cat and the house"] == rates[2, "the cat and the house"]


def test_an_address_inside_an_email_comes_after_it(spark):
    docs = spark.createDataFrame([(1, "at 1.2.3.4@example.com")], DOC)
    assert docs.select(describe_spans(personal_data(F.col("text")))).first()[0] == "email:3:22,ip:3:10"


def test_layout_classes_and_copied_articles_stay(spark):
    page = "<body class='{0}'><div class='{0}'><h1>Title {1}</h1><table><tr><td>cell {1}</td></tr></table></div></body>"
    rows = [(i, "http://a.org/x", page.format(name, i)) for i, name in enumerate(
        ["content-sidebar-wrap", "site no-sidebar", "post no-comments"])]
    copied = "<article><p>The text of {0}</p><ul><li>list of {0}</li></ul></article><div>menu of all</div>"
    rows += [(10 + i, "http://b.org/x", copied.format(i % 2)) for i in range(40)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(3)] == [f"Title {i}\ncell {i}" for i in range(3)]
    assert {got[10 + i] for i in range(40)} == {f"The text of {i}\nlist of {i}" for i in range(2)}
