"""Sampling rates that bring a corpus to a target mix of domains.

Documents belong to domains by degree.  A naive Bayes classifier, learned from labelled
documents, gives each document a probability per domain.  Then non-negative rates are fitted so
that the expected tokens of every domain (rate x tokens x probability, summed over documents)
meet its target share.

The fit is a projected gradient descent on the weighted squares of the domains' misses.  A step
needs one number per domain, and a document's rate follows from its probabilities and those few
numbers.  So a step is one aggregation over the corpus, and no per-document state is kept.
All work on documents is done by column expressions.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from custodia.session import run_folder

log = logging.getLogger(__name__)

VOCABULARY = 2_000   # words that it looks at
EVIDENCE = 12.0      # a document's words count as much as this many at most, so membership stays soft
STEPS = 200
CLOSE = 1e-3         # miss of a target, as a share of all tokens, at which the fit ends

WORD_BREAK = r"[ \t-\r]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORD_BREAK), lambda w: w != "")


def fit_classifier(labelled: DataFrame) -> tuple[list[str], DataFrame | None]:
    """The domains of ``labelled`` (``domain, text``), and ``word, evidence`` with a log-likelihood each."""
    some = labelled.where("domain IS NOT NULL AND text IS NOT NULL").select(F.col("domain").cast("string"), "text")
    counts = some.select("domain", F.explode(_words(F.col("text"))).alias("word")).groupBy("word", "domain").count()
    folder = run_folder(labelled.sparkSession, "mixing-words")
    counts.write.parquet(folder)
    counts = labelled.sparkSession.read.parquet(folder)
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    domains = sorted(totals)
    if not domains:
        return [], None
    of = lambda d: F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("count"))), F.lit(0))
    chance = F.array(*(F.log((of(d) + 0.5) / F.lit(totals[d] + 0.5 * VOCABULARY)) for d in domains))
    words = counts.groupBy("word").agg(F.sum("count").alias("n"), chance.alias("evidence"))
    return domains, words.orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word", "evidence")


def domain_shares(docs: DataFrame, domains: list[str], words: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col, tokens, p0, p1, ...``: the words of each document and its probability per domain."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                       _words(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("words"))
    each = rows.select("row", "id", F.explode_outer("words").alias("word")).join(F.broadcast(words), "word", "left")
    sums = each.groupBy("row").agg(
        F.first("id").alias("id"), F.count("word").alias("tokens"), F.count("evidence").alias("known"),
        *(F.coalesce(F.sum(F.col("evidence")[k]), F.lit(0.0)).alias(f"e{k}") for k in range(len(domains))))
    scale = F.least(F.lit(1.0), EVIDENCE / F.greatest(F.col("known"), F.lit(1)))
    top = F.greatest(*(F.col(f"e{k}") for k in range(len(domains)))) if len(domains) > 1 else F.col("e0")
    part = [F.exp((F.col(f"e{k}") - top) * scale) for k in range(len(domains))]
    whole = sum(part[1:], part[0])
    return sums.select(F.col("id").alias(id_col), "tokens", *(
        (p / whole).alias(f"p{k}") for k, p in enumerate(part)))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after ``steps``: each takes off what its probabilities say, and stays above 0."""
    rate = F.lit(1.0)
    for step in steps:
        off = F.lit(0.0)
        for k, x in enumerate(step):
            off = off + F.lit(float(x)) * F.col(f"p{k}")
        rate = F.greatest(F.lit(0.0), rate - off)
    return rate


def fit_rates(shares: DataFrame, target: np.ndarray) -> list[list[float]]:
    """The descent's steps, one number per domain each."""
    n = len(target)
    p = [F.col(f"p{k}") for k in range(n)]
    tokens = F.col("tokens")
    pairs = [(j, k) for j in range(n) for k in range(j, n)]
    first = shares.agg(F.sum(tokens), *(F.sum(tokens * p[j] * p[k]) for j, k in pairs)).first()
    if not first[0]:
        return []
    gram = np.zeros((n, n))
    for (j, k), x in zip(pairs, first[1:]):
        gram[j, k] = gram[k, j] = x / first[0]
    # Every domain's miss weighs by how many tokens the documents can add to it.
    weight = 1 / np.maximum(np.diag(gram), 1e-9)
    curve = np.linalg.eigvalsh(np.sqrt(weight)[:, None] * gram * np.sqrt(weight)[None, :]).max()
    steps: list[list[float]] = []
    for _ in range(STEPS):
        rate = _rate(steps)
        got = np.array(shares.agg(*(F.sum(tokens * x * rate) for x in p)).first()) / first[0]
        if np.abs(got - target).max() < CLOSE:
            return steps
        steps.append((weight * (got - target) / curve).tolist())
    log.warning("the mix misses its targets by up to %.4f of all tokens", np.abs(got - target).max())
    return steps


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, tokens, domains, rate`` of every row of ``docs``.

    ``labelled`` has ``domain`` and ``text``.  ``targets`` gives each domain's share of all
    tokens; shares are scaled to add up to 1, and a domain without one gets none.  ``domains``
    maps each domain to the document's probability.  ``rate`` is how often the document should
    be seen on average: 1 once, 0 never.

    A NULL or empty text has no tokens and equal probabilities.  Repeated rows have a rate each.
    Without labelled documents, or if no domain has a target, every rate is 1.
    """
    spark = docs.sparkSession
    domains, words = fit_classifier(labelled)
    wanted = np.array([max(0.0, targets.get(d, 0.0)) for d in domains])
    if not wanted.sum():
        return docs.select(F.col(f"`{id_col}`").alias(id_col), F.size(_words(F.coalesce(
            F.col(f"`{text_col}`"), F.lit("")))).cast("long").alias("tokens"),
            F.lit(None).cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))
    folder = run_folder(spark, "mixing")
    domain_shares(docs, domains, words, id_col, text_col).write.parquet(folder)
    shares = spark.read.parquet(folder)
    steps = fit_rates(shares, wanted / wanted.sum())
    return shares.select(id_col, "tokens", F.create_map(*(
        x for k, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{k}")))).alias("domains"), _rate(steps).alias("rate"))
