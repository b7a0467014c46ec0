"""The corpus pipeline: from raw documents to a clean, deduplicated and weighted training mix.

Each stage takes the documents that its predecessor kept, and its result is written to the shared
folder before the next one starts.  A failed run can therefore be resumed from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from custodia.llm import queries
from custodia.llm.decontaminate import benchmark_hits
from custodia.llm.jaccard import jaccard_groups
from custodia.llm.personal_data import mask_personal_data
from custodia.llm.toxicity import toxicity_scores
from custodia.session import run_folder

BROADCAST_IDS = 2_000_000  # up to so many rejected ids go to every task; for more, both sides are shuffled


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not in ``rejected``."""
    folder = run_folder(docs.sparkSession, "rejected")
    rejected.select("doc_id").distinct().write.parquet(folder)
    ids = docs.sparkSession.read.parquet(folder)
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    scores = toxicity_scores(docs, _read(spark, base_dir, "labels"), threshold=0.5)
    return _without(docs, scores.where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = jaccard_groups(docs, words=5, percent=80)
    return _without(docs, groups.where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of a benchmark."""
    hits = benchmark_hits(docs, _read(spark, base_dir, "benchmark"), window=10)
    return _without(docs, hits.where("n_hit > 0"))


def mask_persons(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def weigh_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add to each document the rate at which to sample it, so that languages get their share."""
    # An id may come with several texts, and each has its own rate; equal rows have equal rates.
    key = F.xxhash64("doc_id", "text").alias("key")
    rates = queries.weigh_languages(docs.select("doc_id", "lang", "text", key), _read(spark, base_dir, "labels"), id_col="key")
    added = ["tokens", "domains", "rate"]
    kept = F.struct(*(c for c in docs.columns if c not in added)).alias("doc")
    # Always a merge, as a broadcast of all rates would only fit a small corpus.
    return docs.select(key, kept).join(rates.dropDuplicates(["key"]).hint("merge"), "key").select("doc.*", *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_persons),
    ("language mix", weigh_languages),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = run_folder(spark, "pipeline")
    docs = _read(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
