"""The operators of this package applied to the corpus tables of a folder.

Each function takes the session and the folder that holds ``<table>.parquet``.  It reads whole
tables with production parameters and returns the full result as a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from custodia.llm.decontaminate import benchmark_hits
from custodia.llm.jaccard import jaccard_groups
from custodia.llm.language_model import text_log_probabilities
from custodia.llm.merkle import folded, leaf_digest, merkle_proofs, proof_digest
from custodia.llm.mixing import mixing_rates
from custodia.llm.packing import pack_documents
from custodia.llm.pages import extract_text
from custodia.llm.personal_data import BASE, describe_spans, personal_data
from custodia.llm.phrases import collocations
from custodia.llm.quality import quality_scores
from custodia.llm.samples import sampled_rows
from custodia.llm.toxicity import toxicity_scores
from custodia.llm.vectors import near_vectors
from custodia.llm.warc import read_archives, write_archives
from custodia.session import run_folder

# Share of all tokens that each language should have in the training mix.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}

LANGUAGE_SAMPLE = 5_000  # labelled documents that languages are learned from, at most


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word runs overlap by 90 % or more."""
    return jaccard_groups(_read(spark, base_dir, "documents"), words=3, percent=90)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat 10 or more consecutive words of a benchmark item."""
    hits = benchmark_hits(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"), window=10)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), "spans")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more to another one, and the group each belongs to."""
    return near_vectors(_read(spark, base_dir, "embeddings"), low=0.9)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as Zstandard-compressed WARC files and list what the archives hold."""
    path = run_folder(spark, "archives")
    write_archives(_read(spark, base_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "error")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document resembles those that the labels trust."""
    return quality_scores(_read(spark, base_dir, "documents"), _read(spark, base_dir, "labels"), threshold=0.3)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity_scores(_read(spark, base_dir, "documents"), _read(spark, base_dir, "labels"), threshold=0.5)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, and other ids."""
    found = _read(spark, base_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(BASE))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE),
                        F.sha2(describe_spans(base), 256).alias("base_sha256"),
                        describe_spans(F.col("found")).alias("spans"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_log_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log-probability of every document under a neural language model."""
    return text_log_probabilities(_read(spark, base_dir, "documents"))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to sample each document so that languages get their share of the tokens."""
    docs, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    return weigh_languages(docs, labels)


def weigh_languages(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rates for ``LANGUAGE_TARGETS``; languages are learned from documents that have a label."""
    labelled = sampled_rows(docs, labels, LANGUAGE_SAMPLE).select(F.col("lang").alias("domain"), "text")
    return mixing_rates(docs, labelled, LANGUAGE_TARGETS, id_col=id_col)


def verified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and which copies of them still agree with it.

    The copies checked are the documents as a careless export leaves them: half of them, chosen by
    a checksum of their id, have lost their line feeds.
    """
    docs = _read(spark, base_dir, "documents")
    exported = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                      F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", leaf_digest(*about, F.col("text")).alias("leaf"),
                         leaf_digest(*about, exported).alias("received"))
    proofs = merkle_proofs(leaves, group="source", order="doc_id").withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = pack_documents(_read(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 closest-knit phrases of each language."""
    return collocations(_read(spark, base_dir, "documents"), least=30, top=2000)
