"""The dataset manifest: classification tags for every written dataset.

Object stores tag objects; here the labels live in an append-only manifest
table (dataset, zone, record_count, tags) that any engine can query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MANIFEST_DDL = "dataset string, zone string, record_count bigint, tags map<string,string>"


def tag_map(tags: Sequence[tuple[str, Column | str]]) -> Column:
    """A string map from (name, value) pairs; values may be columns."""
    parts = []
    for k, v in tags:
        parts += [F.lit(k), v if isinstance(v, Column) else F.lit(str(v))]
    return F.create_map(*parts)


def snapshot_tags(env: str, domain: Column | str, table: Column | str,
                  record_count: Column | int, ingestion_date: str) -> Column:
    """Tags of a raw database snapshot."""
    rc = record_count if isinstance(record_count, Column) else F.lit(str(record_count))
    return tag_map([("env", env), ("domain", domain), ("table", table),
                    ("record_count", rc.cast("string")), ("classification", "sensitive"),
                    ("format", "parquet"), ("ingestion_ts", ingestion_date)])


# Tag sets of the JSON landings, per (domain, zone).
def landing_tags(env: str, domain: str, zone: str, ingestion_date: str) -> list[tuple[str, str]]:
    base = [("env", env), ("domain", domain)]
    if domain == "insurance" and zone == "raw":
        return base + [("classification", "sensitive"), ("pii", "true"),
                       ("ingestion_ts", ingestion_date)]
    if domain == "insurance":
        return base + [("classification", "internal"), ("pii", "false"), ("pii_masked", "true")]
    if zone == "raw":
        return base + [("classification", "sensitive"), ("compliance", "hipaa-candidate")]
    return base + [("classification", "internal")]


def landing_manifest(feed: DataFrame, domain: str, table: str, raw_name: str,
                     processed_name: str, env: str, ingestion_date: str,
                     file_column: str = "feed_file") -> DataFrame:
    """Two manifest rows (raw, processed) per landed file of ``feed``."""
    per_file = feed.groupBy(file_column).agg(F.count(F.lit(1)).alias("record_count"))
    processed_key = F.replace(
        F.replace(F.col(file_column), F.lit(f"/{raw_name}"), F.lit(f"/{processed_name}")),
        F.lit(f"/{table}/"), F.lit(f"/{table}/processed/"))
    rows = F.array(
        F.struct(F.col(file_column).alias("dataset"), F.lit("raw").alias("zone"),
                 tag_map(landing_tags(env, domain, "raw", ingestion_date)).alias("tags")),
        F.struct(processed_key.alias("dataset"), F.lit("processed").alias("zone"),
                 tag_map(landing_tags(env, domain, "processed", ingestion_date)).alias("tags")),
    )
    return (per_file.select("record_count", F.explode(rows).alias("m"))
            .select("m.dataset", "m.zone", "record_count", "m.tags"))
