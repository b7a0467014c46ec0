"""Parquet tables and raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The delivered load tables that stand for each business table.
LOAD_TABLES = {
    "claims": "claim_loads",
    "policies": "policy_loads",
    "adverse_events": "ae_reports",
    "drugs": "drug_catalog",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a raw snapshot (one or more files or folders) with the schema
    stored in the files."""
    return spark.read.parquet(*paths)
