"""Reprocessing: transform chosen existing raw snapshots again, without
validation, writing new processed output for each."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from custodia.operators.zones import choose_snapshots
from custodia.plans.common import run_time_or_now, table
from custodia.plans.common import run_concurrently
from custodia.plans.transforms import run_transform
from custodia.plans.zone import RAW_BUCKET

log = logging.getLogger(__name__)

DEFAULT_PAIRS = (("pharma", "adverse_events"), ("pharma", "drugs"))


def reprocess_snapshots(spark: SparkSession, base_dir: str, env: str = "dev",
                        pairs: Sequence[tuple[str, str]] = DEFAULT_PAIRS,
                        bucket: str = RAW_BUCKET, run_time: datetime | None = None,
                        raw_root: str | None = None,
                        processed_root: str | None = None) -> DataFrame:
    """Choose the newest snapshot of each (domain, table) pair and, when the
    zone roots are given, transform each chosen snapshot again.  Returns the
    chosen objects with their new output folder."""
    run_time = run_time_or_now(run_time)
    chosen = choose_snapshots(table(spark, base_dir, "raw_objects"), pairs, bucket, env, run_time)
    if raw_root is not None and processed_root is not None:
        for domain, table_name, output, state in rerun_snapshots(
                spark, chosen, raw_root, processed_root, env, run_time):
            log.info("reprocess %s/%s: %s %s", domain, table_name, state, output or "")
    return chosen


def rerun_snapshots(spark: SparkSession, chosen: DataFrame, raw_root: str, processed_root: str,
                    env: str, run_time: datetime, max_parallel: int = 4) -> list:
    """Transform each chosen snapshot folder, as concurrent Spark jobs;
    returns (domain, table, output, state) per run.  Only the folder list
    reaches the driver."""
    folders = (chosen.select("domain", "table_name", "snapshot_ts").distinct()
               .orderBy("domain", "table_name").collect())

    def rerun(f):
        source = f"{raw_root.rstrip('/')}/{env}/{f['domain']}/{f['table_name']}/{f['snapshot_ts']}"
        try:
            run = run_transform(spark.read.parquet(source), f["table_name"], f["domain"],
                                processed_root, env, run_time)
            return f["domain"], f["table_name"], run.output_path, "SUCCEEDED"
        except Exception as exc:
            return f["domain"], f["table_name"], None, f"FAILED: {exc}"

    return run_concurrently(rerun, folders, max_parallel)


# DuckDB SQL of the chosen objects for the default pairs; ``{env}``,
# ``{bucket}`` and ``{ts}`` (the run time as yyyy/MM/dd/HHmmss) are filled in.
REPROCESS_SNAPSHOTS_SQL_TEMPLATE = """
WITH snaps AS (
  SELECT bucket, key,
         regexp_extract(key, '^([^/]*)/([^/]*)/([^/]*)/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[0-9]{{6}})/([^/]*[.]parquet)$', 2) AS domain,
         regexp_extract(key, '^([^/]*)/([^/]*)/([^/]*)/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[0-9]{{6}})/([^/]*[.]parquet)$', 3) AS table_name,
         regexp_extract(key, '^([^/]*)/([^/]*)/([^/]*)/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[0-9]{{6}})/([^/]*[.]parquet)$', 4) AS snapshot_ts
  FROM raw_objects
  WHERE bucket = '{bucket}'
    AND regexp_full_match(key, '{env}/[^/]*/[^/]*/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[0-9]{{6}}/[^/]*[.]parquet')),
chosen AS (
  SELECT * FROM snaps
  WHERE (domain, table_name) IN (('pharma', 'adverse_events'), ('pharma', 'drugs')))
SELECT bucket, key, domain, table_name, snapshot_ts,
       '{env}/' || domain || '/' || table_name || '/{ts}/' AS output_path
FROM chosen c
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM chosen m
                     WHERE m.domain = c.domain AND m.table_name = c.table_name)"""
