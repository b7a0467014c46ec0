"""Operators over zone listings (one row per stored object: bucket, key,
size and, for profiled objects, the Parquet footer)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import size_kb, ts_path
from custodia.functions.keys import (
    is_parquet_key, key_domain, key_table, processed_bucket, under_env,
)

# <env>/<domain>/<table>/<yyyy>/<MM>/<dd>/<HHmmss>/<file>.parquet, time segments all digits
SNAPSHOT_KEY = r"^([^/]*)/([^/]*)/([^/]*)/([0-9]+/[0-9]+/[0-9]+/[0-9]+)/([^/]*\.parquet)$"
# The same with the time segments exactly yyyy/MM/dd/HHmmss.
DATED_SNAPSHOT_KEY = r"^([^/]*)/([^/]*)/([^/]*)/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{6})/([^/]*\.parquet)$"


def zone_inventory(objects: DataFrame, bucket: str | None = None, prefix: str = "") -> DataFrame:
    """Every object under ``prefix`` (all of them: no page limit), with its
    size in kilobytes rounded half-even to one decimal."""
    rows = objects
    if bucket is not None:
        rows = rows.where(F.col("bucket") == F.lit(bucket))
    if prefix:
        rows = rows.where(F.col("key").startswith(prefix))
    return rows.select("bucket", "key", size_kb("size_bytes", 1).alias("size_kb"))


def parse_object_keys(objects: DataFrame) -> DataFrame:
    """Domain (segment 1) and table (segment 2) of each distinct key."""
    keys = objects.select("key").distinct()
    return keys.select("key", key_domain("key").alias("domain"), key_table("key").alias("table_name"))


def processed_output_paths(objects: DataFrame, run_time: datetime, env: str = "dev") -> DataFrame:
    """Where the transform of each raw Parquet object writes its output."""
    ts = ts_path(run_time)
    objs = objects.where(is_parquet_key("key"))
    pb = processed_bucket("bucket")
    return objs.select(
        "bucket", "key", pb.alias("processed_bucket"),
        F.concat(F.lit("s3://"), pb, F.lit(f"/{env}/"), key_domain("key"), F.lit("/"),
                 key_table("key"), F.lit(f"/{ts}/")).alias("output_path"))


def snapshot_objects(objects: DataFrame, pattern: str = SNAPSHOT_KEY) -> DataFrame:
    """Objects whose key is a dated snapshot file, split into env, domain,
    table, snapshot_ts and file name."""
    parts = {n: F.regexp_extract("key", pattern, i)
             for i, n in enumerate(["env", "domain", "table_name", "snapshot_ts", "file"], start=1)}
    return objects.where(F.col("key").rlike(pattern)).withColumns(parts)


def latest_snapshots(objects: DataFrame, bucket: str) -> DataFrame:
    """Newest snapshot folder per (env, domain, table) in ``bucket``: its
    file count, total rows and unreadable files.  Two partial aggregations:
    per folder, then the greatest folder per table."""
    snaps = snapshot_objects(objects.where(F.col("bucket") == F.lit(bucket)))
    folders = (snaps.groupBy("env", "domain", "table_name", "snapshot_ts")
               .agg(F.count(F.lit(1)).alias("files"),
                    F.sum(F.coalesce("num_rows", F.lit(0))).cast("bigint").alias("total_rows"),
                    F.count_if(F.col("read_error").isNotNull()).alias("unreadable_files")))
    newest = F.max(F.struct("snapshot_ts", "files", "total_rows", "unreadable_files")).alias("v")
    return (folders.groupBy("env", "domain", "table_name").agg(newest)
            .select("env", "domain", "table_name", "v.*"))


def choose_snapshots(objects: DataFrame, pairs: Sequence[tuple[str, str]], bucket: str,
                     env: str, run_time: datetime) -> DataFrame:
    """For each (domain, table) pair, every object of its newest snapshot in
    ``bucket`` under ``env``, with the folder the new output goes to.
    Validation results do not matter: failed objects are chosen too."""
    wanted = F.lit(False)
    for dom, tab in pairs:
        wanted = wanted | ((F.col("domain") == F.lit(dom)) & (F.col("table_name") == F.lit(tab)))
    snaps = (snapshot_objects(objects.where(F.col("bucket") == F.lit(bucket)), DATED_SNAPSHOT_KEY)
             .where((F.col("env") == F.lit(env)) & wanted))
    newest = (snaps.groupBy("domain", "table_name")
              .agg(F.max("snapshot_ts").alias("snapshot_ts")))
    ts = ts_path(run_time)
    return (snaps.join(newest, on=["domain", "table_name", "snapshot_ts"], how="left_semi")
            .select("bucket", "key", "domain", "table_name", "snapshot_ts",
                    F.concat(F.lit(f"{env}/"), "domain", F.lit("/"), "table_name",
                             F.lit(f"/{ts}/")).alias("output_path")))


def reconcile_listing(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Each file that is stored or requested, with its size, its number of transform
    requests and a finding: 'gone', 'repeated', 'missed' or 'ok'.

    Requests are counted per file first, so a file requested very often is one row.
    """
    listed = files.groupBy("bucket", "key").agg(F.max(F.octet_length("content")).cast("long").alias("size_bytes"),
                                                F.lit(True).alias("stored"))
    asked = requests.groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("requests"))
    count = F.coalesce("requests", F.lit(0))
    finding = (F.when(F.col("stored").isNull(), "gone").when(count > 1, "repeated")
               .when((count == 0) & under_env("key", "dev") & is_parquet_key("key"), "missed").otherwise("ok"))
    return listed.join(asked, ["bucket", "key"], "full").select(
        "bucket", "key", "size_bytes", count.alias("requests"), finding.alias("finding"))
