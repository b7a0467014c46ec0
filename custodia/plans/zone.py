"""Raw-zone jobs: validating objects against their table contracts, gating
snapshot batches, routing files to their domain's transform, and listing.

The zone is described by a profile table (``raw_objects``): one row per
stored object with its bucket, key, size, modification time and, as read,
its Parquet footer (row count and column names) or read error.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import validation as ops
from custodia.operators import zones as zops
from custodia.plans.common import run_time_or_now, table

RAW_BUCKET = "ridgeway-dl-raw"

# DuckDB form of the table contracts and the pass rule (CTEs named contracts,
# objs and checked).
CONTRACT_CHECK_CTES = """
contracts AS (
  SELECT * FROM (VALUES
    ('claims', ['claim_id', 'policy_number', 'claimant_name', 'claim_date', 'claim_type', 'amount_claimed', 'status']),
    ('policies', ['policy_number', 'policy_holder', 'policy_type', 'start_date', 'end_date', 'premium_amount', 'status']),
    ('adverse_events', ['event_id', 'report_date', 'drug_name', 'severity', 'outcome', 'country']),
    ('drugs', ['ndc_code', 'drug_name', 'manufacturer', 'drug_class'])) t(table_name, required)),
objs AS (
  SELECT *, coalesce((string_split(key, '/'))[3], 'unknown') AS table_name FROM raw_objects),
checked AS (
  SELECT o.*,
         list_filter(coalesce(c.required, []), lambda x: NOT list_contains(coalesce(o.column_names, []), x)) AS missing,
         (o.read_error IS NULL AND coalesce(o.num_rows >= 1, false)
          AND len(list_filter(coalesce(c.required, []), lambda x: NOT list_contains(coalesce(o.column_names, []), x))) = 0) AS passes
  FROM objs o LEFT JOIN contracts c ON o.table_name = c.table_name)"""


def key_segment_sql(i: int) -> str:
    """DuckDB: segment ``i`` (0-based) of key split on '/', 'unknown' if absent."""
    return f"coalesce((string_split(key, '/'))[{i + 1}], 'unknown')"


def validate_raw_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for every Parquet object in the raw zone."""
    return ops.validation_report(table(spark, base_dir, "raw_objects"))


VALIDATE_RAW_OBJECTS_SQL = f"""WITH {CONTRACT_CHECK_CTES},
report AS (
  SELECT bucket, key, table_name,
         CASE WHEN read_error IS NULL THEN num_rows END AS row_count,
         CASE WHEN read_error IS NULL THEN column_names END AS columns,
         CASE WHEN read_error IS NULL THEN round_even(size_bytes / 1024, 2) END AS file_size_kb,
         read_error AS error,
         CASE WHEN read_error IS NOT NULL THEN [read_error]
              ELSE list_filter([
                CASE WHEN NOT coalesce(num_rows >= 1, false)
                     THEN 'Row count ' || coalesce(num_rows::VARCHAR, 'None') || ' below minimum 1' END,
                CASE WHEN len(missing) > 0 THEN 'Missing required columns: [' ||
                     array_to_string(list_transform(missing, lambda x: chr(39) || x || chr(39)), ', ') || ']' END],
                lambda x: x IS NOT NULL) END AS errors
  FROM checked WHERE ends_with(key, '.parquet'))
SELECT *, len(errors) = 0 AS passed FROM report"""


def validation_failures_by_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated objects and failures per table name."""
    return ops.failures_by_table(table(spark, base_dir, "raw_objects"))


VALIDATION_FAILURES_BY_TABLE_SQL = f"""WITH {CONTRACT_CHECK_CTES}
SELECT table_name, count(*) AS files,
       count(*) FILTER (WHERE read_error IS NOT NULL) AS unreadable,
       count(*) FILTER (WHERE read_error IS NULL AND num_rows < 1) AS too_few_rows,
       count(*) FILTER (WHERE read_error IS NULL AND len(missing) > 0) AS missing_columns,
       count(*) FILTER (WHERE read_error IS NOT NULL OR num_rows < 1 OR len(missing) > 0) AS failed
FROM checked WHERE ends_with(key, '.parquet') GROUP BY table_name"""


def release_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot folders released because all of their Parquet files passed."""
    return ops.release_batches(table(spark, base_dir, "raw_objects"))


RELEASE_BATCHES_SQL = f"""WITH {CONTRACT_CHECK_CTES}
SELECT bucket, coalesce(regexp_extract(key, '^(.*)/[^/]*$', 1), '') AS batch_key,
       count(*) AS files, count(*) FILTER (WHERE NOT passes) AS failed_files,
       count(*) FILTER (WHERE NOT passes) = 0 AS released
FROM checked WHERE ends_with(key, '.parquet') GROUP BY ALL"""


def route_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passing Parquet objects routed to their domain's transform job."""
    return ops.route_objects(table(spark, base_dir, "raw_objects"))


ROUTE_OBJECTS_SQL = f"""WITH {CONTRACT_CHECK_CTES}
SELECT bucket, key, {key_segment_sql(1)} AS domain, table_name, {key_segment_sql(1)} AS route,
       'glue_trigger_' || {key_segment_sql(1)} || '_' || table_name AS pipeline_name
FROM checked
WHERE ends_with(key, '.parquet') AND passes AND {key_segment_sql(1)} IN ('insurance', 'pharma')"""


def unrouted_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passing Parquet objects whose domain has no transform job."""
    return ops.unrouted_objects(table(spark, base_dir, "raw_objects"))


UNROUTED_OBJECTS_SQL = f"""WITH {CONTRACT_CHECK_CTES}
SELECT bucket, key, {key_segment_sql(1)} AS domain, table_name
FROM checked
WHERE ends_with(key, '.parquet') AND passes AND {key_segment_sql(1)} NOT IN ('insurance', 'pharma')"""


def select_parquet_arrivals(spark: SparkSession, base_dir: str, env: str = "dev") -> DataFrame:
    """Parquet files announced by the arrival notices under ``<env>/``."""
    return ops.select_arrivals(table(spark, base_dir, "object_notices"), env)


_ARRIVALS = """
arrivals AS (
  SELECT notice_id, r.s3.bucket.name AS bucket, r.s3.object.key AS key,
         max(r.s3.object.size) AS size
  FROM (SELECT notice_id, unnest(records) AS r FROM object_notices)
  WHERE starts_with(r.s3.object.key, 'dev/') AND ends_with(r.s3.object.key, '.parquet')
  GROUP BY ALL)"""

SELECT_PARQUET_ARRIVALS_SQL = f"WITH {_ARRIVALS} SELECT * FROM arrivals"


def parse_object_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain and table name of each distinct raw-zone key."""
    return zops.parse_object_keys(table(spark, base_dir, "raw_objects"))


PARSE_OBJECT_KEYS_SQL = f"""
SELECT DISTINCT key, {key_segment_sql(1)} AS domain, {key_segment_sql(2)} AS table_name FROM raw_objects"""


def processed_output_paths(spark: SparkSession, base_dir: str, env: str = "dev",
                           run_time: datetime | None = None) -> DataFrame:
    """Processed-zone output folder of each raw Parquet object for a run."""
    return zops.processed_output_paths(table(spark, base_dir, "raw_objects"),
                                       run_time_or_now(run_time), env)


PROCESSED_OUTPUT_PATHS_SQL_TEMPLATE = f"""
SELECT bucket, key, replace(bucket, 'raw', 'processed') AS processed_bucket,
       's3://' || replace(bucket, 'raw', 'processed') || '/{{env}}/' || {key_segment_sql(1)} || '/'
       || {key_segment_sql(2)} || '/{{ts}}/' AS output_path
FROM raw_objects WHERE ends_with(key, '.parquet')"""


def zone_inventory(spark: SparkSession, base_dir: str, bucket: str | None = None,
                   prefix: str = "") -> DataFrame:
    """Every object under a prefix with its size in kilobytes."""
    return zops.zone_inventory(table(spark, base_dir, "raw_objects"), bucket, prefix)


ZONE_INVENTORY_SQL = """
SELECT bucket, key, round_even(size_bytes / 1024, 1) AS size_kb FROM raw_objects"""


def latest_snapshots(spark: SparkSession, base_dir: str, bucket: str = RAW_BUCKET) -> DataFrame:
    """Newest snapshot folder of each table in the raw bucket."""
    return zops.latest_snapshots(table(spark, base_dir, "raw_objects"), bucket)


LATEST_SNAPSHOTS_SQL = f"""
WITH snaps AS (
  SELECT regexp_extract(key, '{zops.SNAPSHOT_KEY}', 1) AS env,
         regexp_extract(key, '{zops.SNAPSHOT_KEY}', 2) AS domain,
         regexp_extract(key, '{zops.SNAPSHOT_KEY}', 3) AS table_name,
         regexp_extract(key, '{zops.SNAPSHOT_KEY}', 4) AS snapshot_ts,
         num_rows, read_error
  FROM raw_objects
  WHERE bucket = '{RAW_BUCKET}' AND regexp_matches(key, '{zops.SNAPSHOT_KEY}')),
folders AS (
  SELECT env, domain, table_name, snapshot_ts, count(*) AS files,
         CAST(sum(coalesce(num_rows, 0)) AS BIGINT) AS total_rows,
         count(*) FILTER (WHERE read_error IS NOT NULL) AS unreadable_files
  FROM snaps GROUP BY ALL)
SELECT env, domain, table_name, snapshot_ts, files, total_rows, unreadable_files
FROM (SELECT *, row_number() OVER (PARTITION BY env, domain, table_name
                                   ORDER BY snapshot_ts DESC) AS rn FROM folders)
WHERE rn = 1"""


DISPATCH_VALIDATED_OBJECTS_SQL = f"""WITH {CONTRACT_CHECK_CTES}, {_ARRIVALS},
verdicts AS (SELECT bucket, key, bool_or(passes) AS passes FROM checked GROUP BY ALL),
gated AS (
  SELECT a.notice_id, a.bucket, a.key,
         min(CAST(coalesce(v.passes, false) AS INTEGER)) OVER (PARTITION BY a.notice_id) = 1 AS released
  FROM arrivals a LEFT JOIN verdicts v ON a.bucket = v.bucket AND a.key = v.key)
SELECT notice_id, bucket, key, {key_segment_sql(1)} AS domain, {key_segment_sql(2)} AS table_name,
       'glue_trigger_' || {key_segment_sql(1)} || '_' || {key_segment_sql(2)} AS pipeline_name,
       's3://' || bucket || '/' || key AS source_table, 'triggered' AS status
FROM gated WHERE released AND {key_segment_sql(1)} IN ('insurance', 'pharma')"""


def reconcile_zone_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files of the raw zone never requested for a transform, requested more than once, or gone."""
    return zops.reconcile_listing(table(spark, base_dir, "zone_files"), table(spark, base_dir, "transform_requests"))


RECONCILE_ZONE_LISTING_SQL = """
WITH stored AS (SELECT bucket, key, max(octet_length(content)) AS size_bytes, true AS stored FROM zone_files GROUP BY ALL),
asked AS (SELECT bucket, key, count(*) AS n FROM transform_requests GROUP BY ALL)
SELECT bucket, key, CAST(size_bytes AS BIGINT) AS size_bytes, coalesce(n, 0) AS requests,
       CASE WHEN stored IS NULL THEN 'gone' WHEN n > 1 THEN 'repeated'
            WHEN n IS NULL AND key LIKE 'dev/%' AND key LIKE '%.parquet' THEN 'missed' ELSE 'ok' END AS finding
FROM stored FULL JOIN asked USING (bucket, key)"""
