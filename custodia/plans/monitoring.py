"""Monitoring reports over the load batches, the raw zone and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import monitoring as ops
from custodia.plans.common import table
from custodia.plans.zone import CONTRACT_CHECK_CTES, key_segment_sql


def load_batch_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, lines, copies, claims and late rows per claim load batch."""
    return ops.load_batch_quality(table(spark, base_dir, "claim_loads"))


LOAD_BATCH_QUALITY_SQL = """
WITH per_line AS (
  SELECT load_id, line_no, count(*) AS rows, max(claim_id) AS claim_id,
         max(CAST(coalesce(loaded_at > updated_at + INTERVAL 90 DAY, false) AS INTEGER)) AS late,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM claim_loads GROUP BY load_id, line_no)
SELECT load_id, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS lines,
       CAST(sum(rows) - count(*) AS BIGINT) AS copies, count(DISTINCT claim_id) AS claims,
       CAST(sum(late * rows) AS BIGINT) AS late_rows,
       min(first_loaded_at) AS first_loaded_at, max(last_loaded_at) AS last_loaded_at
FROM per_line GROUP BY load_id"""


def late_claim_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows loaded after the current version that did not replace it."""
    return ops.late_claim_versions(table(spark, base_dir, "claim_loads"))


LATE_CLAIM_VERSIONS_SQL = """
WITH cur AS (
  SELECT claim_id, updated_at AS current_updated_at, load_id AS current_load_id,
         line_no AS current_line_no, loaded_at AS current_loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
      ORDER BY updated_at DESC NULLS LAST, load_id DESC, line_no DESC) AS rn
    FROM claim_loads) WHERE rn = 1),
rows AS (SELECT DISTINCT claim_id, load_id, line_no, updated_at, loaded_at FROM claim_loads)
SELECT r.claim_id, r.load_id, r.line_no, r.updated_at, r.loaded_at,
       c.current_load_id, c.current_updated_at, c.current_loaded_at
FROM rows r JOIN cur c ON r.claim_id = c.claim_id
WHERE r.loaded_at > c.current_loaded_at
  AND NOT (r.load_id = c.current_load_id AND r.line_no = c.current_line_no)"""


def undispatched_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passing, routed Parquet objects that were never dispatched."""
    return ops.undispatched_objects(table(spark, base_dir, "raw_objects"),
                                    table(spark, base_dir, "run_audit"))


UNDISPATCHED_OBJECTS_SQL = f"""WITH {CONTRACT_CHECK_CTES}
SELECT bucket, key, {key_segment_sql(1)} AS domain, table_name,
       'glue_trigger_' || {key_segment_sql(1)} || '_' || table_name AS pipeline_name
FROM checked
WHERE ends_with(key, '.parquet') AND passes AND {key_segment_sql(1)} IN ('insurance', 'pharma')
  AND 's3://' || bucket || '/' || key NOT IN (
    SELECT source_table FROM run_audit
    WHERE starts_with(pipeline_name, 'glue_trigger_') AND status = 'triggered'
      AND source_table IS NOT NULL)"""


def claims_approval_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claimed and approved totals and their ratio per claim type and month."""
    return ops.claims_approval_ratio(table(spark, base_dir, "claim_loads"))


CLAIMS_APPROVAL_RATIO_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
      ORDER BY updated_at DESC NULLS LAST, load_id DESC, line_no DESC) AS rn
    FROM claim_loads) WHERE rn = 1),
agg AS (
  SELECT claim_type, CAST(year(claim_date) AS INTEGER) AS claim_year,
         CAST(month(claim_date) AS INTEGER) AS claim_month,
         count(*) AS claims, count(amount_approved) AS approved_claims,
         CAST(sum(amount_claimed) AS DECIMAL(22,2)) AS claimed,
         CAST(sum(amount_approved) AS DECIMAL(22,2)) AS approved
  FROM cur GROUP BY ALL)
SELECT *, CASE WHEN claimed <> 0 THEN CAST(approved AS DOUBLE) / CAST(claimed AS DOUBLE) END
          AS approval_ratio
FROM agg"""


def snapshot_release_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from a snapshot folder's newest object to its first dispatch."""
    return ops.snapshot_release_latency(table(spark, base_dir, "raw_objects"),
                                        table(spark, base_dir, "run_audit"))


SNAPSHOT_RELEASE_LATENCY_SQL = """
WITH folders AS (
  SELECT bucket, coalesce(regexp_extract(key, '^(.*)/[^/]*$', 1), '') AS batch_key,
         count(*) AS files, max(last_modified) AS last_object_at
  FROM raw_objects WHERE ends_with(key, '.parquet') GROUP BY ALL),
dispatched AS (
  SELECT regexp_extract(source_table, '^s3://([^/]*)/(.*)$', 1) AS bucket,
         coalesce(regexp_extract(regexp_extract(source_table, '^s3://([^/]*)/(.*)$', 2),
                                 '^(.*)/[^/]*$', 1), '') AS batch_key,
         min(started_at) AS first_dispatch_at, count(*) AS dispatches
  FROM run_audit
  WHERE starts_with(pipeline_name, 'glue_trigger_') AND status = 'triggered'
    AND coalesce(regexp_extract(source_table, '^s3://([^/]*)/(.*)$', 0), '') <> ''
  GROUP BY ALL)
SELECT f.bucket, f.batch_key, f.files, f.last_object_at, d.first_dispatch_at, d.dispatches,
       epoch(d.first_dispatch_at) - epoch(f.last_object_at) AS latency_seconds
FROM folders f JOIN dispatched d ON f.bucket = d.bucket AND f.batch_key = d.batch_key"""


def conform_claim_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed values that conforming to the claims table turns into NULL."""
    return ops.conform_rejects(table(spark, base_dir, "claim_feed"))


CONFORM_CLAIM_FEED_REJECTS_SQL = """
SELECT feed_file, record_no, claim_id, 'claim_date' AS column_name, claim_date AS raw_text,
       CAST(NULL AS DOUBLE) AS raw_number
FROM claim_feed
WHERE claim_date IS NOT NULL
  AND NOT coalesce(regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(claim_date, '%Y-%m-%d') IS NOT NULL, false)
UNION ALL
SELECT feed_file, record_no, claim_id, 'amount_claimed', NULL, amount_claimed
FROM claim_feed
WHERE amount_claimed IS NOT NULL AND TRY_CAST(amount_claimed AS DECIMAL(12,2)) IS NULL
UNION ALL
SELECT feed_file, record_no, claim_id, 'medical_expenses', NULL, medical_expenses
FROM claim_feed
WHERE medical_expenses IS NOT NULL AND TRY_CAST(medical_expenses AS DECIMAL(12,2)) IS NULL"""


def drug_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog codes whose current status differs from the first delivered."""
    return ops.drug_status_changes(table(spark, base_dir, "drug_catalog"))


DRUG_STATUS_CHANGES_SQL = """
WITH ranked AS (
  SELECT ndc_code, load_id, status,
         row_number() OVER (PARTITION BY ndc_code ORDER BY load_id, line_no) AS first_rank,
         row_number() OVER (PARTITION BY ndc_code ORDER BY load_id DESC, line_no DESC) AS last_rank
  FROM drug_catalog),
f AS (SELECT ndc_code, load_id AS first_load_id, status AS first_status FROM ranked WHERE first_rank = 1),
l AS (SELECT ndc_code, load_id AS current_load_id, status AS current_status FROM ranked WHERE last_rank = 1)
SELECT f.ndc_code, f.first_load_id, f.first_status, l.current_load_id, l.current_status
FROM f JOIN l ON f.ndc_code IS NOT DISTINCT FROM l.ndc_code
WHERE f.first_status IS DISTINCT FROM l.current_status"""


def policy_renewal_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between a policy's end and the same holder's next policy."""
    return ops.policy_renewal_gaps(table(spark, base_dir, "policy_loads"))


POLICY_RENEWAL_GAPS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY load_id DESC, line_no DESC) AS rn
    FROM policy_loads) WHERE rn = 1 AND policy_holder IS NOT NULL AND start_date IS NOT NULL),
seq AS (
  SELECT substr(sha256(policy_holder), 1, 12) AS holder_mask, policy_number, start_date, end_date,
         lead(policy_number) OVER w AS next_policy_number,
         lead(start_date) OVER w AS next_start_date
  FROM cur
  WINDOW w AS (PARTITION BY policy_holder ORDER BY start_date, policy_number))
SELECT holder_mask, policy_number, start_date, end_date, next_policy_number, next_start_date,
       CAST(next_start_date - end_date AS INTEGER) AS gap_days
FROM seq WHERE next_policy_number IS NOT NULL"""


def claims_per_adjuster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims, totals and high-value claims per adjuster and month."""
    return ops.claims_per_adjuster(table(spark, base_dir, "claim_loads"))


CLAIMS_PER_ADJUSTER_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
      ORDER BY updated_at DESC NULLS LAST, load_id DESC, line_no DESC) AS rn
    FROM claim_loads) WHERE rn = 1)
SELECT adjuster_id, CAST(year(claim_date) AS INTEGER) AS claim_year,
       CAST(month(claim_date) AS INTEGER) AS claim_month, count(*) AS claims,
       CAST(sum(amount_claimed) AS DECIMAL(22,2)) AS claimed,
       CAST(sum(amount_approved) AS DECIMAL(22,2)) AS approved,
       count(*) FILTER (WHERE amount_claimed > 10000) AS high_value
FROM cur GROUP BY ALL"""


def load_batch_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per claim load batch that are, or are no longer, current."""
    return ops.load_batch_impact(table(spark, base_dir, "claim_loads"))


LOAD_BATCH_IMPACT_SQL = """
WITH cur AS (
  SELECT load_id, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
      ORDER BY updated_at DESC NULLS LAST, load_id DESC, line_no DESC) AS rn
    FROM claim_loads) WHERE rn = 1),
lines AS (SELECT DISTINCT load_id, line_no FROM claim_loads)
SELECT l.load_id, count(*) AS lines, count(c.line_no) AS current_lines,
       count(*) - count(c.line_no) AS outdated_lines
FROM lines l LEFT JOIN cur c ON l.load_id = c.load_id AND l.line_no = c.line_no
GROUP BY l.load_id"""


def policy_claim_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claimed totals of current claims against each policy's coverage limit."""
    return ops.policy_claim_coverage(table(spark, base_dir, "claim_loads"),
                                     table(spark, base_dir, "policy_loads"))


POLICY_CLAIM_COVERAGE_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
      ORDER BY updated_at DESC NULLS LAST, load_id DESC, line_no DESC) AS rn
    FROM claim_loads) WHERE rn = 1),
per_policy AS (
  SELECT policy_number, count(*) AS claims,
         CAST(sum(amount_claimed) AS DECIMAL(22,2)) AS claimed
  FROM cur WHERE policy_number IS NOT NULL GROUP BY policy_number),
pol AS (
  SELECT policy_number, coverage_limit FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY load_id DESC, line_no DESC) AS rn
    FROM policy_loads) WHERE rn = 1)
SELECT c.policy_number, p.coverage_limit, c.claims, c.claimed, c.claimed > p.coverage_limit AS over_limit
FROM per_policy c JOIN pol p ON c.policy_number = p.policy_number"""


def feed_load_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records whose claim never appears in the load batches."""
    return ops.feed_load_gaps(table(spark, base_dir, "claim_feed"),
                              table(spark, base_dir, "claim_loads"))


FEED_LOAD_GAPS_SQL = """
SELECT feed_file, record_no, claim_id, policy_number, status
FROM claim_feed f
WHERE NOT EXISTS (SELECT 1 FROM claim_loads l WHERE l.claim_id = f.claim_id)"""


def event_feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverse-event feed records whose event never appears in the batches."""
    return ops.event_feed_gaps(table(spark, base_dir, "ae_feed"),
                               table(spark, base_dir, "ae_reports"))


EVENT_FEED_GAPS_SQL = """
SELECT feed_file, record_no, event_id, drug_name, severity
FROM ae_feed f
WHERE NOT EXISTS (SELECT 1 FROM ae_reports r WHERE r.event_id = f.event_id)"""
