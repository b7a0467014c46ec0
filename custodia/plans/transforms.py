"""Transform jobs: a raw snapshot in, a processed dataset out.

A run reads the snapshot with the schema stored in its files, applies the
table's transform, and writes Parquet to
``<processed_root>/<env>/<domain>/<table>/<ts>/``, replacing only that run's
folder.  Rows read and rows written are counted while the data is written
(observed metrics), not with extra passes.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import ts_path
from custodia.operators.transforms import transform_by_table
from custodia.plans.common import run_time_or_now, table
from custodia.session import run_folder
from custodia.sinks.audit_log import AUDIT_ROW_DDL, append_audit, run_id
from custodia.sinks.files import observed
from custodia.sources.tables import LOAD_TABLES
from custodia.specs import SPECS


log = logging.getLogger(__name__)


@dataclass
class TransformRun:
    table: str
    output_path: str
    rows_in: int
    rows_out: int


def processed_folder(processed_root: str, env: str, domain: str, table_name: str, ts: str) -> str:
    return f"{processed_root.rstrip('/')}/{env}/{domain}/{table_name}/{ts}/"


def run_transform(snapshot: DataFrame, table_name: str, domain: str, processed_root: str,
                  env: str = "dev", run_time: datetime | None = None,
                  folder_ts: str | None = None, salt: str | None = None) -> TransformRun:
    """Transform one snapshot and write it to the processed zone.

    ``folder_ts`` names the output folder (default: the run time as
    ``yyyy/MM/dd/HHmmss``); passing the snapshot's own ts makes a replay
    overwrite only its own output.
    """
    run_time = run_time_or_now(run_time)
    path = processed_folder(processed_root, env, domain, table_name, folder_ts or ts_path(run_time))
    src, obs_in = observed(snapshot, "rows_in")
    out, obs_out = observed(transform_by_table(src, table_name, run_time, salt), "rows_out")
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)
    rows_in = int(obs_in.get.get("rows", 0))
    rows_out = int(obs_out.get.get("rows", 0))
    if rows_in != rows_out:
        raise RuntimeError(f"{table_name}: read {rows_in} rows but wrote {rows_out}")
    return TransformRun(table_name, path, rows_in, rows_out)


def audit_transform(spark: SparkSession, run: TransformRun | None, table_name: str, domain: str,
                    source: str, audit_path: str, run_time: datetime,
                    error: str | None = None) -> None:
    """Append the outcome of one transform run to the audit log: ``success``
    with the rows written, or ``failed`` with the error."""
    stamp = run_time_or_now(run_time).replace(tzinfo=None)
    status = "failed" if run is None else "success"
    rows = spark.createDataFrame(
        [(f"transform_{domain}_{table_name}", source, None if run is None else run.output_path,
          None if run is None else run.rows_out, status, stamp, stamp, error)],
        AUDIT_ROW_DDL)
    append_audit(spark, rows.withColumn("run_id", run_id(F.col("pipeline_name"), F.col("source_table"),
                                                         F.lit(ts_path(stamp)))), audit_path)


def _transform_table(spark: SparkSession, base_dir: str, name: str, env: str,
                     run_time: datetime | None) -> DataFrame:
    spec = SPECS[name]
    run_time = run_time_or_now(run_time)
    root = run_folder(spark, f"transform_{name}")
    source = f"{base_dir.rstrip('/')}/{LOAD_TABLES[name]}.parquet"
    try:
        run = run_transform(table(spark, base_dir, LOAD_TABLES[name]), name, spec.domain,
                            root, env, run_time)
    except Exception as exc:
        audit_transform(spark, None, name, spec.domain, source, f"{root}/audit", run_time,
                        str(exc))
        raise
    log.info("transform %s: %d rows read, %d rows written to %s",
             name, run.rows_in, run.rows_out, run.output_path)
    audit_transform(spark, run, name, spec.domain, source, f"{root}/audit", run_time)
    return spark.read.parquet(run.output_path)


def transform_claims(spark: SparkSession, base_dir: str, env: str = "dev",
                     run_time: datetime | None = None) -> DataFrame:
    """Transform the claims snapshot (the claim load table) and return the
    written processed dataset."""
    return _transform_table(spark, base_dir, "claims", env, run_time)


def transform_policies(spark: SparkSession, base_dir: str, env: str = "dev",
                       run_time: datetime | None = None) -> DataFrame:
    """Transform the policies snapshot and return the processed dataset."""
    return _transform_table(spark, base_dir, "policies", env, run_time)


def transform_adverse_events(spark: SparkSession, base_dir: str, env: str = "dev",
                             run_time: datetime | None = None) -> DataFrame:
    """Transform the adverse-events snapshot and return the processed dataset."""
    return _transform_table(spark, base_dir, "adverse_events", env, run_time)


def transform_drugs(spark: SparkSession, base_dir: str, env: str = "dev",
                    run_time: datetime | None = None) -> DataFrame:
    """Transform the drugs snapshot and return the processed dataset."""
    return _transform_table(spark, base_dir, "drugs", env, run_time)


def transform_row_counts(spark: SparkSession, base_dir: str, env: str = "dev",
                         run_time: datetime | None = None) -> DataFrame:
    """Run the four transforms once and report rows read and written by each."""
    run_time = run_time_or_now(run_time)
    root = run_folder(spark, "transform_all")

    def one(name: str) -> TransformRun:
        return run_transform(table(spark, base_dir, LOAD_TABLES[name]), name, SPECS[name].domain,
                             root, env, run_time)

    # The four transforms are independent jobs, run side by side.
    with ThreadPoolExecutor(max_workers=len(LOAD_TABLES)) as pool:
        runs = list(pool.map(one, LOAD_TABLES))
    return spark.createDataFrame([(r.table, r.rows_in, r.rows_out) for r in runs],
                                 "table_name string, rows_in bigint, rows_out bigint")


TRANSFORM_ROW_COUNTS_SQL = """
SELECT 'claims' AS table_name, count(*) AS rows_in, count(*) AS rows_out FROM claim_loads
UNION ALL SELECT 'policies', count(*), count(*) FROM policy_loads
UNION ALL SELECT 'adverse_events', count(*), count(*) FROM ae_reports
UNION ALL SELECT 'drugs', count(*), count(*) FROM drug_catalog"""


# Templates of the transform results for a given run time (``{processed_at}``
# is the ISO text of the run time).
TRANSFORM_CLAIMS_SQL_TEMPLATE = """
SELECT claim_id, policy_number,
       substr(sha256(claimant_name), 1, 12) AS claimant_name,
       substr(sha256(ssn_last4), 1, 12) AS ssn_last4,
       claim_date, claim_type, CAST(amount_claimed AS DOUBLE) AS amount_claimed,
       amount_approved, status, adjuster_id, incident_location,
       CAST(medical_expenses AS DOUBLE) AS medical_expenses,
       created_at, updated_at, load_id, line_no, loaded_at,
       CAST(year(claim_date) AS INTEGER) AS claim_year,
       CAST(month(claim_date) AS INTEGER) AS claim_month,
       coalesce(amount_claimed > 10000, false) AS is_high_value,
       '{processed_at}' AS processed_at, true AS pii_masked
FROM claim_loads"""

TRANSFORM_POLICIES_SQL_TEMPLATE = """
SELECT policy_number, substr(sha256(policy_holder), 1, 12) AS policy_holder,
       policy_type, start_date, end_date,
       CAST(premium_amount AS DOUBLE) AS premium_amount,
       CAST(coverage_limit AS DOUBLE) AS coverage_limit,
       status, created_at, load_id, line_no, loaded_at,
       CAST(end_date - start_date AS INTEGER) AS policy_duration_days,
       '{processed_at}' AS processed_at, true AS pii_masked
FROM policy_loads"""

TRANSFORM_ADVERSE_EVENTS_SQL_TEMPLATE = """
SELECT *, coalesce(severity = 'severe', false) AS is_severe,
       coalesce(outcome = 'ongoing', false) AS is_ongoing,
       CAST(year(report_date) AS INTEGER) AS report_year,
       CAST(month(report_date) AS INTEGER) AS report_month,
       '{processed_at}' AS processed_at, false AS pii_masked
FROM ae_reports"""

TRANSFORM_DRUGS_SQL_TEMPLATE = """
SELECT ndc_code, upper(drug_name) AS drug_name, manufacturer, lower(drug_class) AS drug_class,
       approval_date, status, created_at, load_id, line_no, loaded_at,
       '{processed_at}' AS processed_at, false AS pii_masked
FROM drug_catalog"""
