"""Snapshot extraction: copy the source tables, unmasked, to the raw zone.

Tables are extracted in the order claims, policies, adverse events, drugs
under one run time.  Each snapshot is written as Snappy Parquet under
``<env>/<domain>/<table>/<ts>/<table>.parquet``, labelled in the manifest,
and audited; the first failure is audited and stops the rest.  Sources can
be DataFrames of any origin, e.g. partitioned JDBC reads
(:func:`custodia.sources.jdbc.scan_jdbc_table`).
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import ntz_literal, ts_path
from custodia.plans.common import run_time_or_now, table
from custodia.session import run_folder
from custodia.sinks.audit_log import AUDIT_ROW_DDL, append_audit, run_id
from custodia.sinks.files import append_parquet, write_raw_snapshot
from custodia.sinks.manifest import snapshot_tags
from custodia.sources.tables import LOAD_TABLES
from custodia.specs import EXTRACT_ORDER, SPECS

log = logging.getLogger(__name__)

RESULT_DDL = ("table_name string, domain string, pipeline_name string, target_key string, "
              "records_extracted bigint, status string")


def extract_tables(spark: SparkSession, sources: dict[str, DataFrame], raw_root: str,
                   manifest_path: str, audit_path: str, env: str = "dev",
                   run_time: datetime | None = None, source_names: dict | None = None,
                   stop_on_failure: bool = True) -> list:
    """Extract each source in ``EXTRACT_ORDER`` (tables not in ``sources``
    are skipped).  Returns one result tuple per attempted table.

    Snapshots are written one by one, in order, and each is audited as soon as
    it ends, so a run that dies leaves the audit rows of its finished extracts.
    The manifest labels are appended once at the end, also when an extract fails.
    With ``stop_on_failure`` off, the tables after a failed one are extracted too.
    """
    run_time = run_time_or_now(run_time)
    ts = ts_path(run_time)
    date = run_time.strftime("%Y-%m-%d")
    results, labels = [], []
    try:
        for name in EXTRACT_ORDER:
            if name not in sources:
                continue
            spec = SPECS[name]
            key = f"{env}/{spec.domain}/{name}/{ts}/{name}.parquet"
            target = f"{raw_root.rstrip('/')}/{key}"
            pipeline = f"rds_extract_{spec.domain}_{name}"
            started = datetime.now(run_time.tzinfo).replace(tzinfo=None)
            try:
                count = write_raw_snapshot(sources[name], target)
                status, error = "success", None
            except Exception as exc:
                count, status, error = 0, "failed", str(exc)
            finished = datetime.now(run_time.tzinfo).replace(tzinfo=None)
            source_table = (source_names or {}).get(name, f"{spec.domain}.{name}")
            row = spark.createDataFrame(
                [(pipeline, source_table, target, count, status, started, finished, error)], AUDIT_ROW_DDL)
            append_audit(spark, row.withColumn("run_id", run_id(
                F.col("pipeline_name"), F.col("source_table"), F.lit(ts))), audit_path)
            results.append((name, spec.domain, pipeline, key, count, status))
            if status != "success":
                if stop_on_failure:
                    break
                continue
            labels.append((key, spec.domain, name, count))
    finally:
        if labels:
            tags = spark.createDataFrame(labels, "dataset string, domain string, table_name string, "
                                                 "record_count bigint")
            tags = tags.select("dataset", F.lit("raw").alias("zone"), "record_count",
                               snapshot_tags(env, F.col("domain"), F.col("table_name"),
                                             F.col("record_count"), date).alias("tags"))
            append_parquet(tags, manifest_path)
    log.info("extract run %s: %d records extracted over %d tables",
             ts, sum(r[4] for r in results if r[5] == "success"), len(results))
    return results


def extract_snapshots(spark: SparkSession, base_dir: str, env: str = "dev",
                      run_time: datetime | None = None) -> DataFrame:
    """Snapshot the four source tables (the delivered load tables) to a raw
    zone under the work root; returns one row per extract."""
    folder = run_folder(spark, "extract")
    sources = {name: table(spark, base_dir, LOAD_TABLES[name]) for name in EXTRACT_ORDER}
    results = extract_tables(spark, sources, f"{folder}/raw", f"{folder}/manifest",
                             f"{folder}/audit", env, run_time,
                             source_names={n: LOAD_TABLES[n] for n in EXTRACT_ORDER})
    return spark.createDataFrame(results, RESULT_DDL)


def last_extracts(run_audit: DataFrame) -> dict[str, datetime]:
    """When the last successful extract of each source table started."""
    names = {f"rds_extract_{SPECS[n].domain}_{n}": n for n in EXTRACT_ORDER}
    starts = (run_audit.where((F.col("status") == "success") & F.col("pipeline_name").isin(list(names)))
              .groupBy("pipeline_name").agg(F.max("started_at").alias("started_at")))
    return {names[r.pipeline_name]: r.started_at for r in starts.collect()}


def extract_changes(spark: SparkSession, base_dir: str, env: str = "dev", run_time: datetime | None = None,
                    root: str | None = None) -> DataFrame:
    """Snapshot only the rows that arrived since each table's last successful extract.

    The starting times are few and become literals, so the scan can skip whole row groups.
    Returns one row per extracted line; a table that fails has none and is tried again next time.
    """
    root, since = root or run_folder(spark, "changes"), last_extracts(table(spark, base_dir, "run_audit"))
    sources = {}
    for name in EXTRACT_ORDER:
        rows = table(spark, base_dir, LOAD_TABLES[name])
        if name in since:
            rows = rows.where(F.col("loaded_at") > ntz_literal(since[name]))
        sources[name] = rows.dropDuplicates(["load_id", "line_no"])
    results = extract_tables(spark, sources, f"{root}/raw", f"{root}/manifest", f"{root}/audit", env, run_time,
                             source_names={n: LOAD_TABLES[n] for n in EXTRACT_ORDER}, stop_on_failure=False)
    none = spark.createDataFrame([], "table_name string, load_id bigint, line_no int, record_id string, loaded_at timestamp_ntz")
    return reduce(DataFrame.union, (
        spark.read.schema(sources[name].schema).parquet(f"{root}/raw/{key}")
        .select(F.lit(name).alias("table_name"), "load_id", "line_no", F.col(SPECS[name].key).alias("record_id"), "loaded_at")
        for name, _, _, key, _, status in results if status == "success"), none)


EXTRACT_CHANGES_SQL = """
WITH loaded AS (
    SELECT 'claims' AS table_name, 'rds_extract_insurance_claims' AS pipeline_name, load_id, line_no, claim_id AS record_id, loaded_at FROM claim_loads
    UNION SELECT 'policies', 'rds_extract_insurance_policies', load_id, line_no, policy_number, loaded_at FROM policy_loads
    UNION SELECT 'adverse_events', 'rds_extract_pharma_adverse_events', load_id, line_no, event_id, loaded_at FROM ae_reports
    UNION SELECT 'drugs', 'rds_extract_pharma_drugs', load_id, line_no, ndc_code, loaded_at FROM drug_catalog)
SELECT table_name, load_id, line_no, record_id, loaded_at FROM loaded l
WHERE NOT EXISTS (SELECT 1 FROM run_audit a WHERE a.pipeline_name = l.pipeline_name AND a.status = 'success'
                  AND a.started_at >= l.loaded_at)"""
