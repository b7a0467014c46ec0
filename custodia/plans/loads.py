"""Loading the delivered batches into the business tables, and checking the
tables' declared constraints.

Loads are insert-if-absent: a key already in the table wins, and within a
load the first row (least load_id, then line_no) wins, so loading the same
rows again inserts nothing and loading batches one by one in load order
gives the same table as one load.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.constraints import check_constraints, row_violations
from custodia.operators.loading import apply_defaults, rows_to_insert
from custodia.operators.summaries import table_row_counts as count_tables
from custodia.operators.versions import LOAD_ORDER
from custodia.plans.common import run_time_or_now, table
from custodia.session import run_folder
from custodia.sinks.audit_log import path_exists
from custodia.sinks.files import append_parquet
from custodia.sources.tables import LOAD_TABLES
from custodia.specs import CLAIMS, SPECS, TableSpec

log = logging.getLogger(__name__)


def load_if_absent(spark: SparkSession, batch: DataFrame, spec: TableSpec,
                   table_path: str) -> int:
    """Append the batch's new keys to the table at ``table_path`` and return
    the rows really inserted."""
    existing = spark.read.parquet(table_path) if path_exists(spark, table_path) else None
    new = rows_to_insert(batch, spec.key, LOAD_ORDER, existing)
    return append_parquet(new, table_path)


def _load_all(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    spec = SPECS[name]
    path = run_folder(spark, f"load_{name}") + f"/{name}"
    batch = table(spark, base_dir, LOAD_TABLES[name])
    inserted = load_if_absent(spark, batch, spec, path)
    attempted, keyed = batch.agg(F.count(F.lit(1)), F.count(spec.key)).first()
    log.info("load %s: %d rows attempted, %d inserted, %d without a key left out",
             name, attempted, inserted, attempted - keyed)
    return spark.read.parquet(path)


def load_claims_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every claim batch into an empty claims table."""
    return _load_all(spark, base_dir, "claims")


def load_policies_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every policy batch into an empty policies table."""
    return _load_all(spark, base_dir, "policies")


def load_adverse_events_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every adverse-event batch into an empty adverse-events table."""
    return _load_all(spark, base_dir, "adverse_events")


def load_drugs_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every drug batch into an empty drugs table."""
    return _load_all(spark, base_dir, "drugs")


def _first_rows_sql(source: str, key: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY load_id, line_no) AS rn
  FROM {source}) WHERE rn = 1"""


LOAD_CLAIMS_IF_ABSENT_SQL = _first_rows_sql("claim_loads", "claim_id")
LOAD_POLICIES_IF_ABSENT_SQL = _first_rows_sql("policy_loads", "policy_number")
LOAD_ADVERSE_EVENTS_IF_ABSENT_SQL = _first_rows_sql("ae_reports", "event_id")
LOAD_DRUGS_IF_ABSENT_SQL = _first_rows_sql("drug_catalog", "ndc_code")


def claim_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim lines breaking the primary key, NOT NULL or a text length."""
    return check_constraints(table(spark, base_dir, "claim_loads"), SPECS["claims"])


def policy_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy lines breaking the primary key, NOT NULL or a text length."""
    return check_constraints(table(spark, base_dir, "policy_loads"), SPECS["policies"])


def adverse_event_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverse-event lines breaking the primary key, NOT NULL or a length."""
    return check_constraints(table(spark, base_dir, "ae_reports"), SPECS["adverse_events"])


def drug_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drug lines breaking the primary key, NOT NULL or a text length."""
    return check_constraints(table(spark, base_dir, "drug_catalog"), SPECS["drugs"])


def _violations_sql(source: str, spec: TableSpec) -> str:
    checks = [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in spec.not_null]
    checks += [f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END" for c, n in spec.lengths.items()]
    k = spec.key
    return f"""
WITH row_level AS (
  SELECT load_id, line_no, {k}, unnest(list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)) AS violation
  FROM {source}),
dup_keys AS (
  SELECT {k} FROM (SELECT DISTINCT {k}, load_id, line_no FROM {source} WHERE {k} IS NOT NULL)
  GROUP BY {k} HAVING count(*) > 1),
pk AS (
  SELECT load_id, line_no, {k}, 'primary_key:{k}' AS violation
  FROM {source} WHERE {k} IN (SELECT {k} FROM dup_keys))
SELECT DISTINCT load_id, line_no, {k}, violation FROM (
  SELECT * FROM row_level UNION ALL SELECT * FROM pk)"""


CLAIM_CONSTRAINT_VIOLATIONS_SQL = _violations_sql("claim_loads", SPECS["claims"])
POLICY_CONSTRAINT_VIOLATIONS_SQL = _violations_sql("policy_loads", SPECS["policies"])
ADVERSE_EVENT_CONSTRAINT_VIOLATIONS_SQL = _violations_sql("ae_reports", SPECS["adverse_events"])
DRUG_CONSTRAINT_VIOLATIONS_SQL = _violations_sql("drug_catalog", SPECS["drugs"])


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each source table and the total over all four."""
    return count_tables({name: table(spark, base_dir, LOAD_TABLES[name]) for name in LOAD_TABLES})


TABLE_ROW_COUNTS_SQL = """
WITH t AS (
  SELECT 'claims' AS table_name, count(*) AS rows FROM claim_loads
  UNION ALL SELECT 'policies', count(*) FROM policy_loads
  UNION ALL SELECT 'adverse_events', count(*) FROM ae_reports
  UNION ALL SELECT 'drugs', count(*) FROM drug_catalog)
SELECT table_name, false AS is_total, rows FROM t
UNION ALL SELECT NULL, true, CAST(sum(rows) AS BIGINT) FROM t"""


def load_claim_feed(spark: SparkSession, base_dir: str, run_time: datetime | None = None,
                    root: str | None = None) -> DataFrame:
    """Insert the feed's new claims into the claims table and return those inserted.

    Records that break a constraint of the table go to ``<root>/quarantine``
    with their reasons.  New claims are appended to ``<root>/claims``, beside
    the claims that the load batches delivered; a claim found in either is
    left as it is, so a second run with the same ``root`` inserts nothing.
    """
    root = root or run_folder(spark, "load_claim_feed")
    when = run_time_or_now(run_time)
    order = ["feed_file", "record_no"]
    records = apply_defaults(table(spark, base_dir, "claim_feed"), CLAIMS, when, keep=order)
    records = records.withColumn("reasons", F.array_compact(F.array(*row_violations(records, CLAIMS))))
    rejected = append_parquet(records.where(F.size("reasons") > 0), f"{root}/quarantine")

    accepted = records.where(F.size("reasons") == 0).drop("reasons")
    known = table(spark, base_dir, "claim_loads").select("claim_id")
    if path_exists(spark, f"{root}/claims"):
        known = known.unionByName(spark.read.parquet(f"{root}/claims").select("claim_id"))
    new = run_folder(spark, "new_claims")
    inserted = append_parquet(rows_to_insert(accepted, "claim_id", order, known), new)
    append_parquet(spark.read.parquet(new), f"{root}/claims")
    present = accepted.join(known, "claim_id", "left_semi").count()
    log.info("claim feed: %d claims inserted, %d records already present, %d rejected",
             inserted, present, rejected)
    return spark.read.parquet(new)


LOAD_CLAIM_FEED_SQL_TEMPLATE = f"""WITH typed AS ({{conformed}})
SELECT * FROM typed
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in CLAIMS.not_null)}
  AND {" AND ".join(f"coalesce(length({c}), 0) <= {n}" for c, n in CLAIMS.lengths.items())}
  AND claim_id NOT IN (SELECT claim_id FROM claim_loads)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY feed_file, record_no) = 1"""
