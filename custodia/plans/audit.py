"""Reports over the run audit log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import audit as ops
from custodia.plans.common import table


def recent_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three newest runs of each job."""
    return ops.recent_runs(table(spark, base_dir, "run_audit"))


RECENT_RUNS_SQL = """
SELECT pipeline_name, CAST(rank AS INTEGER) AS rank, run_id, status,
       date_trunc('second', started_at) AS started_second,
       substr(error_message, 1, 60) AS error_60
FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_name
                                   ORDER BY started_at DESC, run_id ASC) AS rank
      FROM run_audit)
WHERE rank <= 3"""


def latest_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent completed activity of each job."""
    return ops.latest_activity(table(spark, base_dir, "run_audit"))


LATEST_ACTIVITY_SQL = """
SELECT pipeline_name, completed_at AS last_completed_at, run_id, status
FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_name
                                   ORDER BY completed_at DESC, run_id DESC) AS rn
      FROM run_audit WHERE completed_at IS NOT NULL)
WHERE rn = 1"""


def run_outcomes(spark: SparkSession, base_dir: str,
                 run_ids: Iterable | None = None) -> DataFrame:
    """State, error message and whether each run (or each chosen run) ended."""
    return ops.run_outcomes(table(spark, base_dir, "run_audit"), run_ids)


RUN_OUTCOMES_SQL = """
SELECT run_id, pipeline_name, status,
       coalesce(error_message, 'No error message') AS error,
       coalesce(status IN ('success', 'failed'), false) AS ended
FROM run_audit"""


def run_failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs, failures and the latest failure of each job."""
    return ops.run_failure_summary(table(spark, base_dir, "run_audit"))


RUN_FAILURE_SUMMARY_SQL = """
WITH last_fail AS (
  SELECT pipeline_name, started_at, error_message FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_name
                                 ORDER BY started_at DESC, run_id DESC) AS rn
    FROM run_audit WHERE status = 'failed') WHERE rn = 1)
SELECT a.pipeline_name, count(*) AS runs,
       count(*) FILTER (WHERE a.status = 'failed') AS failed,
       any_value(f.started_at) AS last_failed_at, any_value(f.error_message) AS last_error
FROM run_audit a LEFT JOIN last_fail f ON a.pipeline_name = f.pipeline_name
GROUP BY a.pipeline_name"""


def dispatch_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects whose transform was triggered more than once."""
    return ops.dispatch_duplicates(table(spark, base_dir, "run_audit"))


DISPATCH_DUPLICATES_SQL = """
SELECT source_table, count(*) AS dispatches, min(started_at) AS first_started_at,
       max(started_at) AS last_started_at
FROM run_audit
WHERE starts_with(pipeline_name, 'glue_trigger_') AND status = 'triggered'
GROUP BY source_table HAVING count(*) >= 2"""
