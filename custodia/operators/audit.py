"""Queries over the run audit log.

The log is append-only: a run may have several rows (a dispatch and later
its transform outcome).  Every query is a grouped aggregation (partial on the
map side) or a ranked window with a per-group limit, which Spark applies
partially before the shuffle, so a job with many runs is never collected
into one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.columns import truncate_to_second
from custodia.specs import TERMINAL_STATUSES

NO_ERROR = "No error message"


def recent_runs(audit: DataFrame, k: int = 3, error_chars: int = 60) -> DataFrame:
    """The ``k`` newest runs per pipeline: newest start first, ties by
    run_id ascending."""
    order = Window.partitionBy("pipeline_name").orderBy(F.desc("started_at"), F.asc("run_id"))
    ranked = audit.select("pipeline_name", "run_id", "status", "started_at", "error_message",
                          F.row_number().over(order).alias("rank"))
    return (ranked.where(F.col("rank") <= k)
            .select("pipeline_name", "rank", "run_id", "status",
                    truncate_to_second("started_at").alias("started_second"),
                    F.substring("error_message", 1, error_chars).alias("error_60")))


def latest_activity(audit: DataFrame) -> DataFrame:
    """Per pipeline: the greatest completed_at, its run (greatest run_id on
    a tie) and status.  Pipelines with no completed run give no row."""
    last = F.max(F.struct("completed_at", "run_id", "status")).alias("v")
    return (audit.where(F.col("completed_at").isNotNull())
            .groupBy("pipeline_name").agg(last)
            .select("pipeline_name", F.col("v.completed_at").alias("last_completed_at"),
                    F.col("v.run_id").alias("run_id"), F.col("v.status").alias("status")))


def run_outcomes(audit: DataFrame, run_ids: DataFrame | Iterable | None = None) -> DataFrame:
    """State, error text and whether each run has ended.  ``run_ids`` (a
    DataFrame with a ``run_id`` column, or ids) restricts the runs."""
    rows = audit
    if run_ids is not None:
        if not isinstance(run_ids, DataFrame):
            ids = list(run_ids)
            rows = rows.where(F.col("run_id").isin(ids))
        else:
            rows = rows.join(run_ids.select("run_id"), on="run_id", how="left_semi")
    ended = F.coalesce(F.col("status").isin(list(TERMINAL_STATUSES)), F.lit(False))
    return rows.select("run_id", "pipeline_name", "status",
                       F.coalesce("error_message", F.lit(NO_ERROR)).alias("error"),
                       ended.alias("ended"))


def all_ended(outcomes: DataFrame) -> DataFrame:
    """One row: whether every chosen run has ended."""
    return outcomes.agg(F.coalesce(F.bool_and("ended"), F.lit(True)).alias("all_ended"))


def run_failure_summary(audit: DataFrame) -> DataFrame:
    failed = F.col("status") == F.lit("failed")
    last = F.max(F.when(failed, F.struct("started_at", "run_id", "error_message"))).alias("v")
    return (audit.groupBy("pipeline_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.coalesce(failed, F.lit(False))).alias("failed"),
                 last)
            .select("pipeline_name", "runs", "failed",
                    F.col("v.started_at").alias("last_failed_at"),
                    F.col("v.error_message").alias("last_error")))


def dispatch_duplicates(audit: DataFrame, prefix: str = "glue_trigger_") -> DataFrame:
    """Source objects whose transform was triggered more than once."""
    rows = audit.where(F.col("pipeline_name").startswith(prefix)
                       & (F.col("status") == F.lit("triggered")))
    return (rows.groupBy("source_table")
            .agg(F.count(F.lit(1)).alias("dispatches"),
                 F.min("started_at").alias("first_started_at"),
                 F.max("started_at").alias("last_started_at"))
            .where(F.col("dispatches") >= 2))
