"""The append-only run audit log.

Rows are appended idempotently: a row whose (run_id, status) is already in
the log is skipped, so replaying a job or a micro-batch never logs a run's
status twice.  run_id is derived from the run's identity (pipeline, source
and run time), not from a sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.versions import first_per_key
from custodia.sinks.files import append_parquet
from custodia.specs import AUDIT_SCHEMA


# Audit rows as jobs build them, before a run id is added.
AUDIT_ROW_DDL = ("pipeline_name string, source_table string, target_location string, "
                 "records_extracted bigint, status string, started_at timestamp_ntz, "
                 "completed_at timestamp_ntz, error_message string")


def run_id(*parts: Column) -> Column:
    """A stable run id: SHA-256 of the run's identifying fields."""
    return F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)


def audit_rows(df: DataFrame) -> DataFrame:
    """Select and type the audit columns (missing ones become NULL)."""
    cols = []
    for f in AUDIT_SCHEMA.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_audit(spark: SparkSession, rows: DataFrame, log_path: str) -> int:
    """Append audit rows not yet logged under the same (run_id, status)."""
    typed = audit_rows(rows)
    # One row per (run_id, status), chosen deterministically (earliest start).
    new = first_per_key(typed, ["run_id", "status"], ["started_at"], typed.columns)
    if _exists(spark, log_path):
        # Only the logged rows of these runs matter: cut the log down to the
        # new rows' ids first, so a growing log is scanned but not shuffled.
        logged = (spark.read.schema(AUDIT_SCHEMA).parquet(log_path).select("run_id", "status")
                  .join(new.select("run_id", "status"), on=["run_id", "status"], how="left_semi"))
        new = new.join(logged, on=["run_id", "status"], how="left_anti")
    return append_parquet(new, log_path)


def read_audit(spark: SparkSession, log_path: str) -> DataFrame:
    if not _exists(spark, log_path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(log_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)

