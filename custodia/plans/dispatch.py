"""The arrival chain in batch form: notices, then validation, the gate,
routing, transform requests with dispatch audit rows, and the transforms.

Starting a transform means queueing a request row (bucket, key, domain,
table, env) in the transform-request table; :func:`run_requested_transforms`
runs the queued snapshots.  Each start is audited ``triggered``, or
``failed`` with the error when queueing fails; a failure to write the audit
log is reported but does not stop the job.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.columns import ntz_literal, ts_path
from custodia.operators import validation as ops
from custodia.operators.transforms import transform_by_table
from custodia.plans.common import run_concurrently, run_time_or_now, table
from custodia.plans.small_snapshots import SMALL_BYTES, partition_folder, transform_small_files
from custodia.session import run_folder
from custodia.sinks.audit_log import AUDIT_ROW_DDL, append_audit, run_id
from custodia.sinks.files import append_parquet, observed
from custodia.sources.zone import file_layouts
from custodia.specs import SPECS

log = logging.getLogger(__name__)

FILES_AT_ONCE = 10_000  # requested files whose paths the driver holds at a time

DISPATCH_COLUMNS = ["notice_id", "bucket", "key", "domain", "table_name",
                    "pipeline_name", "source_table", "status"]


def dispatches(notices: DataFrame, profiles: DataFrame, env: str = "dev") -> DataFrame:
    """Files of released notices whose domain has a transform job."""
    arrivals = ops.select_arrivals(notices, env)
    return ops.dispatch_rows(ops.gate_notices(arrivals, profiles))


def queue_requests(requests: DataFrame, queue_path: str) -> None:
    """Default launcher: append the transform requests to the queue table."""
    append_parquet(requests, queue_path)


def dispatch_audit_rows(rows: DataFrame, target: str, status: str,
                        error: str | None, when: datetime) -> DataFrame:
    stamp = ntz_literal(when)
    return rows.select(
        run_id(F.col("pipeline_name"), F.col("source_table"), F.col("notice_id")).alias("run_id"),
        "pipeline_name", "source_table",
        F.lit(target).alias("target_location"),
        F.lit(None).cast("bigint").alias("records_extracted"),
        F.lit(status).alias("status"),
        stamp.alias("started_at"), stamp.alias("completed_at"),
        F.lit(error).cast("string").alias("error_message"))


def dispatch_and_audit(spark: SparkSession, rows: DataFrame, queue_path: str, audit_path: str,
                       env: str = "dev", launch: Callable[[DataFrame, str], None] | None = None,
                       run_time: datetime | None = None) -> str:
    """Start (queue) a transform per dispatch row and audit each start.
    Returns the status written: ``triggered`` or ``failed``."""
    launch = launch or queue_requests
    when = run_time_or_now(run_time)
    requests = rows.withColumn("env", F.lit(env)).withColumn("requested_at", ntz_literal(when))
    status, error = "triggered", None
    try:
        launch(requests, queue_path)
    except Exception as exc:  # a failed start is audited, not raised
        status, error = "failed", str(exc)
    try:
        append_audit(spark, dispatch_audit_rows(rows, queue_path, status, error, when), audit_path)
    except Exception as exc:
        log.warning("audit log write failed (the dispatch itself stands): %s", exc)
    return status


def dispatch_validated_objects(spark: SparkSession, base_dir: str, env: str = "dev",
                               run_time: datetime | None = None) -> DataFrame:
    """Release files whose notice passed validation, route them by domain,
    queue one transform per file and audit each dispatch.  Returns the
    dispatched files."""
    folder = run_folder(spark, "dispatch")
    rows = dispatches(table(spark, base_dir, "object_notices"),
                      table(spark, base_dir, "raw_objects"), env)
    staged = f"{folder}/dispatched"
    rows.write.mode("errorifexists").parquet(staged)
    rows = spark.read.parquet(staged)
    status = dispatch_and_audit(spark, rows, f"{folder}/transform_requests", f"{folder}/audit",
                                env, run_time=run_time)
    return rows.select(*DISPATCH_COLUMNS[:-1], F.lit(status).alias("status"))


SNAPSHOT_TS = re.compile(r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{6})(?:/|$)")


def snapshot_ts(folder: str) -> str | None:
    """The ``yyyy/MM/dd/HHmmss`` part of a snapshot folder, wherever it sits
    (a snapshot written as a folder of part files adds one more level)."""
    found = SNAPSHOT_TS.findall(folder)
    return found[-1] if found else None


def output_place(key: str, when: datetime) -> tuple[str, str]:
    """The snapshot's ts and the file's name in it, which place a raw file's output."""
    ts = snapshot_ts(key) or ts_path(when)
    return ts, key.split(f"{ts}/")[-1].rstrip("/")


PLACE = ["bucket", "env", "domain", "ts", "file"]


def _bare(path: Column) -> Column:
    """A path without its scheme, to compare those that Spark reports with those it was given."""
    return F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:/*|^/+", "")


def layout_folder(processed_root: str, table_name: str, layout: str) -> str:
    """Where the table's files with these columns go, partitioned by their place."""
    return f"{processed_root.rstrip('/')}/{table_name}/columns={hashlib.sha256(layout.encode()).hexdigest()[:16]}"


def transform_files(spark: SparkSession, files: list[dict], table_name: str, layout: str, folders: bool,
                    processed_root: str, when: datetime) -> None:
    """Transform raw files that have the same columns, or ``folders`` of part files, in one Spark job.

    Each row keeps the place of its file.  The output is partitioned by it, and writing
    replaces only the partitions of these files.
    """
    places = spark.createDataFrame([(f["source"], *(f[c] for c in PLACE)) for f in files],
                                   "source string, " + ", ".join(f"{c} string" for c in PLACE))
    rows = spark.read.schema(T.StructType.fromJson(json.loads(layout))).parquet(*(f["source"] for f in files))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = (rows.withColumn("_at", _bare(F.regexp_replace(path, "/[^/]*$", "") if folders else path))
            .join(F.broadcast(places.withColumn("_at", _bare(F.col("source"))).drop("source")), "_at").drop("_at"))
    counted, written = observed(transform_by_table(rows, table_name, when), "written")
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PLACE).parquet(
        layout_folder(processed_root, table_name, layout))
    found, expected = int(written.get.get("rows", 0)), sum(f["rows"] for f in files)
    if found != expected:
        raise RuntimeError(f"{table_name}: {expected} rows in the files, but {found} written")


def run_requested_transforms(spark: SparkSession, requests: DataFrame, raw_root: str,
                             processed_root: str, audit_path: str,
                             run_time: datetime | None = None, max_parallel: int = 8,
                             allow_unknown: bool = False) -> dict[str, int]:
    """Transform exactly the requested raw files and count the outcomes.

    Files are read from ``<raw_root>/<bucket>/<key>``.  All files of a table that have the
    same columns are one Spark job, which writes them to ``<processed_root>/<table>``,
    partitioned by bucket, env, domain, ts and file.  So neighbours in the raw zone are not
    touched, and running a request again replaces only its own output.  Small files have a
    job that opens them in its tasks; what it could not write goes to Spark's reader and writer
    with the large ones.  If that job fails, its files are tried in halves until the damaged
    ones are alone.  A table without a contract
    has no known personal fields to mask, so it fails unless ``allow_unknown`` is set.

    Requests are taken in groups of up to ``FILES_AT_ONCE``, so the queue may be of any
    length.  Each file's run is audited ``success`` or ``failed``.
    """
    when = run_time_or_now(run_time)
    queue = requests.select("bucket", "domain", "table_name", "env", "key").distinct().toLocalIterator()
    outcomes: dict[str, int] = {}
    while group := [r.asDict() for r in islice(queue, FILES_AT_ONCE)]:
        for f in group:
            f["source"] = f"{raw_root.rstrip('/')}/{f['bucket']}/{f['key']}"
            f["ts"], f["file"] = output_place(f["key"], when)
        listed = spark.createDataFrame([(n, f["source"]) for n, f in enumerate(group)], "n int, path string")
        alike: dict[tuple[str, str, bool], list[dict]] = {}
        for found in file_layouts(listed).collect():
            f = group[found["n"]]
            f["rows"], f["error"], f["part"] = found["num_rows"], found["error"], found["part"]
            f["small"] = found["num_bytes"] <= SMALL_BYTES and (found["part"] is not None or not found["is_folder"])
            if f["table_name"] not in SPECS and not allow_unknown:
                f["error"] = f"no contract for table {f['table_name']}, so nothing would be masked"
            if f["error"] is None:
                alike.setdefault((f["table_name"], found["layout"], found["is_folder"]), []).append(f)

        def transform_small(job) -> None:
            kind, files = job
            for f in files:
                f["folder"] = partition_folder({c: f[c] for c in PLACE})
            sharing = Counter(f["folder"] for f in files)
            small, left = [], []
            for f in files:
                alone = f["small"] and sharing[f["folder"]] == 1 and all(f[c] for c in PLACE)
                (small if alone else left).append(f)
            if small:
                try:
                    left += transform_small_files(spark, small, *kind[:2], layout_folder(processed_root, *kind[:2]), when)
                except Exception as exc:
                    log.warning("%s: small files go to Spark's reader: %s", kind[0], exc)
                    left = files
            if left:
                transform((kind, left))

        def transform(job) -> None:
            kind, files = job
            try:
                transform_files(spark, files, *kind, processed_root, when)
            except Exception as exc:
                if len(files) == 1:
                    files[0]["error"] = str(exc)
                    return
                half = len(files) // 2
                transform((kind, files[:half]))
                transform((kind, files[half:]))

        run_concurrently(transform_small, list(alike.items()), max_parallel)
        stamp = when.replace(tzinfo=None)
        rows = spark.createDataFrame(
            [(f"transform_{f['domain']}_{f['table_name']}", f["source"],
              None if f["error"] else f"{processed_root.rstrip('/')}/{f['table_name']}", None if f["error"] else f["rows"],
              "failed" if f["error"] else "success", stamp, stamp, f["error"]) for f in group], AUDIT_ROW_DDL)
        # A file's transform is one run however often it is replayed: its
        # output is placed by its key, and so is its run id.
        append_audit(spark, rows.withColumn("run_id", run_id(F.col("pipeline_name"), F.col("source_table"))), audit_path)
        for f in group:
            state = "failed" if f["error"] else "success"
            outcomes[state] = outcomes.get(state, 0) + 1
    return outcomes
