"""Streaming validate-and-dispatch.

Arrival notices are read as a stream.  Files are checked either against a
static profile table of the raw zone or, with none given, by profiling the
announced files on the executors as each micro-batch arrives.  A notice delivered more than once is dropped by a streaming
de-duplication on notice_id (state in the checkpoint).  Each micro-batch
then, in ``foreachBatch``:

1. flattens the notices to their Parquet files under ``<env>/``,
2. checks every file against its table contract and releases a notice only
   when all of its files pass,
3. routes released files of the insurance and pharma domains,
4. writes the dispatches under ``batch_id=<id>``; a replayed micro-batch
   whose folder was already committed is not written again,
5. appends one ``triggered`` audit row per dispatch, skipping a
   (run_id, status) already logged, and
6. when the zone roots are given, transforms exactly the released files and
   writes each under its snapshot's ts, auditing success or failure.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodia.plans.dispatch import DISPATCH_COLUMNS, dispatch_audit_rows, dispatches
from custodia.plans.dispatch import run_requested_transforms
from custodia.operators.validation import select_arrivals
from custodia.sinks.audit_log import append_audit, path_exists
from custodia.sources.zone import profile_files

log = logging.getLogger(__name__)


@dataclass
class DispatchSinks:
    """Where the streaming dispatcher writes."""
    dispatch_path: str
    audit_path: str
    raw_root: str | None = None
    processed_root: str | None = None


def profile_arrivals(batch: DataFrame, raw_root: str, env: str = "dev",
                     full_read: bool = True) -> DataFrame:
    """Profile the Parquet files a micro-batch of notices announces, reading
    them on the executors from ``<raw_root>/<bucket>/<key>``."""
    files = (select_arrivals(batch, env).select("bucket", "key").distinct()
             .withColumn("path", F.concat_ws("/", F.lit(raw_root.rstrip("/")), "bucket", "key")))
    return profile_files(files, full_read=full_read)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int,
                  profiles: DataFrame | None, sinks: DispatchSinks, env: str = "dev") -> None:
    """Validate, gate, route and dispatch one micro-batch of notices.  With
    no profile table, the announced files are profiled from the raw zone."""
    if profiles is None:
        if not sinks.raw_root:
            raise ValueError("without a profile table the raw zone root is needed")
        profiles = profile_arrivals(batch, sinks.raw_root, env)
    rows = dispatches(batch, profiles, env)
    folder = f"{sinks.dispatch_path.rstrip('/')}/batch_id={batch_id}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        # A stream's shuffles keep all their partitions, however few rows they hold.
        rows.coalesce(spark.sparkContext.defaultParallelism).write.mode("overwrite").parquet(folder)
    written = spark.read.parquet(folder)
    when = datetime.now(timezone.utc)
    try:
        append_audit(spark, dispatch_audit_rows(written, sinks.dispatch_path, "triggered",
                                                None, when), sinks.audit_path)
    except Exception as exc:
        log.warning("audit log write failed (the dispatch itself stands): %s", exc)
    if sinks.raw_root and sinks.processed_root:
        run_requested_transforms(spark, written.withColumn("env", F.lit(env)), sinks.raw_root,
                                 sinks.processed_root, sinks.audit_path, when)


def start_dispatch(notices: DataFrame, profiles: DataFrame | None, sinks: DispatchSinks,
                   checkpoint_path: str, env: str = "dev",
                   available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming dispatcher over a notice stream.  ``profiles`` is
    a static profile table of the raw zone, or None to profile each
    micro-batch's announced files as they arrive.  Limit the notices of a
    micro-batch at their source, e.g. with ``maxFilesPerTrigger``."""
    spark = notices.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # its notices are read more than once, each time with the state of all earlier ones
        try:
            process_batch(spark, batch, batch_id, profiles, sinks, env)
        finally:
            batch.unpersist()

    writer = (notices.dropDuplicates(["notice_id"]).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_dispatches(spark: SparkSession, dispatch_path: str) -> DataFrame:
    """All dispatches written by the stream."""
    return spark.read.parquet(dispatch_path).select(*DISPATCH_COLUMNS)
