"""Alerts on drugs with many severe adverse events in a month, from a stream of reports.

Reports may arrive in any order, again, or years late, and each still counts.  A watermark would
drop late ones, so what has been seen is kept in a table of events by month instead of streaming
state.  A micro-batch adds its events there and decides anew only on the months it touches.
Both writes replace whole partitions, so a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodia.functions.columns import normalize_upper
from custodia.plans.common import table
from custodia.session import run_folder
from custodia.sinks.audit_log import path_exists

EVENTS_DDL = "drug_name string, event_id string, loaded_at timestamp_ntz, report_month date, batch_id bigint"
ALERTS_DDL = "drug_name string, severe_events bigint, raised_at timestamp_ntz, report_month date"


def severe_events(reports: DataFrame) -> DataFrame:
    """Each severe event once per drug and month, with the earliest time it was loaded."""
    return (reports.where("severity = 'severe'")
            .select(normalize_upper("drug_name", trim=True).alias("drug_name"), "event_id", "loaded_at",
                    F.trunc("report_date", "month").alias("report_month"))
            .dropna(subset=["drug_name", "report_month"])
            .groupBy("drug_name", "report_month", "event_id").agg(F.min("loaded_at").alias("loaded_at")))


def alerts_of(events: DataFrame, limit: int) -> DataFrame:
    """The drugs and months with at least ``limit`` events, and when that many had been loaded."""
    events = events.groupBy("drug_name", "report_month", "event_id").agg(F.min("loaded_at").alias("loaded_at"))
    in_time = Window.partitionBy("drug_name", "report_month").orderBy("loaded_at", "event_id")
    # Only the first rows of each partition are kept before the shuffle, so a drug with most events is no burden.
    reached = (events.withColumn("place", F.row_number().over(in_time)).where(F.col("place") <= limit)
               .where(F.col("place") == limit).select("drug_name", "report_month", F.col("loaded_at").alias("raised_at")))
    counts = events.groupBy("drug_name", "report_month").agg(F.count(F.lit(1)).alias("severe_events"))
    return counts.join(reached, ["drug_name", "report_month"])


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def start_alerts(reports: DataFrame, root: str, limit: int = 3, available_now: bool = True) -> StreamingQuery:
    """Start raising alerts from a stream of reports.  Alerts, events and the stream's checkpoint
    belong together, so all are kept under ``root``."""
    spark = reports.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        _replace(severe_events(batch).withColumn("batch_id", F.lit(batch_id)), f"{root}/events", "report_month", "batch_id")
        events = spark.read.schema(EVENTS_DDL).parquet(f"{root}/events")
        months = [r[0] for r in events.where(F.col("batch_id") == batch_id).select("report_month").distinct().collect()]
        if months:
            _replace(alerts_of(events.where(F.col("report_month").isin(months)), limit), f"{root}/alerts", "report_month")

    writer = reports.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised so far, one per drug and month."""
    path = f"{root}/alerts"
    alerts = spark.read.schema(ALERTS_DDL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ALERTS_DDL)
    return alerts.select("drug_name", "report_month", "severe_events", "raised_at")


def stream_severe_event_alerts(spark: SparkSession, base_dir: str, limit: int = 3, root: str | None = None) -> DataFrame:
    """Read the adverse-event reports as a stream and return the alerts they raise."""
    root = root or run_folder(spark, "severe_event_alerts")
    # A pattern, as a stream takes a plain path for a folder, and the table may be a single file.
    reports = (spark.readStream.schema(table(spark, base_dir, "ae_reports").schema)
               .parquet(f"{base_dir.rstrip('/')}/ae_reports.parquet*"))
    start_alerts(reports, root, limit).awaitTermination()
    return read_alerts(spark, root)


STREAM_SEVERE_EVENT_ALERTS_SQL = """
WITH severe AS (
    SELECT upper(trim(drug_name)) AS drug_name, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
           event_id, min(loaded_at) AS loaded_at
    FROM ae_reports WHERE severity = 'severe' AND drug_name IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL)
SELECT drug_name, report_month, count(*) AS severe_events, list_sort(list(loaded_at))[3] AS raised_at
FROM severe GROUP BY ALL HAVING count(*) >= 3"""
