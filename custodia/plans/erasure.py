"""Erasing people from the raw zone's files on their request.

Only the positions of records to erase are stored on the way, with a digest of the person, so the
job leaves no further copy of personal data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import normalize_upper, ntz_literal
from custodia.plans.common import run_time_or_now, table
from custodia.session import run_folder
from custodia.sinks.audit_log import append_audit, run_id
from custodia.sources.claimants import find_claimants, remove_records


def _identified(rows: DataFrame) -> DataFrame:
    """Add ``person``: a digest of name (without case and outer spaces) and number; NULL if either is."""
    name = normalize_upper("claimant_name", trim=True)
    return rows.withColumn("person", F.sha2(F.concat(F.length(name).cast("string"), F.lit(":"), name, "ssn_last4"), 256))


def erase_people(requests: DataFrame, files: DataFrame, root: str, run_time: datetime | None = None) -> DataFrame:
    """Write the files that hold records of the people in ``requests`` anew without them.

    New files go to ``<root>/rewritten`` as ``bucket, key, content``; all others stay as they are.
    Files that cannot be searched are listed with the reason in ``<root>/unsearched``, and each
    request is audited with the number of records erased.  Returns ``bucket, key, records,
    erased`` of the rewritten files.
    """
    spark, when = files.sparkSession, run_time_or_now(run_time)
    searched = files.where(F.col("key").endswith(".parquet") | F.col("key").endswith(".json"))
    asked = _identified(requests).select("request_id", "person")
    people = asked.select("person").dropna().distinct().withColumn("erase", F.lit(True))
    (_identified(find_claimants(searched)).join(people, "person", "left").where("erase OR position IS NULL")
     .select("bucket", "key", "position", "person", "records", "error").write.parquet(f"{root}/found"))
    found = spark.read.parquet(f"{root}/found")
    whole = found.where("position IS NULL AND error IS NULL").select("bucket", "key", "records")
    found.where("error IS NOT NULL").select("bucket", "key", "error").write.parquet(f"{root}/unsearched")
    hits = found.where("position IS NOT NULL").drop("records", "error").join(whole, ["bucket", "key"])
    # A file's positions are at most its records, and one task rewrites the file anyway.
    affected = hits.groupBy("bucket", "key", "records").agg(F.collect_list("position").alias("positions"))
    remove_records(files.select("bucket", "key", "content").join(affected, ["bucket", "key"])).write.parquet(f"{root}/rewritten")

    erased = hits.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    name, source = F.lit("erase_claimants"), F.concat(F.lit("erasure_requests/"), "request_id")
    append_audit(spark, asked.join(erased, "person", "left").select(
        run_id(name, source, F.lit(when.isoformat())).alias("run_id"), name.alias("pipeline_name"), source.alias("source_table"),
        F.lit(f"{root}/rewritten").alias("target_location"), F.coalesce("n", F.lit(0)).alias("records_extracted"),
        F.lit("success").alias("status"), ntz_literal(when).alias("started_at"),
        ntz_literal(run_time_or_now(None)).alias("completed_at")), f"{root}/audit")
    return affected.select("bucket", "key", "records", F.size("positions").cast("bigint").alias("erased"))


def erase_claimants(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Erase all people who asked for it from the raw zone's files."""
    return erase_people(table(spark, base_dir, "erasure_requests"), table(spark, base_dir, "zone_files"),
                        root or run_folder(spark, "erasure"))
