"""Jobs over the raw zone's files themselves: validating, transforming and
comparing snapshots, and ingesting JSON files.

``zone_files`` holds ``bucket, key, content``.  Results go to the processed zone,
``<root>/processed/<table>/<run>``.  Files with the same columns share a dataset there, so
each is published with every column it has.  Its folders are by environment, domain and
bucket, and every row names its file, so files never overwrite each other.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.columns import ntz_literal, ts_path
from custodia.functions.keys import batch_key, is_parquet_key, key_domain, key_table, under_env
from custodia.functions.masking import mask
from custodia.operators.transforms import TRANSFORMS
from custodia.operators.validation import release_batches, validation_report
from custodia.plans.common import run_concurrently, run_time_or_now, table
from custodia.plans.feeds import claim_feed_summary
from custodia.session import run_folder
from custodia.sinks.audit_log import append_audit, run_id
from custodia.sinks.files import write_json, write_parquet
from custodia.sources.contents import SOURCE_COLUMNS, profile_contents, read_claim_arrays, read_contents, read_layout
from custodia.specs import CLAIMS, DOMAIN_ROUTES, SPECS

log = logging.getLogger(__name__)

# Columns that each table's transform works on.
TRANSFORM_COLUMNS = {
    "claims": ("claimant_name", "ssn_last4", "claim_date", "amount_claimed", "medical_expenses"),
    "policies": ("policy_holder", "premium_amount", "coverage_limit", "start_date", "end_date"),
    "adverse_events": ("severity", "outcome", "report_date"),
    "drugs": ("drug_name", "drug_class"),
}


def _saved(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def transform_error(allow_unknown: bool = False) -> Column:
    """Why a profiled file cannot be transformed as ``table_name``; NULL if it can."""
    names = F.transform("column_names", F.lower)
    unknown = F.concat(F.lit("no transform for table "), F.col("table_name"))
    error = F.when(F.col("read_error").isNotNull(), F.col("read_error"))
    for name, needed in TRANSFORM_COLUMNS.items():
        lacking = F.array_except(F.array(*map(F.lit, needed)), names)
        error = error.when((F.col("table_name") == name) & (F.size(lacking) > 0),
                           F.concat(F.lit("columns missing: "), F.array_join(lacking, ", ")))
    if not allow_unknown:
        error = error.when(~F.col("table_name").isin(list(TRANSFORM_COLUMNS)), unknown)
    return error.otherwise(F.col("layout_error"))


def publish(files: DataFrame, root: str, run_time: datetime) -> dict[str, list[DataFrame]]:
    """Transform and write files given as ``env, domain, table_name, bucket, key, layout,
    content``, and return the published datasets of each table.

    Contents are sorted into folders by table and layout first.  So each layout is read once,
    by one Spark job, however many files there are.  Files of tables without a transform are
    copied byte by byte.
    """
    place = ["env", "domain", "bucket"]
    spark, sorted_files = files.sparkSession, f"{root}/by_layout"
    known = F.col("table_name").isin(list(TRANSFORMS))
    files.where(known).withColumn("columns", F.sha2("layout", 256)).write.partitionBy("table_name", "columns").parquet(sorted_files)
    (files.where(~known).drop("layout").write.partitionBy(*place)
     .parquet(f"{root}/processed/unchanged/{ts_path(run_time)}"))
    fields = "env string, domain string, bucket string, key string, layout string, content binary, table_name string, columns string"
    waiting = spark.read.schema(fields).parquet(sorted_files)

    def one(group) -> tuple[str, DataFrame]:
        name, columns, layout = group
        chosen = waiting.where((F.col("table_name") == name) & (F.col("columns") == columns))
        rows = TRANSFORMS[name](read_layout(chosen, T.StructType.fromJson(json.loads(layout))), run_time)
        path = f"{root}/processed/{name}/{ts_path(run_time)}/columns={columns[:16]}"
        rows.write.partitionBy(*place).parquet(path)
        return name, spark.read.schema(rows.schema).parquet(path).select(rows.columns)

    groups = waiting.groupBy("table_name", "columns").agg(F.min("layout")).collect()
    out: dict[str, list[DataFrame]] = {name: [] for name in TRANSFORMS}
    for name, rows in run_concurrently(one, groups):
        out[name].append(rows)
    return out


def _as_declared(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, found without case: NULL where absent or unfit."""
    own = {name.lower() for name in rows.columns}
    return rows.select(*(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) if f.name in own
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


def _audit(runs: DataFrame, root: str, run_time: datetime, *identity: str) -> None:
    """Append ``domain, table_name, bucket, key, rows, error`` of each run to the audit log."""
    source = F.concat_ws("/", "bucket", "key")
    name = F.concat_ws("_", F.lit("transform"), "domain", "table_name")
    append_audit(runs.sparkSession, runs.select(
        run_id(name, source, F.lit(run_time.isoformat()), *map(F.col, identity)).alias("run_id"),
        name.alias("pipeline_name"), source.alias("source_table"),
        F.when(F.col("error").isNull(), F.lit(f"{root}/processed")).alias("target_location"),
        F.col("rows").alias("records_extracted"),
        F.when(F.col("error").isNull(), "success").otherwise("failed").alias("status"),
        ntz_literal(run_time).alias("started_at"), ntz_literal(run_time).alias("completed_at"),
        F.col("error").alias("error_message")), f"{root}/audit")


def run_requests(requests: DataFrame, files: DataFrame, root: str, run_time: datetime,
                 allow_unknown: bool = False) -> tuple[DataFrame, dict[str, list[DataFrame]]]:
    """Transform the requested files, publish and audit them, and return each
    request's outcome and what was published.  A file that fails stops no other."""
    wanted = requests.select("bucket", "key", "table_name").distinct()
    profiles = _saved(profile_contents(files.join(wanted, ["bucket", "key"])), f"{root}/profiles")
    checked = profiles.select("bucket", "key", "table_name", "num_rows", "layout",
                              transform_error(allow_unknown).alias("error"), F.lit(True).alias("found"))
    runs = requests.join(checked, ["bucket", "key", "table_name"], "left").withColumn(
        "error", F.when(F.col("found").isNull(), "the file does not exist").otherwise(F.col("error")))
    runs = _saved(runs.withColumn("rows", F.when(F.col("error").isNull(), F.col("num_rows")).otherwise(0)),
                  f"{root}/runs")
    good = runs.where("error IS NULL").select("env", "domain", "table_name", "bucket", "key", "layout").distinct()
    published = publish(files.select("bucket", "key", "content").join(good, ["bucket", "key"]), root, run_time)
    _audit(runs, root, run_time, "request_id")
    outcomes = runs.select("request_id", "bucket", "key", "table_name",
                           F.when(F.col("error").isNull(), "success").otherwise("failed").alias("status"),
                           F.col("rows").alias("rows_read"), F.col("rows").alias("rows_written"),
                           F.col("error").alias("error_message"))
    return outcomes, published


def run_transform_requests(spark: SparkSession, base_dir: str, allow_unknown: bool = False) -> DataFrame:
    """Work off the queue of transform requests."""
    return run_requests(table(spark, base_dir, "transform_requests"), table(spark, base_dir, "zone_files"),
                        run_folder(spark, "transform_requests"), run_time_or_now(None), allow_unknown)[0]


def transform_location(files: DataFrame, bucket: str, key: str, domain: str, table_name: str, env: str,
                       root: str, run_time: datetime | None = None) -> DataFrame:
    """Transform the single file at a location; returns its outcome with the rows read and written."""
    request = files.sparkSession.range(1).select(
        F.col("id").alias("request_id"), F.lit(bucket).alias("bucket"), F.lit(key).alias("key"),
        F.lit(domain).alias("domain"), F.lit(table_name).alias("table_name"), F.lit(env).alias("env"))
    return run_requests(request, files, root, run_time_or_now(run_time))[0]


def transform_snapshot_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transform every requested claims snapshot file once and return the published rows."""
    root, when = run_folder(spark, "claims_by_location"), run_time_or_now(None)
    requests = (table(spark, base_dir, "transform_requests").where("table_name = 'claims'")
                .groupBy("bucket", "key", "table_name")
                .agg(F.min_by(F.struct("request_id", "env", "domain"), "request_id").alias("r"))
                .select("bucket", "key", "table_name", "r.*"))
    _, published = run_requests(requests, table(spark, base_dir, "zone_files"), root, when)
    declared = TRANSFORMS["claims"](read_contents(table(spark, base_dir, "zone_files"), CLAIMS), when)
    return reduce(DataFrame.union, (_as_declared(rows, declared.schema) for rows in published["claims"]), declared.limit(0))


def validate_zone_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Check every Parquet file against its table's rules.  The reasons why files
    are unreadable are written to ``<root>/unreadable``."""
    root = root or run_folder(spark, "validate_zone_files")
    files = table(spark, base_dir, "zone_files").where(is_parquet_key("key")).withColumn("table_name", key_table("key"))
    report = validation_report(_saved(profile_contents(files), f"{root}/profiles"))
    readable = F.col("error").isNull()
    unreadable = write_parquet(report.where(~readable).select("bucket", "key", "error"), f"{root}/unreadable")
    log.info("%d unreadable files, listed in %s/unreadable", unreadable, root)
    return report.select("bucket", "key", "table_name", readable.alias("readable"), "row_count", "columns",
                         "file_size_kb", F.when(readable, F.col("errors")).otherwise(
                             F.array().cast("array<string>")).alias("errors"), "passed")


def process_arrived_files(spark: SparkSession, base_dir: str, env: str = "dev",
                          root: str | None = None) -> DataFrame:
    """Validate, gate, route, transform and publish the files of an environment."""
    root, when = root or run_folder(spark, "arrived_files"), run_time_or_now(None)
    files = (table(spark, base_dir, "zone_files").where(under_env("key", env) & is_parquet_key("key"))
             .withColumns({"env": F.lit(env), "domain": key_domain("key"), "table_name": key_table("key")}))
    profiles = _saved(profile_contents(files), f"{root}/profiles")
    batches = release_batches(profiles).select("bucket", "batch_key", "released")
    outcome = (F.when(~F.col("released"), "blocked")
               .when(~F.col("domain").isin(list(DOMAIN_ROUTES)), "unrouted")
               .when(F.col("error").isNotNull(), "failed").otherwise("published"))
    judged = (profiles.withColumns({"batch_key": batch_key("key"), "domain": key_domain("key"),
                                    "error": transform_error()})
              .join(batches, ["bucket", "batch_key"]).withColumn("outcome", outcome)
              .withColumn("rows", F.when(F.col("outcome") == "published", F.col("num_rows")).otherwise(0)))
    judged = _saved(judged, f"{root}/outcomes")
    released = judged.where("outcome = 'published'").select("bucket", "key", "layout").distinct()
    publish(files.select("env", "domain", "table_name", "bucket", "key", "content")
            .join(released, ["bucket", "key"]), root, when)
    _audit(judged.where("outcome IN ('published', 'failed')"), root, when)
    return judged.select("bucket", "key", "outcome", F.col("rows").alias("rows_published"))


def column_contents(rows: DataFrame) -> DataFrame:
    """Per file and column of a published dataset: non-NULL and distinct non-NULL values."""
    names = [c for c in rows.columns if c not in SOURCE_COLUMNS]
    value = lambda c: (F.to_json(F.struct(F.col(f"`{c}`"))) if isinstance(
        rows.schema[c].dataType, (T.ArrayType, T.MapType, T.StructType)) else F.hex(f"`{c}`") if isinstance(
        rows.schema[c].dataType, T.BinaryType) else F.col(f"`{c}`").cast("string"))
    values = F.array(*(F.struct(F.lit(c.lower()).alias("column_name"), F.lit(n).alias("position"), F.when(
        F.col(f"`{c}`").isNotNull(), value(c)).alias("value")) for n, c in enumerate(names)))
    each = rows.select("bucket", "key", F.explode(values).alias("v")).groupBy("bucket", "key", "v").count()
    filled = F.col("v.value").isNotNull()
    return each.groupBy("bucket", "key", "v.column_name", "v.position").agg(
        F.coalesce(F.sum(F.when(filled, F.col("count"))), F.lit(0)).alias("filled"), F.count(F.when(filled, 1)).alias("distinct_values"))


def publish_evolved_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Transform claims files whose columns changed over time, publish each with every
    column it has, and report what the published columns hold."""
    root, when = root or run_folder(spark, "evolved_files"), run_time_or_now(None)
    files = table(spark, base_dir, "evolved_files").withColumns(
        {"env": F.substring_index("key", "/", 1), "domain": key_domain("key"), "table_name": F.lit("claims")})
    profiles = _saved(profile_contents(files), f"{root}/profiles").withColumns({"error": transform_error(), "domain": key_domain("key")})
    good = profiles.where("error IS NULL").select("bucket", "key", "layout").distinct()
    published = publish(files.select("env", "domain", "table_name", "bucket", "key", "content")
                        .join(good, ["bucket", "key"]), root, when)["claims"]
    _audit(profiles.withColumn("rows", F.when(F.col("error").isNull(), F.col("num_rows")).otherwise(0)), root, when)
    none = spark.createDataFrame([], "bucket string, key string, column_name string, position int, filled bigint, distinct_values bigint")
    return reduce(DataFrame.union, map(column_contents, published), none)


def claims_snapshot_changes(spark: SparkSession, base_dir: str, env: str = "dev") -> DataFrame:
    """Claims added, removed or changed from each full snapshot to the next.

    Snapshots that are incomplete, empty or have NULL or repeated claim ids are
    passed over.
    """
    root = run_folder(spark, "snapshot_changes")
    ts = F.regexp_extract("key", rf"^{env}/insurance/claims/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[0-9]{{6}})/[^/]+\.parquet$", 1)
    files = table(spark, base_dir, "zone_files").withColumns({"ts": ts, "table_name": F.lit("claims")}).where("ts <> ''")
    profiles = _saved(profile_contents(files), f"{root}/profiles")
    complete = F.size(F.array_except(F.array(*map(F.lit, CLAIMS.column_names)), F.transform("column_names", F.lower))) == 0
    usable = F.coalesce(F.col("read_error").isNull() & complete, F.lit(False))
    whole = (profiles.groupBy("bucket", ts.alias("ts")).agg(F.bool_and(usable).alias("usable"))
             .where("usable").drop("usable"))
    rows = _saved(read_contents(files.join(whole, ["bucket", "ts"], "left_semi"), CLAIMS)
                  .withColumn("ts", ts).drop("key"), f"{root}/rows")

    ids = rows.groupBy("bucket", "ts", "claim_id").agg(F.count(F.lit(1)).alias("n"))
    counting = (ids.groupBy("bucket", "ts").agg(F.bool_and((F.col("n") == 1) & F.col("claim_id").isNotNull()).alias("valid"))
                .where("valid"))
    by_time = Window.partitionBy("bucket").orderBy("ts")  # one row per snapshot
    steps = _saved(counting.select("bucket", "ts", F.lag("ts").over(by_time).alias("previous_ts")), f"{root}/steps")
    steps = steps.withColumnRenamed("ts", "snapshot_ts").where("previous_ts IS NOT NULL")
    version = F.struct(*(c for c in CLAIMS.column_names if c != "claim_id"))

    def side(at: str, name: str) -> DataFrame:
        return rows.withColumnRenamed("ts", at).join(steps, ["bucket", at]).select(
            "bucket", "snapshot_ts", "previous_ts", "claim_id", version.alias(name))

    both = side("snapshot_ts", "new").join(side("previous_ts", "old"),
                                           ["bucket", "snapshot_ts", "previous_ts", "claim_id"], "full")
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in CLAIMS.column_names if c != "claim_id")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.withColumns({"change": change, "differing": differing})
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("differing"))
                        .otherwise(F.array().cast("array<string>")))
            .where("change <> 'changed' OR size(changed_columns) > 0")
            .select("bucket", "snapshot_ts", "previous_ts", "claim_id", "change", "changed_columns"))


def ingest_claim_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish the claim records of the JSON files with claimants pseudonymised.

    Damaged files are listed with their reason in ``<root>/rejected``, the masked
    records go to ``<root>/processed`` and the summary of the unmasked ones to
    ``<root>/summary``.
    """
    root = root or run_folder(spark, "claim_files")
    files = table(spark, base_dir, "zone_files").where(F.col("key").endswith("/claims_raw.json"))
    parsed = _saved(read_claim_arrays(files), f"{root}/records")
    rejected = write_parquet(parsed.where("reason IS NOT NULL").select("bucket", "key", "reason"), f"{root}/rejected")
    log.info("%d rejected files, listed in %s/rejected", rejected, root)
    records = parsed.where("reason IS NULL")
    write_parquet(claim_feed_summary(records), f"{root}/summary")
    masked = records.withColumns({c: F.when(F.array_contains("given", c), mask(c, hash_nulls=True))
                                  for c in CLAIMS.pii}).drop("given", "reason")
    write_json(masked, f"{root}/processed")
    return spark.read.schema(masked.schema).json(f"{root}/processed")
