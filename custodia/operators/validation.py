"""Validation, gating and routing of raw-zone Parquet files.

Every file is checked in parallel against its table's contract (minimum rows
and required column names, from :mod:`custodia.specs`).  The contract is a
literal map inside the expression, so checking needs no join.  Input is a
profile table with one row per object: ``bucket, key, size_bytes, num_rows,
column_names, read_error`` (the shape :func:`profile_files` produces).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.columns import size_kb
from custodia.functions.keys import (
    batch_key, is_parquet_key, key_domain, key_table, under_env,
)
from custodia.specs import DOMAIN_ROUTES, MIN_ROWS, required_columns

DISPATCH_PREFIX = "glue_trigger_"


def required_for(table: Column) -> Column:
    """Required column names of a table, in contract order; empty for tables
    without a contract."""
    pairs = []
    for name, cols in required_columns().items():
        pairs += [F.lit(name), F.array(*[F.lit(c) for c in cols])]
    contract = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(contract, table), F.array().cast("array<string>"))


def missing_columns(table: Column, columns: Column) -> Column:
    """Required names absent from ``columns`` (exact case), in contract order."""
    return F.array_except(required_for(table),
                          F.coalesce(columns, F.array().cast("array<string>")))


def _readable() -> Column:
    return F.col("read_error").isNull()


def passes() -> Column:
    """A file passes when it was read, has at least the minimum rows and
    carries every required column."""
    return (_readable() & F.coalesce(F.col("num_rows") >= F.lit(MIN_ROWS), F.lit(False))
            & (F.size(missing_columns(key_table("key"), F.col("column_names"))) == 0))


def _python_list(arr: Column) -> Column:
    quoted = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def validation_report(profiles: DataFrame) -> DataFrame:
    """One verdict per Parquet object (key ending in ``.parquet``).

    errors: for an unreadable file only its read error (profile fields
    NULL); otherwise ``Row count N below minimum 1`` (``None`` for an unknown count) and then
    ``Missing required columns: ['a', 'b']``.  passed: no errors.
    """
    objs = profiles.where(is_parquet_key("key"))
    table = key_table("key")
    missing = missing_columns(table, F.col("column_names"))
    checks = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("num_rows") >= F.lit(MIN_ROWS), F.lit(False)),
               F.concat(F.lit("Row count "), F.coalesce(F.col("num_rows").cast("string"), F.lit("None")),
                        F.lit(f" below minimum {MIN_ROWS}"))),
        F.when(F.size(missing) > 0,
               F.concat(F.lit("Missing required columns: "), _python_list(missing))),
    ))
    errors = F.when(_readable(), checks).otherwise(F.array(F.col("read_error")))
    readable = _readable()
    return objs.select(
        "bucket", "key",
        table.alias("table_name"),
        F.when(readable, F.col("num_rows")).alias("row_count"),
        F.when(readable, F.col("column_names")).alias("columns"),
        F.when(readable, size_kb("size_bytes", 2)).alias("file_size_kb"),
        F.col("read_error").alias("error"),
        errors.alias("errors"),
    ).withColumn("passed", F.size("errors") == 0)


def failures_by_table(profiles: DataFrame) -> DataFrame:
    """Per table name: files, unreadable, too_few_rows, missing_columns and
    failed (a file with several problems counts once in failed)."""
    objs = profiles.where(is_parquet_key("key")).withColumn("table_name", key_table("key"))
    readable = _readable()
    few = readable & F.coalesce(F.col("num_rows") < F.lit(MIN_ROWS), F.lit(False))
    miss = readable & (F.size(missing_columns(F.col("table_name"), F.col("column_names"))) > 0)
    return (objs.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(~readable).alias("unreadable"),
                 F.count_if(few).alias("too_few_rows"),
                 F.count_if(miss).alias("missing_columns"),
                 F.count_if(~readable | few | miss).alias("failed")))


def release_batches(profiles: DataFrame) -> DataFrame:
    """Gate snapshot folders: a batch (bucket and key folder) is released
    only when it holds at least one Parquet file and every one passed."""
    objs = profiles.where(is_parquet_key("key"))
    return (objs.groupBy("bucket", batch_key("key").alias("batch_key"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(~passes()).alias("failed_files"))
            .withColumn("released", F.col("failed_files") == 0))


def _route(domain: Column, routes: dict) -> Column:
    expr = None
    for dom, job in routes.items():
        expr = (F.when(domain == F.lit(dom), F.lit(job)) if expr is None
                else expr.when(domain == F.lit(dom), F.lit(job)))
    return expr


def route_objects(profiles: DataFrame, routes: dict | None = None,
                  prefix: str = DISPATCH_PREFIX) -> DataFrame:
    """Passing Parquet objects of a routed domain, with the job they go to
    and the dispatch pipeline name."""
    routes = routes or DOMAIN_ROUTES
    objs = (profiles.where(is_parquet_key("key") & passes())
            .select("bucket", "key", key_domain("key").alias("domain"),
                    key_table("key").alias("table_name")))
    return (objs.withColumn("route", _route(F.col("domain"), routes))
            .where(F.col("route").isNotNull())
            .withColumn("pipeline_name", F.concat(F.lit(prefix), "domain", F.lit("_"), "table_name")))


def unrouted_objects(profiles: DataFrame, routes: dict | None = None) -> DataFrame:
    """Passing Parquet objects whose domain has no job: they are skipped."""
    routes = routes or DOMAIN_ROUTES
    return (profiles.where(is_parquet_key("key") & passes())
            .select("bucket", "key", key_domain("key").alias("domain"),
                    key_table("key").alias("table_name"))
            .where(~F.col("domain").isin(list(routes))))


def select_arrivals(notices: DataFrame, env: str = "dev") -> DataFrame:
    """Flatten arrival notices to the Parquet files they announce under
    ``<env>/``.  A notice delivered twice, or a file listed twice in one
    notice, yields one row."""
    rec = F.explode("records").alias("r")
    files = notices.select("notice_id", rec).select(
        "notice_id",
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("key"),
        F.col("r.s3.object.size").alias("size"),
    )
    return (files.where(under_env("key", env) & is_parquet_key("key"))
            .groupBy("notice_id", "bucket", "key")
            .agg(F.max("size").alias("size")))


def object_verdicts(profiles: DataFrame) -> DataFrame:
    """Per (bucket, key): whether some profile row of that object passes."""
    return (profiles.groupBy("bucket", "key")
            .agg(F.bool_or(passes()).alias("passed")))


def gate_notices(arrivals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Arrival files with ``released``: true when every file of the notice
    passed.

    Only the profiles of the announced objects are checked: the profile
    table is first cut down to the arrivals' keys (a semi-join whose small
    side the planner can broadcast), so a micro-batch costs a scan of the
    profiles, not an aggregation of all of them.  A notice's files come from
    one notice row, so a notice group is small by construction.
    """
    wanted = arrivals.select("bucket", "key").distinct()
    verdicts = object_verdicts(profiles.join(wanted, on=["bucket", "key"], how="left_semi"))
    joined = (arrivals.join(verdicts, on=["bucket", "key"], how="left")
              .withColumn("passed", F.coalesce(F.col("passed"), F.lit(False))))
    all_pass = F.min(F.col("passed").cast("int")).over(Window.partitionBy("notice_id"))
    return joined.withColumn("released", all_pass == 1)


def dispatch_rows(gated: DataFrame, routes: dict | None = None,
                  prefix: str = DISPATCH_PREFIX) -> DataFrame:
    """One dispatch per file of a released notice whose domain is routed."""
    routes = routes or DOMAIN_ROUTES
    return (gated.where(F.col("released"))
            .select("notice_id", "bucket", "key",
                    key_domain("key").alias("domain"), key_table("key").alias("table_name"))
            .where(F.col("domain").isin(list(routes)))
            .select("notice_id", "bucket", "key", "domain", "table_name",
                    F.concat(F.lit(prefix), "domain", F.lit("_"), "table_name").alias("pipeline_name"),
                    F.concat(F.lit("s3://"), "bucket", F.lit("/"), "key").alias("source_table"),
                    F.lit("triggered").alias("status")))
