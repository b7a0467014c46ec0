"""Extraction of the source database from its plain-text dumps.

Each dump's tables become raw snapshots, ``<env>/<domain>/<table>/<ts>/dump_id=<id>``, unmasked
and with their declared types.  A table that is absent, cut off or holds a value that does not
fit its type fails as a whole, and the later tables of that dump are skipped.  All dumps are
worked on together, so the number of Spark jobs does not grow with the number of dumps.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.columns import ntz_literal, ts_path
from custodia.plans.common import run_concurrently, run_time_or_now, table
from custodia.session import run_folder
from custodia.sinks.audit_log import append_audit, run_id
from custodia.sinks.files import append_parquet
from custodia.sinks.manifest import snapshot_tags
from custodia.sources.dumps import BLOCKS_DDL, dump_blocks, table_rows
from custodia.specs import EXTRACT_ORDER, SPECS

SPLIT_BYTES = 16 << 20  # row groups of this size let several tasks share one large dump


def _source_name(name: str) -> str:
    return f"{SPECS[name].domain}.{name}"


def judge_extracts(blocks: DataFrame) -> DataFrame:
    """One row per dump and table to extract: ``rows`` and, if it fails, the ``error``.  Tables
    after a dump's first failure are left out."""
    found = blocks.where("lines IS NULL").groupBy("dump_id", "source_table").agg(F.max("error").alias("block_error"))
    counts = reduce(DataFrame.union, (
        table_rows(blocks.where(F.col("source_table") == _source_name(n)), SPECS[n]).groupBy("dump_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("unfit").alias("unfit"))
        .select("dump_id", F.lit(_source_name(n)).alias("source_table"), "n", "unfit") for n in EXTRACT_ORDER))
    error = F.coalesce("block_error", "unfit")
    place = F.array_position(F.array(*(F.lit(_source_name(n)) for n in EXTRACT_ORDER)), F.col("source_table"))
    judged = found.join(counts, ["dump_id", "source_table"], "left").select(
        "dump_id", "source_table", place.alias("place"), error.alias("error"),
        F.when(error.isNull(), F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("rows"))
    first_failure = F.min(F.when(F.col("error").isNotNull(), F.col("place"))).over(Window.partitionBy("dump_id"))
    return (judged.withColumn("last", first_failure).where("last IS NULL OR place <= last")
            .select("dump_id", "source_table", "rows", "error"))


def extract_dumps(dumps: DataFrame, root: str, env: str = "dev", run_time: datetime | None = None) -> dict[str, DataFrame]:
    """Extract the four source tables of every dump in ``dump_id, content`` to ``<root>/raw``.

    Each extract is labelled in ``<root>/manifest`` and audited in ``<root>/audit``.  Returns the
    snapshots' rows by table, with their ``dump_id``.  An extract without rows succeeds; it has
    a label with count 0 and no file.
    """
    spark, when = dumps.sparkSession, run_time_or_now(run_time)
    (dump_blocks(dumps, [_source_name(n) for n in EXTRACT_ORDER]).write.partitionBy("source_table")
     .option("parquet.block.size", SPLIT_BYTES).parquet(f"{root}/blocks"))
    blocks = spark.read.schema(BLOCKS_DDL).parquet(f"{root}/blocks")
    judge_extracts(blocks).write.parquet(f"{root}/extracts")
    extracts = spark.read.parquet(f"{root}/extracts")

    def snapshot(name: str) -> tuple[str, DataFrame]:
        spec, source = SPECS[name], F.col("source_table") == _source_name(name)
        path = f"{root}/raw/{env}/{spec.domain}/{name}/{ts_path(when)}"
        sound = extracts.where(source & F.col("error").isNull()).select("dump_id")
        rows = table_rows(blocks.where(source), spec).drop("unfit").join(sound, "dump_id", "left_semi")
        rows.write.partitionBy("dump_id").parquet(path)
        return name, spark.read.schema(rows.schema).parquet(path).select(rows.columns)

    snapshots = dict(run_concurrently(snapshot, EXTRACT_ORDER))
    domain, name = (F.split_part("source_table", F.lit("."), F.lit(i)) for i in (1, 2))
    key = F.concat_ws("/", F.lit(env), domain, name, F.lit(ts_path(when)), F.concat(F.lit("dump_id="), "dump_id"))
    append_parquet(extracts.where("error IS NULL").select(
        key.alias("dataset"), F.lit("raw").alias("zone"), F.col("rows").alias("record_count"),
        snapshot_tags(env, domain, name, F.col("rows"), when.strftime("%Y-%m-%d")).alias("tags")), f"{root}/manifest")
    pipeline = F.concat_ws("_", F.lit("dump_extract"), domain, name)
    append_audit(spark, extracts.select(
        run_id(pipeline, F.col("dump_id"), F.lit(ts_path(when))).alias("run_id"), pipeline.alias("pipeline_name"),
        "source_table", F.concat_ws("/", F.lit(f"{root}/raw"), key).alias("target_location"),
        F.col("rows").alias("records_extracted"),
        F.when(F.col("error").isNull(), "success").otherwise("failed").alias("status"),
        ntz_literal(when).alias("started_at"), ntz_literal(run_time_or_now(None)).alias("completed_at"),
        F.col("error").alias("error_message")), f"{root}/audit")
    return snapshots


def extract_database_dumps(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Extract all database dumps and return the claims of each."""
    return extract_dumps(table(spark, base_dir, "database_dumps"), root or run_folder(spark, "database_dumps"))["claims"]
