"""New Parquet objects in the raw zone, each emitted once.

The input is a stream of object listings (``bucket, key, last_modified``,
optionally more): either Spark's own file stream over the zone
(:func:`zone_listing_stream`) or listing/notification records landed as
files.  Objects outside ``<env>/`` or not ending in ``.parquet`` are
dropped; an object seen again (a replay or a re-listing) is dropped by a
streaming de-duplication whose state lives in the checkpoint.

The de-duplication is exact and keeps one state entry per object and
modification time ever seen (use the RocksDB state store for large zones).
An object seen with several times is reported with the earliest one, which
:func:`read_arrivals` picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from custodia.functions.columns import utc_wall_clock
from custodia.functions.keys import is_parquet_key, under_env

ARRIVAL_COLUMNS = ["bucket", "key", "last_modified"]

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def new_parquet_objects(listing: DataFrame, env: str = "dev") -> DataFrame:
    """Streaming: each (bucket, key, last_modified) under ``<env>/`` ending
    ``.parquet``, once."""
    rows = (listing.where(under_env("key", env) & is_parquet_key("key"))
            .select(*ARRIVAL_COLUMNS))
    return rows.dropDuplicates(ARRIVAL_COLUMNS)


def start_arrivals(listing: DataFrame, sink_path: str, checkpoint_path: str,
                   env: str = "dev",
                   available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Write new objects to a Parquet table.  The file sink commits each
    micro-batch atomically through its metadata log, so output is exactly
    once; ``available_now`` processes everything available, then stops."""
    writer = (new_parquet_objects(listing, env).writeStream
              .format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_arrivals(spark: SparkSession, sink_path: str) -> DataFrame:
    """The committed result of the arrivals stream: each object once, with its
    earliest modification time."""
    return (spark.read.parquet(sink_path).groupBy("bucket", "key")
            .agg(F.min("last_modified").alias("last_modified")))


def zone_listing_stream(spark: SparkSession, root: str, bucket: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Spark's file stream over a zone folder, as object listings.  Only the
    path, size and modification time are selected, so file contents are not
    read.  (The file source does not list zero-byte files.)"""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(root)
    prefix = root.rstrip("/") + "/"
    key = F.substring_index(F.col("path"), prefix.split(":", 1)[-1], -1)
    return files.select(F.lit(bucket).alias("bucket"), key.alias("key"),
                        F.col("length").alias("size_bytes"),
                        utc_wall_clock("modificationTime").alias("last_modified"))
