"""Transforms many small raw files in one Spark job.

Spark lists each input path and opens each output partition on its own, which costs
more time and memory than the few rows of a small file.  So each task reads whole
files, Spark transforms their rows, and the same task writes one file for each.
The output is partitioned like that of Spark's own writer.
"""

from __future__ import annotations

import json
import re
import uuid
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from custodia.operators.transforms import transform_by_table

SMALL_BYTES = 16 * 1024 * 1024  # a file whose decoded pages take no more is held whole by its task
OUTPUT_NAME = "snapshot.parquet"


def partition_folder(values: dict[str, str]) -> str:
    """The folder in which Spark keeps the partition with these values."""
    escaped = {c: re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", v)
               for c, v in values.items()}
    return "/".join(f"{c}={v}" for c, v in escaped.items())


def _read(batches, places: Broadcast, schema: pa.Schema):
    for batch in batches:
        for n in batch.column(0).to_pylist():
            source, part, _ = places.value[n]
            try:
                filesystem, path = fs.FileSystem.from_uri(source)
                with filesystem.open_input_file(f"{path}/{part}" if part else path) as handle:
                    rows = pq.ParquetFile(handle, coerce_int96_timestamp_unit="us").read().combine_chunks()
                columns = [pa.repeat(pa.scalar(n, pa.int32()), rows.num_rows)]
                columns += [c.cast(f.type) for c, f in zip(rows.columns, list(schema)[1:], strict=True)]
                found = pa.Table.from_arrays(columns, schema=schema).to_batches()
            except (pa.ArrowException, OSError, ValueError):
                continue  # it is missing from the files written, so the caller learns of it
            yield from found


def _write_file(filesystem: fs.FileSystem, folder: str, rows: pa.Table) -> bool:
    """Write the folder's only file, visible once it is complete.  A folder with other files is left as it is."""
    filesystem.create_dir(folder, recursive=True)
    names = {f.base_name for f in filesystem.get_file_info(fs.FileSelector(folder))}
    if any(name != OUTPUT_NAME and name[0] not in "._" for name in names):
        return False
    hidden = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(hidden) as out:
        pq.write_table(rows, out, compression="snappy")
    filesystem.move(hidden, f"{folder}/{OUTPUT_NAME}")
    return True


def _write(batches, root: str, places: Broadcast):
    filesystem, base = fs.FileSystem.from_uri(root)
    current, parts, written = None, [], []

    def finish():
        if parts:
            rows = pa.Table.from_batches(parts)
            if _write_file(filesystem, f"{base}/{places.value[current][2]}", rows):
                written.append((current, rows.num_rows))

    for batch in batches:
        runs = pc.run_end_encode(batch.column(batch.schema.get_field_index("_file")))
        data, start = batch.drop_columns(["_file"]), 0
        for n, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if n != current:
                finish()
                current, parts = n, []
            parts.append(data.slice(start, end - start))
            start = end
    finish()
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in written], pa.int32()),
                                      pa.array([rows for _, rows in written], pa.int64())], names=["file", "rows"])


def transform_small_files(spark: SparkSession, files: list[dict], table_name: str, layout: str,
                          target: str, when) -> list[dict]:
    """Transform files with the same columns into their partitions of ``target``.

    Each file has its ``source``, the ``part`` in it if that is a folder, its number of ``rows``
    and its output ``folder``.  Returns the files that were not written whole: damaged ones, and
    those whose folder has other files, which Spark's writer replaces.
    """
    fields = T.StructType.fromJson(json.loads(layout)).fields
    schema = T.StructType([T.StructField("_file", T.IntegerType()), *fields])
    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    places = spark.sparkContext.broadcast([(f["source"], f["part"], f["folder"]) for f in files])
    try:
        rows = spark.range(0, len(files), 1, tasks).mapInArrow(
            partial(_read, places=places, schema=to_arrow_schema(schema)), schema)
        written = transform_by_table(rows, table_name, when).mapInArrow(
            partial(_write, root=target, places=places), "file int, rows bigint").collect()
    finally:
        places.destroy()  # a long queue has many such lists
    whole = {w["file"] for w in written if w["rows"] == files[w["file"]]["rows"]}
    return [f for n, f in enumerate(files) if n not in whole]
