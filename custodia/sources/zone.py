"""Listing the objects stored under a zone prefix.

Spark lists the files itself (``binaryFile`` with recursive lookup) and only
the path, size and modification time are selected, so file contents are
never read.  Spark's ``binaryFile`` source does not list zero-byte files.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import utc_wall_clock
from custodia.sources.contents import file_layout


def list_zone_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``root``: ``key`` (relative to ``root``),
    ``size_bytes`` and ``last_modified``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "length", "modificationTime")
    prefix = root.rstrip("/") + "/"
    return files.select(
        F.regexp_replace(F.col("path"), r"^.*?" + _escape(_strip_scheme(prefix)), "").alias("key"),
        F.col("length").alias("size_bytes"),
        utc_wall_clock("modificationTime").alias("last_modified"),
    )


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1] if path.startswith("file:") else path


def _escape(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)


PROFILE_DDL = ("bucket string, key string, size_bytes bigint, last_modified timestamp_ntz, "
               "num_rows bigint, column_names array<string>, read_error string")


def _profile_batches(full_read: bool):
    def profile(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                rec = {"bucket": row.bucket, "key": row.key, "size_bytes": None,
                       "last_modified": None, "num_rows": None, "column_names": None,
                       "read_error": None}
                try:
                    filesystem, path = pafs.FileSystem.from_uri(row.path)
                    info = filesystem.get_file_info(path)
                    rec["size_bytes"] = info.size
                    rec["last_modified"] = info.mtime
                    if not info.size:
                        raise ValueError("Parquet file size is 0 bytes")
                    with filesystem.open_input_file(path) as handle:
                        pf = pq.ParquetFile(handle)
                        names = pf.schema_arrow.names
                        rows = pf.metadata.num_rows
                        if full_read:
                            rows = sum(b.num_rows for b in pf.iter_batches(batch_size=65536))
                    rec["num_rows"], rec["column_names"] = rows, list(names)
                except Exception as exc:
                    rec["read_error"] = str(exc) or type(exc).__name__
                out.append(rec)
            frame = pd.DataFrame(out, columns=["bucket", "key", "size_bytes", "last_modified",
                                               "num_rows", "column_names", "read_error"])
            frame["last_modified"] = pd.to_datetime(frame["last_modified"]).dt.tz_localize(None)
            yield frame
    return profile


def profile_files(files: DataFrame, full_read: bool = True,
                  num_tasks: int | None = None) -> DataFrame:
    """Profile Parquet files on the executors: row count, column names,
    size, modification time, or the read error of an unreadable file.

    ``files`` has ``bucket, key, path`` (a URI PyArrow can open).  The list
    is spread round-robin over ``num_tasks`` tasks (default: the cluster's
    parallelism), so files are opened in parallel and never on the driver;
    with ``full_read`` every page is decoded, in batches, so damaged data
    pages are caught, otherwise only footers are read.  A zero-byte or
    damaged file becomes a row with ``read_error``.
    """
    tasks = num_tasks or files.sparkSession.sparkContext.defaultParallelism
    spread = files.select("bucket", "key", "path").repartition(tasks)
    return spread.mapInPandas(_profile_batches(full_read), PROFILE_DDL)


def _layouts(batches):
    for batch in batches:
        out = []
        for n, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = {"n": n, "num_rows": 0, "num_bytes": 0}
            try:
                filesystem, place = fs.FileSystem.from_uri(path)
                parts = [place]
                found["is_folder"] = filesystem.get_file_info(place).type == fs.FileType.Directory
                if found["is_folder"]:
                    parts = sorted(f.path for f in filesystem.get_file_info(fs.FileSelector(place)) if f.path.endswith(".parquet"))
                layouts = set()
                for part in parts:
                    with filesystem.open_input_file(part) as handle:
                        footer = pq.ParquetFile(handle)
                        found["num_rows"] += footer.metadata.num_rows
                        found["num_bytes"] += sum(footer.metadata.row_group(i).total_byte_size for i in range(footer.metadata.num_row_groups))
                        layouts.add(file_layout(footer.schema_arrow).json())
                if len(layouts) != 1:
                    raise ValueError(f"{len(parts)} part files with {len(layouts)} sets of columns")
                found["layout"] = layouts.pop()
                if found["is_folder"] and len(parts) == 1:
                    found["part"] = parts[0].rsplit("/", 1)[-1]
            except (pa.ArrowException, OSError, ValueError) as error:
                found["error"] = str(error) or type(error).__name__
            out.append(found)
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("n", pa.int32()), ("num_rows", pa.int64()), ("is_folder", pa.bool_()), ("layout", pa.string()), ("error", pa.string()),
            ("num_bytes", pa.int64()), ("part", pa.string())]))


def file_layouts(files: DataFrame) -> DataFrame:
    """``n, num_rows, is_folder, layout, error, num_bytes, part`` of Parquet files or folders of part
    files, given as ``n, path``, from their footers.  ``layout`` is the JSON of their schema in Spark's
    types, ``num_bytes`` the size of their decoded pages, and ``part`` the name of a folder's only file."""
    spread = files.select("n", "path").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(_layouts, "n int, num_rows bigint, is_folder boolean, layout string, error string, "
                             "num_bytes bigint, part string")
