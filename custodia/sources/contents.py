"""Reading raw-zone files that are held as bytes in a table.

Files are opened where their rows lie, one batch of records at a time, so no
file content is shuffled or sent to the driver.
"""

from __future__ import annotations

import json
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from custodia.sources.json_feed import CLAIM_FEED_SCHEMA
from custodia.specs import TableSpec

PROFILE_DDL = ("bucket string, key string, table_name string, size_bytes bigint, num_rows bigint, "
               "column_names array<string>, read_error string, layout string, layout_error string")

SOURCE_COLUMNS = ["env", "domain", "bucket", "key"]  # where a row comes from, beside its file's own columns

_ARROW = {"string": pa.string(), "date": pa.date32(), "timestamp_ntz": pa.timestamp("us"),
          "double": pa.float64(), "int": pa.int32(), "bigint": pa.int64()}


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("decimal("):
        return pa.decimal128(*map(int, name[len("decimal("):-1].split(",")))
    return _ARROW[name]


def _fit(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """The column as ``kind``; values that do not fit are NULL."""
    try:
        return column.cast(kind, safe=False)
    except pa.ArrowException:
        values = []
        for value in column:
            try:
                values.append(value.cast(kind).as_py())
            except pa.ArrowException:
                values.append(None)
        return pa.array(values, kind)


def _conform(batch: pa.RecordBatch, spec: TableSpec) -> list[pa.Array]:
    """The table's columns, found by name without case; absent ones are NULL."""
    at = {name.lower(): i for i, name in reversed(list(enumerate(batch.schema.names)))}
    return [_fit(batch.column(at[c]), _arrow_type(t)) if c in at
            else pa.nulls(batch.num_rows, _arrow_type(t)) for c, t in spec.columns]


def file_layout(schema: pa.Schema) -> T.StructType:
    """A file's columns as Spark holds them; raises ValueError if it cannot."""
    names = [name.lower() for name in schema.names]
    clashing = {n for n in names if names.count(n) > 1} | set(names).intersection(SOURCE_COLUMNS)
    if clashing:
        raise ValueError(f"ambiguous column names: {', '.join(sorted(clashing))}")
    wider = {pa.uint8(): pa.int16(), pa.uint16(): pa.int32(), pa.uint32(): pa.int64(), pa.uint64(): pa.decimal128(20, 0)}
    fields = [pa.field(f.name, wider.get(f.type, f.type)) for f in schema]
    try:
        return from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)
    except PySparkException as error:
        raise ValueError(str(error)) from error


def _profile(batches):
    schema = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("table_name", pa.string()),
                        ("size_bytes", pa.int64()), ("num_rows", pa.int64()),
                        ("column_names", pa.list_(pa.string())), ("read_error", pa.string()),
                        ("layout", pa.string()), ("layout_error", pa.string())])
    for files in batches:
        for i in range(files.num_rows):
            bucket, key, table, content = (files.column(c)[i] for c in range(4))
            row = {"bucket": bucket.as_py(), "key": key.as_py(), "table_name": table.as_py()}
            try:
                if not content.is_valid or not len(content.as_buffer()):
                    raise ValueError("the file is empty")
                row["size_bytes"] = len(content.as_buffer())
                parquet = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                count = sum(batch.num_rows for batch in parquet.iter_batches())
                row |= {"num_rows": count, "column_names": parquet.schema_arrow.names}
                try:
                    row["layout"] = file_layout(parquet.schema_arrow).json()
                except ValueError as error:
                    row["layout_error"] = str(error)
            except (pa.ArrowException, OSError, ValueError) as error:
                row["read_error"] = str(error) or type(error).__name__
            yield pa.RecordBatch.from_pylist([row], schema=schema)


def profile_contents(files: DataFrame) -> DataFrame:
    """Decode every page of the Parquet files in ``bucket, key, table_name, content``.

    An unreadable file, also an empty or NULL one, gets a ``read_error`` and no
    profile.  ``layout`` is the JSON of the file's own schema in Spark's types, or
    ``layout_error`` tells why there is none.
    """
    return files.select("bucket", "key", "table_name", "content").mapInArrow(_profile, PROFILE_DDL)


def _rows(batches, spec: TableSpec):
    names = ["bucket", "key", *spec.column_names]
    for files in batches:
        for i in range(files.num_rows):
            bucket, key, content = (files.column(c)[i] for c in range(3))
            for batch in pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches():
                source = [pa.repeat(pa.scalar(v.as_py(), pa.string()), batch.num_rows) for v in (bucket, key)]
                yield pa.RecordBatch.from_arrays(source + _conform(batch, spec), names=names)


def read_contents(files: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of Parquet files without errors as the table declares them, each with
    its bucket and key.  Values that do not fit their column's type are NULL."""
    ddl = "bucket string, key string, " + ", ".join(f"{c} {t}" for c, t in spec.columns)
    return files.select("bucket", "key", "content").mapInArrow(partial(_rows, spec=spec), ddl)


def _own_rows(batches, schema: pa.Schema):
    for files in batches:
        for i in range(files.num_rows):
            source = [files.column(c)[i].as_py() for c in range(len(SOURCE_COLUMNS))]
            content = files.column(len(SOURCE_COLUMNS))[i].as_buffer()
            for batch in pq.ParquetFile(pa.BufferReader(content)).iter_batches():
                columns = [pa.repeat(pa.scalar(v, pa.string()), batch.num_rows) for v in source]
                columns += [c.cast(schema.field(len(columns) + n).type) for n, c in enumerate(batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)


def read_layout(files: DataFrame, layout: T.StructType) -> DataFrame:
    """The rows of Parquet files that all have the schema ``layout``, with every column,
    after ``SOURCE_COLUMNS``, which ``files`` has beside ``content``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS] + layout.fields)
    return files.select(*SOURCE_COLUMNS, "content").mapInArrow(
        partial(_own_rows, schema=to_arrow_schema(schema)), schema)


def _not_json(text: str):
    raise ValueError(f"{text} is not JSON")


def _records(batches):
    fields = [(f.name, f.dataType.simpleString()) for f in CLAIM_FEED_SCHEMA.fields]
    schema = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("record_no", pa.int32()),
                        *((c, _arrow_type(t)) for c, t in fields),
                        ("given", pa.list_(pa.string())), ("reason", pa.string())])

    def value(v, kind):
        if kind == "double":
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        return v if v is None or isinstance(v, str) else json.dumps(v)

    for files in batches:
        for bucket, key, content in zip(*(files.column(c).to_pylist() for c in range(3))):
            source = {"bucket": bucket, "key": key}
            try:
                records = json.loads((content or b"").decode("utf-8"), parse_constant=_not_json)
                if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
                    raise ValueError("the file is not an array of objects")
                rows = [source | {"record_no": n, "given": list(r)} | {c: value(r.get(c), t) for c, t in fields}
                        for n, r in enumerate(records)]
            except (ValueError, RecursionError, OverflowError) as error:
                rows = [source | {"reason": str(error)}]
            for start in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist(rows[start:start + 10_000], schema=schema)


def read_claim_arrays(files: DataFrame) -> DataFrame:
    """The records of JSON array files in ``bucket, key, content``.

    ``record_no`` is the position in the file and ``given`` names the fields that
    the record has.  A file that is not one complete array of objects gives a
    single row with the ``reason``.  A number field that holds no number is NULL.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLAIM_FEED_SCHEMA.fields)
    return files.select("bucket", "key", "content").mapInArrow(
        _records, f"bucket string, key string, record_no int, {columns}, given array<string>, reason string")
