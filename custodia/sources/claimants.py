"""Finding and removing people's records in claims files that are held as bytes.

Works on Parquet files and on JSON arrays, one batch or record at a time.  What is kept of a file
stays as it was: the columns and types of Parquet, the text of each JSON record.
"""

from __future__ import annotations

import io
import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

PERSON = ("claimant_name", "ssn_last4")

CLAIMANTS_DDL = ("bucket string, key string, position bigint, claimant_name string, ssn_last4 string, "
                 "records bigint, error string")

_SPACE = re.compile(r"[ \t\n\r]*")


def _not_json(text: str):
    raise ValueError(f"{text} is not JSON")


def json_records(text: str):
    """Yield ``start, end, record`` of each object in a JSON array; raises ValueError if the
    text is anything else."""
    decoder, at = json.JSONDecoder(parse_constant=_not_json), _SPACE.match(text).end()
    if text[at:at + 1] != "[":
        raise ValueError("the file is not an array of objects")
    at = _SPACE.match(text, at + 1).end()
    more = text[at:at + 1] != "]"
    while more:
        record, end = decoder.raw_decode(text, at)
        if not isinstance(record, dict):
            raise ValueError("the file is not an array of objects")
        yield at, end, record
        at = _SPACE.match(text, end).end()
        more = text[at:at + 1] == ","
        if more:
            at = _SPACE.match(text, at + 1).end()
    if text[at:at + 1] != "]" or _SPACE.match(text, at + 1).end() != len(text):
        raise ValueError("the array does not end properly")


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _people(key: str, content: bytes):
    """Yield lists of ``claimant_name, ssn_last4``, one pair per record of the file."""
    if key.endswith(".json"):
        chunk = []
        for _, _, record in json_records(content.decode("utf-8")):
            chunk.append(tuple(_text(record.get(c)) for c in PERSON))
            if len(chunk) == 10_000:
                yield chunk
                chunk = []
        yield chunk
        return
    parquet = pq.ParquetFile(pa.BufferReader(content))
    names = [name.lower() for name in parquet.schema_arrow.names]
    lacking = [c for c in PERSON if c not in names]
    if lacking:
        raise ValueError(f"columns missing: {', '.join(lacking)}")
    for batch in parquet.iter_batches():  # all columns, as a file damaged anywhere is not searched
        yield list(zip(*(map(_text, batch.column(names.index(c)).to_pylist()) for c in PERSON)))


def _search(batches):
    schema = pa.schema([("bucket", pa.string()), ("key", pa.string()), ("position", pa.int64()),
                        *((c, pa.string()) for c in PERSON), ("records", pa.int64()), ("error", pa.string())])
    for files in batches:
        for bucket, key, content in zip(*(files.column(c) for c in range(3))):
            file, count, error = {"bucket": bucket.as_py(), "key": key.as_py()}, 0, None
            try:
                for people in _people(file["key"], content.as_py() or b""):
                    rows = [file | {"position": count + n} | dict(zip(PERSON, person))
                            for n, person in enumerate(people) if None not in person]
                    count += len(people)
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
            except (pa.ArrowException, OSError, ValueError, RecursionError) as failure:
                error = str(failure) or type(failure).__name__
            yield pa.RecordBatch.from_pylist([file | {"records": count, "error": error}], schema=schema)


def find_claimants(files: DataFrame) -> DataFrame:
    """The claimant of each record in ``bucket, key, content``, with the record's position.

    Records without a name or number are left out.  Each file also has one row without position,
    with its number of ``records`` or, if it cannot be searched to its end, the ``error``.
    """
    return files.select("bucket", "key", "content").mapInArrow(_search, CLAIMANTS_DDL)


def without_records(key: str, content: bytes, positions: set[int]) -> bytes:
    """The file without the records at these positions."""
    if key.endswith(".json"):
        text, kept, before = content.decode("utf-8"), [], None
        for n, (start, end, _) in enumerate(json_records(text)):
            if before is None:
                head = text[:start]
            if n not in positions:
                kept.append((text[before:start] if kept else "") + text[start:end])
            before = end
        return (head + "".join(kept) + text[before:]).encode("utf-8")
    parquet, out, at = pq.ParquetFile(pa.BufferReader(content)), io.BytesIO(), 0
    codec = parquet.metadata.row_group(0).column(0).compression
    with pq.ParquetWriter(out, parquet.schema_arrow, compression="none" if codec == "UNCOMPRESSED" else codec) as writer:
        for batch in parquet.iter_batches():
            keep = pa.array([at + n not in positions for n in range(batch.num_rows)], pa.bool_())
            writer.write_batch(batch.filter(keep))
            at += batch.num_rows
    return out.getvalue()


def _rewrite(batches):
    for files in batches:
        for i in range(files.num_rows):
            bucket, key, content, positions = (files.column(c)[i].as_py() for c in range(4))
            yield pa.RecordBatch.from_arrays([
                pa.array([bucket], pa.string()), pa.array([key], pa.string()),
                pa.array([without_records(key, content, set(positions))], pa.binary())], names=["bucket", "key", "content"])


def remove_records(files: DataFrame) -> DataFrame:
    """Each file in ``bucket, key, content, positions`` anew, without the records at its positions."""
    return files.select("bucket", "key", "content", "positions").mapInArrow(_rewrite, "bucket string, key string, content binary")
