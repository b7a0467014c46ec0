"""Tables inside plain-text PostgreSQL dumps.

In a dump, a table's rows stand between a line ``COPY schema.table (columns) FROM stdin;`` and
the line ``\\.``: one line per row, with tabs between the values, ``\\N`` for NULL and backslash
escapes for control characters.  Finding these blocks takes one fast pass over the bytes.  The
lines are then cut into parts of bounded size, so the rows of one very large dump are parsed
by many tasks.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.specs import TableSpec

PART_BYTES = 1 << 20  # a part holds whole lines, of about so many bytes

COPY_LINE = re.compile(rb'^COPY ([^\s(]+) \(([^\n]*)\) FROM stdin;\r?$', re.MULTILINE)
END_LINE = re.compile(rb"\n\\\.\r?(?:\n|\Z)")

BLOCKS_DDL = "dump_id bigint, source_table string, columns array<string>, lines string, error string"

# COPY's escapes of control characters; any other escaped character stands for itself.
ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r", "\\b": "\b", "\\f": "\f", "\\v": "\v"}

# How a dump writes dates and times; Spark alone would also take other forms, such as a bare year.
SHAPES = {"date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
          "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"}


def _parts(content: bytes, start: int, end: int, part_bytes: int):
    """The lines between two positions, in parts that end with a line."""
    while start < end:
        cut = content.find(b"\n", min(start + part_bytes, end), end)
        cut = end if cut < 0 else cut
        yield content[start:cut].decode("utf-8")
        start = cut + 1


def _blocks(content: bytes, tables: set[str], part_bytes: int):
    """Yield ``source_table, columns, lines, error``: for each table a row without lines, with
    the reason if its block is absent or cut off, and its parts after that."""
    at, missing = 0, set(tables)
    while found := COPY_LINE.search(content, at):
        name = found[1].decode("utf-8", "replace").replace('"', "")
        end = END_LINE.search(content, found.end())
        if end is None:
            if name in missing:
                missing.remove(name)
                yield name, None, None, "the dump ends within the table"
            break
        at = end.end()
        if name not in missing:
            continue
        missing.remove(name)
        columns = [c.strip().strip('"') for c in found[2].decode("utf-8", "replace").split(",")]
        yield name, columns, None, None
        try:
            for lines in _parts(content, found.end() + 1, end.start(), part_bytes):
                yield name, columns, lines, None
        except UnicodeDecodeError as error:
            yield name, None, None, f"not UTF-8: {error.reason}"
    for name in sorted(missing):
        yield name, None, None, "the dump has no such table" if content else "the dump is empty"


def _read(batches, tables: set[str], part_bytes: int):
    schema = pa.schema([("dump_id", pa.int64()), ("source_table", pa.string()), ("columns", pa.list_(pa.string())),
                        ("lines", pa.string()), ("error", pa.string())])
    for dumps in batches:
        for dump_id, content in zip(dumps.column(0), dumps.column(1)):
            for block in _blocks(content.as_py() or b"", tables, part_bytes):
                row = dict(zip(schema.names, (dump_id.as_py(), *block)))
                yield pa.RecordBatch.from_pylist([row], schema=schema)


def dump_blocks(dumps: DataFrame, tables: list[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """The blocks of the named tables (``schema.table``) in ``dump_id, content``.

    Each dump has a row without ``lines`` for each table, with an ``error`` if its block is absent
    or cut off; its lines are in parts.  If a dump copies into a table twice, the first block counts.
    """
    return dumps.select("dump_id", "content").mapInArrow(partial(_read, tables=set(tables), part_bytes=part_bytes), BLOCKS_DDL)


def unescaped(text: Column) -> Column:
    """Text as it was before COPY escaped it."""
    def single(part: Column) -> Column:
        for escape, character in ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(character))
        return F.regexp_replace(part, r"\\(.)", "$1")

    # Escaped backslashes are set aside first, or the text \\n would be taken for a line feed.
    plain = F.array_join(F.transform(F.split(text, r"\\\\", -1), single), "\\")
    return F.when(F.contains(text, F.lit("\\")), plain).otherwise(text)


def table_rows(blocks: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of one table's blocks: ``dump_id``, the columns that ``spec`` declares, wherever
    they stand in the dump (NULL where absent), and ``unfit``: what is wrong with the row, if anything."""
    values = (blocks.where("lines IS NOT NULL")
              .select("dump_id", "columns", F.explode(F.split("lines", "\n", -1)).alias("line"))
              .select("dump_id", "columns", F.split(F.regexp_replace("line", "\r$", ""), "\t", -1).alias("v")))
    names = spec.column_names
    stored = values.select("dump_id", (F.size("v") != F.size("columns")).alias("_ragged"), *(
        F.get("v", F.array_position("columns", F.lit(c)).cast("int") - 1).alias(c) for c in names))
    stored = stored.withColumns({c: F.when(F.col(c) != "\\N", F.col(c)) for c in names})
    typed, unfit = [], F.when(F.col("_ragged"), "a line has too few or too many values")
    for name, kind in spec.columns:
        if kind == "string":
            typed.append(unescaped(F.col(name)).alias(name))
            continue
        value = F.col(name).try_cast(kind)
        if kind in SHAPES:
            value = F.when(F.col(name).rlike(SHAPES[kind]), value)
        typed.append(value.alias(name))
        unfit = unfit.when(F.col(name).isNotNull() & value.isNull(), f"a value of {name} is no {kind}")
    return stored.select("dump_id", *typed, unfit.alias("unfit"))
