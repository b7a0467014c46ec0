"""Constraint checks: primary key, NOT NULL and declared text lengths.

Parquet does not enforce these rules, so instead of rejecting a load the
check returns one row per broken rule and line.  Row-level rules are one
projection; the primary-key rule aggregates each key's smallest and largest
line (a partial aggregation, safe for hot keys) and joins the keys that have
more than one line back to their lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.specs import TableSpec

LINE = ("load_id", "line_no")


def row_violations(df: DataFrame, spec: TableSpec) -> list:
    """Row-level rules for the columns ``df`` carries."""
    present = set(df.columns)
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
              for c in spec.not_null if c in present]
    checks += [F.when(F.char_length(F.col(c)) > F.lit(n), F.lit(f"length:{c}"))
               for c, n in spec.lengths.items() if c in present]
    # A numeric value that does not fit the declared precision (only possible
    # when the column arrives in another type, e.g. double or text).
    types = {f.name: f.dataType for f in df.schema.fields}
    for c, declared in spec.columns:
        if c in present and declared.startswith("decimal(") and types[c].simpleString() != declared:
            checks.append(F.when(F.col(c).isNotNull() & F.col(c).try_cast(declared).isNull(),
                                 F.lit(f"precision:{c}")))
    return checks


def check_constraints(df: DataFrame, spec: TableSpec,
                      line: Sequence[str] = LINE) -> DataFrame:
    """One row per distinct (line, violation) with the row's key.

    ``violation`` is ``not_null:<column>``, ``length:<column>`` (more
    characters than declared), ``precision:<column>`` (a number that does
    not fit the declared decimal) or ``primary_key:<key>`` (another line
    carries the same key).  Exact repeated rows count once.
    """
    key = spec.key
    line = list(line)
    row_level = (
        df.select(*line, key, F.explode(F.array_compact(F.array(*row_violations(df, spec))))
                  .alias("violation"))
    )
    # A key spans two lines exactly when its load ids differ or, within one
    # load, its line numbers differ: four fixed-width aggregates (hash
    # aggregation, partial on the map side) decide it.
    load_col, line_col = line
    dup_keys = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(load_col).alias("lo_load"), F.max(load_col).alias("hi_load"),
             F.min(line_col).alias("lo_line"), F.max(line_col).alias("hi_line"))
        .where((F.col("lo_load") != F.col("hi_load")) | (F.col("lo_line") != F.col("hi_line")))
        .select(key)
    )
    pk = (df.join(dup_keys, on=key, how="left_semi")
          .select(*line, key, F.lit(f"primary_key:{key}").alias("violation")))
    # Rows equal in (load_id, line_no) are exact copies, so the distinct rows
    # are the distinct (line, violation) pairs.
    return row_level.unionByName(pk).select(*line, key, "violation").distinct()
