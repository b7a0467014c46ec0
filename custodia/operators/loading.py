"""Table loading: conforming records to a table's declared types and
defaults, and idempotent insert-if-absent loads.

Parquet tables do not enforce primary keys or defaults, so these rules are
applied as DataFrame operations before rows are appended.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.columns import ntz_literal
from custodia.operators.versions import first_per_key
from custodia.specs import NOW, TableSpec

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _conform_column(col: Column, source_type: T.DataType, target: str) -> Column:
    if target == "date" and isinstance(source_type, T.StringType):
        # Only a valid yyyy-MM-dd text is a date; other spellings become NULL.
        return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
    return col.try_cast(target)


def _default(value, target: str, run_time: datetime | None) -> Column:
    if value is None:
        return F.lit(None).cast(target)
    if value == NOW:
        return ntz_literal(run_time or datetime.now(timezone.utc)).cast(target)
    return F.lit(value).cast(target)


def apply_defaults(df: DataFrame, spec: TableSpec, run_time: datetime | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Give rows the table's declared types and fill omitted columns.

    Present columns are cast to the declared type (a value that does not fit
    becomes NULL, it never fails the job).  Columns absent from ``df`` get the
    declared default: a constant, the run time, or NULL when the column has
    no default.  An explicit NULL in a present column stays NULL.  ``keep``
    lists extra columns carried after the table's columns.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for name, target in spec.columns:
        if name in types:
            out.append(_conform_column(F.col(name), types[name], target).alias(name))
        else:
            out.append(_default(spec.defaults.get(name), target, run_time).alias(name))
    out.extend(F.col(c) for c in keep)
    return df.select(*out)


def rows_to_insert(batch: DataFrame, key: str, order: Sequence[str],
                   existing_keys: DataFrame | None = None) -> DataFrame:
    """Rows an insert-if-absent load adds: within the batch the first row per
    key (least ``order``) wins, and keys already in the target are skipped.

    The first-row choice is a partial aggregation.  The target is read for
    its key column only and first cut down to the batch's keys (a semi-join
    whose small side the planner can broadcast), so a small load into a
    large table does not shuffle the table's keys.
    """
    first = first_per_key(batch.where(F.col(key).isNotNull()), key, order, batch.columns)
    if existing_keys is None:
        return first
    hits = (existing_keys.select(key).where(F.col(key).isNotNull())
            .join(first.select(key), on=key, how="left_semi"))
    return first.join(hits, on=key, how="left_anti")
