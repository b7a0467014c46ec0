"""Choosing one row per key: the current (latest) or the first version.

Both are a single grouped ``max``/``min`` over a struct whose leading fields
are the ordering columns and whose remaining fields are the row.  Struct
comparison is lexicographic and ranks NULL lowest, so the result is the row
with the greatest (or least) ordering, NULLs losing; the trailing row fields
make the choice deterministic even under full ties.

Unlike ``row_number`` over a window, this aggregates partially on the map
side before the shuffle, so a key holding a large share of the rows is
collapsed inside each input partition instead of being sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "__version"


def _pick(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
          columns: Sequence[str] | None, latest: bool) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else list(df.columns)
    for c in keys:
        if c not in cols:
            cols.insert(0, c)
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = (F.max if latest else F.min)(packed).alias(_PACKED)
    picked = df.select(*keys, *order, *rest).groupBy(*keys).agg(agg)
    out = picked.select(*keys, f"{_PACKED}.*")
    return out.select(*[c for c in cols if c in out.columns] +
                      [c for c in order if c not in cols])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (NULL lowest).
    ``columns`` limits and orders the output columns (the ordering columns are
    always used, and appended if not listed)."""
    return _pick(df, key, order, columns, latest=True)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the least ``order``."""
    return _pick(df, key, order, columns, latest=False)


# Orderings that define the current version of each delivered table.
CLAIM_VERSION_ORDER = ("updated_at", "load_id", "line_no")
LOAD_ORDER = ("load_id", "line_no")


def current_claims(claim_loads: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current claim versions: greatest updated_at (NULL lowest), then
    load_id, then line_no, per exact claim_id."""
    return latest_per_key(claim_loads, "claim_id", CLAIM_VERSION_ORDER, columns)


def current_policies(policy_loads: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current policy versions: greatest load_id, then line_no."""
    return latest_per_key(policy_loads, "policy_number", LOAD_ORDER, columns)


def current_events(ae_reports: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current adverse-event versions: greatest load_id, then line_no."""
    return latest_per_key(ae_reports, "event_id", LOAD_ORDER, columns)


def current_drugs(drug_catalog: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current catalog row per ndc_code: greatest load_id, then line_no."""
    return latest_per_key(drug_catalog, "ndc_code", LOAD_ORDER, columns)


def merge_latest(existing: DataFrame | None, batch: DataFrame, key: str,
                 order: Sequence[str]) -> DataFrame:
    """Merge a batch into a table of current versions.  Because the result
    is a max over the union, merging batches one at a time in any order, or
    merging a batch twice, gives the same table as merging all at once."""
    rows = batch if existing is None else existing.unionByName(batch)
    return latest_per_key(rows, key, order, batch.columns)
