"""Dataset writers.

Writes go through Spark's committer, so a failed or retried task never
leaves partial output visible.  Row counts are observed during the write
(``DataFrame.observe``) instead of with a second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def observed(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by the next action."""
    obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write Snappy Parquet and return the rows written."""
    counted, obs = observed(df, "written")
    counted.write.mode(mode).option("compression", "snappy").parquet(path)
    return int(obs.get.get("rows", 0))


def write_raw_snapshot(df: DataFrame, path: str) -> int:
    """An unmasked snapshot of a source table, as Snappy Parquet."""
    return write_parquet(df, path, mode="errorifexists")


def write_processed(df: DataFrame, path: str) -> int:
    """A processed dataset: replaces only this run's folder ``path``; other
    runs' folders are left alone."""
    return write_parquet(df, path, mode="overwrite")


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """JSON Lines part files with NULL fields kept; returns rows written."""
    counted, obs = observed(df, "json")
    (counted.write.mode(mode).option("ignoreNullFields", False)
     .option("compression", "none").json(path))
    return int(obs.get.get("rows", 0))


def append_parquet(df: DataFrame, path: str) -> int:
    counted, obs = observed(df, "appended")
    counted.write.mode("append").parquet(path)
    return int(obs.get.get("rows", 0))
