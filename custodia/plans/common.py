"""Helpers shared by the jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from custodia.sources.tables import read_table


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def run_time_or_now(run_time: datetime | None) -> datetime:
    """The run's time in UTC, so that folders, tags and audit times agree.
    A time without zone is taken as UTC."""
    if run_time is None:
        return now_utc()
    return run_time if run_time.tzinfo is None else run_time.astimezone(timezone.utc)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def run_concurrently(fn, items, max_parallel: int = 4) -> list:
    """Apply ``fn`` to each item, running up to ``max_parallel`` Spark jobs
    at once (the scheduler shares the cluster between them); results keep
    the order of ``items``."""
    if max_parallel <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        return list(pool.map(fn, items))
