"""Whole-table JDBC reads.

A table is read in parallel: with a numeric ``partition_column`` Spark splits
the key range into ``num_partitions`` range queries; with string keys, pass
``predicates`` (one WHERE clause per partition, from :func:`range_predicates`
or :func:`hash_predicates`).  Without either the read is a single task, which
only suits small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | None = None,
                    upper_bound: int | None = None,
                    num_partitions: int | None = None,
                    predicates: list[str] | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def _quote(value: str) -> str:
    return "'" + str(value).replace("'", "''") + "'"


def range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """WHERE clauses splitting a table on a string key into ranges, one partition each.

    A row belongs to the first boundary that its key is below, or to the last partition, as do
    NULLs.  The database makes every comparison, so each row falls in exactly one partition
    under any collation, also one that ignores case.  The plain comparison beside it lets an
    index narrow the read.  Pick the boundaries from the key's distribution (e.g. sampled
    quantiles), so that the ranges are of similar size."""
    bounds = sorted(set(boundaries))
    if not bounds:
        return ["1 = 1"]
    cases = " ".join(f"WHEN {column} < {_quote(b)} THEN {i}" for i, b in enumerate(bounds))
    place = f"CASE {cases} ELSE {len(bounds)} END"
    return [f"{column} < {_quote(b)} AND {place} = {i}" for i, b in enumerate(bounds)] + [f"{place} = {len(bounds)}"]


def hash_predicates(hashed_key: str, partitions: int) -> list[str]:
    """WHERE clauses splitting a table by a hash that the database computes, such as
    ``hashtext(claim_id)``: an SQL expression with an integer value.  Rows spread evenly without
    known boundaries; a NULL hash belongs to the first partition."""
    place = f"COALESCE(ABS(({hashed_key}) % {partitions}), 0)"
    return [f"{place} = {i}" for i in range(partitions)]
