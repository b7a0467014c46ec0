"""Summaries of the JSON feeds and row counts of the source tables.

All are grouped aggregations with partial (map-side) aggregation, so a hot
group value costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import money_text


def claims_exposure(feed: DataFrame) -> DataFrame:
    """records, exposure (sum of non-NULL amount_claimed, added exactly in
    cents) and exposure_text (e.g. ``$68,700.00``).  Empty input gives 0."""
    cents = F.col("amount_claimed").try_cast("decimal(20,2)")
    total = F.coalesce(F.sum(cents), F.lit(0).cast("decimal(30,2)"))
    return (feed.agg(F.count(F.lit(1)).alias("records"), total.alias("_total"))
            .select("records",
                    F.col("_total").cast("double").alias("exposure"),
                    money_text("_total").alias("exposure_text")))


def count_by(df: DataFrame, column: str, name: str) -> DataFrame:
    """Record count per exact value of ``column`` (NULL is one group)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def claims_by_status(feed: DataFrame) -> DataFrame:
    return count_by(feed, "status", "records")


def claims_by_type(feed: DataFrame) -> DataFrame:
    return count_by(feed, "claim_type", "records")


def with_total(counts: DataFrame, group: str, measure: str) -> DataFrame:
    """Per-group counts plus one total row (``group`` NULL, ``is_total``
    true).  The total sums the grouped counts, so the input is scanned and
    shuffled once (the shared exchange is reused), and empty input still
    gives a total of 0."""
    total = counts.agg(F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias(measure))
    return (counts.select(group, F.lit(False).alias("is_total"), measure)
            .unionByName(total.select(F.lit(None).cast("string").alias(group),
                                      F.lit(True).alias("is_total"), measure)))


def events_by_severity(feed: DataFrame) -> DataFrame:
    """Count per exact severity (is_total false) plus one total row (severity
    NULL, is_total true)."""
    return with_total(count_by(feed, "severity", "events"), "severity", "events")


def events_by_drug(feed: DataFrame) -> DataFrame:
    return count_by(feed, "drug_name", "events")


def severe_event_ids(feed: DataFrame) -> DataFrame:
    """Records whose severity is exactly ``severe``."""
    return (feed.where(F.col("severity") == F.lit("severe"))
            .select("event_id", "feed_file", "record_no"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table and the total.  Each table is only counted, so
    its scan reads no columns; an empty table counts 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return with_total(union, "table_name", "rows")
