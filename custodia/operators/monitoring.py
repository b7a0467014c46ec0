"""Monitoring of the loads and the arrival chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import seconds_between, threshold_flag
from custodia.functions.keys import batch_key, is_parquet_key
from custodia.operators.loading import ISO_DATE
from custodia.operators.validation import route_objects
from custodia.functions.masking import MASK_LENGTH, digest
from custodia.operators.sequences import lead_in_group
from custodia.operators.versions import current_claims, current_policies

LATE_DAYS = 90  # a row loaded more than this many days after its update is late


def _late(days: int):
    return F.col("loaded_at") > F.col("updated_at") + F.make_interval(days=F.lit(days))


def load_batch_quality(claim_loads: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per claim load batch: rows, distinct lines, exact copies (rows beyond
    one per line), distinct claims, rows loaded more than ``late_days``
    after their update, and the first and last load time.

    Lines are counted from a first aggregation per (batch, line), so the
    per-batch step only sums fixed-width values and a huge batch is reduced
    on the map side.
    """
    per_line = (claim_loads.groupBy("load_id", "line_no")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.max("claim_id").alias("claim_id"),
                     F.max(F.coalesce(_late(late_days), F.lit(False)).cast("int")).alias("late"),
                     F.min("loaded_at").alias("first_loaded_at"),
                     F.max("loaded_at").alias("last_loaded_at")))
    return (per_line.groupBy("load_id")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("lines"),
                 (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("copies"),
                 F.countDistinct("claim_id").alias("claims"),
                 F.sum(F.col("late") * F.col("rows")).cast("bigint").alias("late_rows"),
                 F.min("first_loaded_at").alias("first_loaded_at"),
                 F.max("last_loaded_at").alias("last_loaded_at")))


def late_claim_versions(claim_loads: DataFrame) -> DataFrame:
    """Claim rows loaded after the claim's current version that did not
    replace it (their update is older): arrivals the merge correctly ignored.
    The current side has one row per claim, so the join meets unique keys."""
    cur = (current_claims(claim_loads, ["claim_id", "updated_at", "load_id", "line_no", "loaded_at"])
           .select("claim_id", F.col("updated_at").alias("current_updated_at"),
                   F.col("load_id").alias("current_load_id"),
                   F.col("line_no").alias("current_line_no"),
                   F.col("loaded_at").alias("current_loaded_at")))
    rows = (claim_loads.select("claim_id", "load_id", "line_no", "updated_at", "loaded_at")
            .distinct())
    return (rows.join(cur, on="claim_id", how="inner")
            .where((F.col("loaded_at") > F.col("current_loaded_at"))
                   & ~((F.col("load_id") == F.col("current_load_id"))
                       & (F.col("line_no") == F.col("current_line_no"))))
            .select("claim_id", "load_id", "line_no", "updated_at", "loaded_at",
                    "current_load_id", "current_updated_at", "current_loaded_at"))


def undispatched_objects(profiles: DataFrame, audit: DataFrame,
                         prefix: str = "glue_trigger_") -> DataFrame:
    """Passing Parquet objects of a routed domain with no ``triggered``
    dispatch in the audit log."""
    routed = route_objects(profiles).withColumn(
        "source_table", F.concat(F.lit("s3://"), "bucket", F.lit("/"), "key"))
    dispatched = (audit.where(F.col("pipeline_name").startswith(prefix)
                              & (F.col("status") == F.lit("triggered")))
                  .select("source_table").distinct())
    return (routed.join(dispatched, on="source_table", how="left_anti")
            .select("bucket", "key", "domain", "table_name", "pipeline_name"))


def claims_approval_ratio(claim_loads: DataFrame) -> DataFrame:
    """Per claim type and claim month of current claims: claims, claims with
    an approved amount, claimed and approved totals (exact decimals) and
    approved over claimed (NULL when nothing was claimed)."""
    cur = current_claims(claim_loads, ["claim_id", "claim_type", "claim_date",
                                       "amount_claimed", "amount_approved"])
    agg = (cur.groupBy("claim_type",
                       F.year("claim_date").alias("claim_year"),
                       F.month("claim_date").alias("claim_month"))
           .agg(F.count(F.lit(1)).alias("claims"),
                F.count("amount_approved").alias("approved_claims"),
                F.sum("amount_claimed").cast("decimal(22,2)").alias("claimed"),
                F.sum("amount_approved").cast("decimal(22,2)").alias("approved")))
    ratio = F.when(F.col("claimed") != 0,
                   F.col("approved").cast("double") / F.col("claimed").cast("double"))
    return agg.withColumn("approval_ratio", ratio)


def snapshot_release_latency(profiles: DataFrame, audit: DataFrame,
                             prefix: str = "glue_trigger_") -> DataFrame:
    """Per snapshot folder with a triggered dispatch: the newest object's
    last_modified, the first dispatch start and the seconds between them.

    Dispatches are reduced to one row per folder before the join, and the
    objects to one row per folder, so both join sides are small."""
    folders = (profiles.where(is_parquet_key("key"))
               .groupBy("bucket", batch_key("key").alias("batch_key"))
               .agg(F.count(F.lit(1)).alias("files"),
                    F.max("last_modified").alias("last_object_at")))
    source = F.regexp_extract("source_table", r"^s3://([^/]*)/(.*)$", 0)
    dispatched = (audit.where(F.col("pipeline_name").startswith(prefix)
                              & (F.col("status") == F.lit("triggered"))
                              & source.isNotNull() & (source != F.lit("")))
                  .select(F.regexp_extract("source_table", r"^s3://([^/]*)/(.*)$", 1).alias("bucket"),
                          batch_key(F.regexp_extract("source_table", r"^s3://([^/]*)/(.*)$", 2))
                          .alias("batch_key"),
                          "started_at")
                  .groupBy("bucket", "batch_key")
                  .agg(F.min("started_at").alias("first_dispatch_at"),
                       F.count(F.lit(1)).alias("dispatches")))
    seconds = seconds_between("last_object_at", "first_dispatch_at")
    return (folders.join(dispatched, on=["bucket", "batch_key"], how="inner")
            .select("bucket", "batch_key", "files", "last_object_at", "first_dispatch_at",
                    "dispatches", seconds.alias("latency_seconds")))


def conform_rejects(claim_feed: DataFrame) -> DataFrame:
    """Feed values that conforming to the claims table turns into NULL: a
    claim_date text that is not a valid yyyy-MM-dd date, or an amount that
    does not fit decimal(12,2).  One row per record and column; row-local,
    no shuffle."""
    date_ok = F.col("claim_date").rlike(ISO_DATE) & F.try_to_date("claim_date", "yyyy-MM-dd").isNotNull()
    checks = [
        F.when(F.col("claim_date").isNotNull() & ~F.coalesce(date_ok, F.lit(False)),
               F.struct(F.lit("claim_date").alias("column_name"),
                        F.col("claim_date").alias("raw_text"),
                        F.lit(None).cast("double").alias("raw_number"))),
    ]
    for amount in ("amount_claimed", "medical_expenses"):
        checks.append(
            F.when(F.col(amount).isNotNull() & F.col(amount).try_cast("decimal(12,2)").isNull(),
                   F.struct(F.lit(amount).alias("column_name"),
                            F.lit(None).cast("string").alias("raw_text"),
                            F.col(amount).cast("double").alias("raw_number"))))
    rejects = F.explode(F.array_compact(F.array(*checks))).alias("r")
    return (claim_feed.select("feed_file", "record_no", "claim_id", rejects)
            .select("feed_file", "record_no", "claim_id", "r.column_name", "r.raw_text", "r.raw_number"))


def drug_status_changes(drug_catalog: DataFrame) -> DataFrame:
    """Catalog codes whose current status (latest load line) differs,
    null-safely, from the status first delivered.  Both versions come from
    one partial aggregation per code."""
    first = F.min(F.struct("load_id", "line_no", "status")).alias("first")
    last = F.max(F.struct("load_id", "line_no", "status")).alias("last")
    per_code = drug_catalog.groupBy("ndc_code").agg(first, last)
    return (per_code.where(~F.col("first.status").eqNullSafe(F.col("last.status")))
            .select("ndc_code",
                    F.col("first.load_id").alias("first_load_id"),
                    F.col("first.status").alias("first_status"),
                    F.col("last.load_id").alias("current_load_id"),
                    F.col("last.status").alias("current_status")))


def policy_renewal_gaps(policy_loads: DataFrame, salt: str | None = None) -> DataFrame:
    """For each current policy with a later policy of the same holder, the
    days from its end to the next policy's start (negative when they
    overlap).  Holders are compared by their full digest, never in clear, and
    shown by their mask, which is its start; policies
    with a NULL holder or start date are left out.  The successor is found
    by :func:`custodia.operators.sequences.lead_in_group`, so a holder with
    very many policies is not sent to one task."""
    cur = (current_policies(policy_loads, ["policy_number", "policy_holder", "start_date", "end_date"])
           .where(F.col("policy_holder").isNotNull() & F.col("start_date").isNotNull())
           .select(digest("policy_holder", salt).alias("holder"),
                   "policy_number", "start_date", "end_date"))
    seq = lead_in_group(cur, "holder", ["start_date", "policy_number"],
                        ["policy_number", "start_date"])
    return (seq.where(F.col("next_policy_number").isNotNull())
            .select(F.substring("holder", 1, MASK_LENGTH).alias("holder_mask"),
                    "policy_number", "start_date", "end_date",
                    "next_policy_number", "next_start_date",
                    F.datediff("next_start_date", "end_date").alias("gap_days")))


def claims_per_adjuster(claim_loads: DataFrame) -> DataFrame:
    """Per adjuster id (exact text, NULL one group) and claim month of
    current claims: claims, claimed and approved totals, and high-value
    claims, to balance adjusters' workloads."""
    cur = current_claims(claim_loads, ["claim_id", "adjuster_id", "claim_date",
                                       "amount_claimed", "amount_approved"])
    return (cur.groupBy("adjuster_id",
                        F.year("claim_date").alias("claim_year"),
                        F.month("claim_date").alias("claim_month"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.sum("amount_claimed").cast("decimal(22,2)").alias("claimed"),
                 F.sum("amount_approved").cast("decimal(22,2)").alias("approved"),
                 F.count_if(threshold_flag("amount_claimed")).alias("high_value")))


def load_batch_impact(claim_loads: DataFrame) -> DataFrame:
    """Per claim load batch: its distinct lines, how many of them are the
    current version of their claim, and how many are not (replaced by, or
    older than, another version).  The current versions have one row per
    claim, so joining them back to the lines meets unique keys."""
    cur = (current_claims(claim_loads, ["claim_id", "load_id", "line_no"])
           .select("load_id", "line_no", F.lit(1).alias("_current")))
    lines = claim_loads.select("load_id", "line_no").distinct()
    return (lines.join(cur, on=["load_id", "line_no"], how="left")
            .groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("_current").alias("current_lines"))
            .withColumn("outdated_lines", F.col("lines") - F.col("current_lines")))


def policy_claim_coverage(claim_loads: DataFrame, policy_loads: DataFrame) -> DataFrame:
    """Per current policy with current claims: the claims, their claimed
    total and whether it exceeds the policy's coverage limit (NULL when the
    limit or every amount is NULL).  Claims are totalled per policy before
    the join, so a fleet policy is one row."""
    per_policy = (current_claims(claim_loads, ["claim_id", "policy_number", "amount_claimed"])
                  .where(F.col("policy_number").isNotNull())
                  .groupBy("policy_number")
                  .agg(F.count(F.lit(1)).alias("claims"),
                       F.sum("amount_claimed").cast("decimal(22,2)").alias("claimed")))
    limits = (current_policies(policy_loads, ["policy_number", "coverage_limit"])
              .select("policy_number", "coverage_limit"))
    return (per_policy.join(limits, on="policy_number", how="inner")
            .select("policy_number", "coverage_limit", "claims", "claimed",
                    (F.col("claimed") > F.col("coverage_limit")).alias("over_limit")))


def feed_load_gaps(claim_feed: DataFrame, claim_loads: DataFrame) -> DataFrame:
    """Claim feed records whose claim id (exact text) appears in no load
    batch: claims that reached the feed without passing the database load.
    The load side is reduced to distinct ids before the anti-join."""
    loaded = claim_loads.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    return (claim_feed.join(loaded, on="claim_id", how="left_anti")
            .select("feed_file", "record_no", "claim_id", "policy_number", "status"))


def event_feed_gaps(ae_feed: DataFrame, ae_reports: DataFrame) -> DataFrame:
    """Adverse-event feed records whose event id (exact text) appears in no
    report batch.  The batch side is reduced to distinct ids first."""
    loaded = ae_reports.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    return (ae_feed.join(loaded, on="event_id", how="left_anti")
            .select("feed_file", "record_no", "event_id", "drug_name", "severity"))
