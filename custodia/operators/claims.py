"""Analytics over current claim versions and current policies.

Current versions come from a partial aggregation per key
(:mod:`custodia.operators.versions`) over only the columns each report
needs.  Joins to policies first reduce the policy side to one row per
policy number, so a hot policy (a fleet policy may hold a large share of all
claims) is only hot on the claim side, where adaptive execution splits
skewed join partitions; reports that only need totals per policy aggregate
the claims per policy before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import HIGH_VALUE_LIMIT, threshold_flag
from custodia.functions.masking import mask
from custodia.operators.sequences import lead_in_group
from custodia.operators.versions import CLAIM_VERSION_ORDER, LOAD_ORDER, current_claims, current_policies, latest_per_key
from custodia.specs import CLAIMS

EXPOSURE_TYPE = "decimal(22,2)"


def _exposure(col: str = "amount_claimed"):
    return F.sum(F.col(col)).cast(EXPOSURE_TYPE)


def high_value_claims(claim_loads: DataFrame, salt: str | None = None,
                      limit=HIGH_VALUE_LIMIT) -> DataFrame:
    """Current claims with amount_claimed strictly above ``limit``, claimant
    name and SSN digits masked (NULL stays NULL), amount kept decimal."""
    cols = ["claim_id", "policy_number", "claimant_name", "ssn_last4",
            "claim_date", "claim_type", "amount_claimed", "status"]
    cur = current_claims(claim_loads, cols)
    return (cur.where(F.col("amount_claimed") > F.lit(limit))
            .withColumns({"claimant_name": mask("claimant_name", salt),
                          "ssn_last4": mask("ssn_last4", salt)})
            .select(*cols))


def claims_outside_policy_period(claim_loads: DataFrame, policy_loads: DataFrame) -> DataFrame:
    """Current claims dated before their current policy starts
    (``before_start``) or after it ends (``after_end``); claims without a
    policy or with a NULL date give no row."""
    claims = (current_claims(claim_loads, ["claim_id", "policy_number", "claim_date"])
              .where(F.col("policy_number").isNotNull() & F.col("claim_date").isNotNull())
              .select("claim_id", "policy_number", "claim_date"))
    policies = (current_policies(policy_loads, ["policy_number", "start_date", "end_date"])
                .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
                .select("policy_number", "start_date", "end_date"))
    position = (F.when(F.col("claim_date") < F.col("start_date"), F.lit("before_start"))
                .when(F.col("claim_date") > F.col("end_date"), F.lit("after_end")))
    return (claims.join(policies, on="policy_number", how="inner")
            .select("claim_id", "policy_number", "claim_date", "start_date",
                    "end_date", position.alias("position"))
            .where(F.col("position").isNotNull()))


def orphan_claims(claim_loads: DataFrame, policy_loads: DataFrame) -> DataFrame:
    """Current claims whose policy number equals no delivered policy number
    (exact text); a NULL policy number is always an orphan."""
    claims = current_claims(claim_loads, ["claim_id", "policy_number"]).select("claim_id", "policy_number")
    known = policy_loads.select("policy_number").where(F.col("policy_number").isNotNull()).distinct()
    return claims.join(known, on="policy_number", how="left_anti").select("claim_id", "policy_number")


def policy_type_exposure(claim_loads: DataFrame, policy_loads: DataFrame) -> DataFrame:
    """Current claims and their claimed total per policy type of the current
    policy (NULL when unmatched).  Claims are first totalled per policy
    number, so the join sees one row per policy."""
    per_policy = (current_claims(claim_loads, ["claim_id", "policy_number", "amount_claimed"])
                  .groupBy("policy_number")
                  .agg(F.count(F.lit(1)).alias("claims"),
                       F.sum("amount_claimed").alias("exposure")))
    types = (current_policies(policy_loads, ["policy_number", "policy_type"])
             .select("policy_number", "policy_type"))
    return (per_policy.join(types, on="policy_number", how="left")
            .groupBy("policy_type")
            .agg(F.sum("claims").cast("bigint").alias("claims"),
                 _exposure("exposure").alias("exposure")))


def claim_status_mismatches(claim_feed: DataFrame, claim_loads: DataFrame) -> DataFrame:
    """Feed records whose status differs (null-safely) from the current
    loaded status.  A claim's current version depends only on its own rows,
    so the load rows are first cut down to the claims the feed mentions (a
    semi-join on the feed's distinct ids, which the planner can broadcast)
    before the version aggregation."""
    feed_ids = claim_feed.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    relevant = claim_loads.join(feed_ids, on="claim_id", how="left_semi")
    loaded = (current_claims(relevant, ["claim_id", "status"])
              .select("claim_id", F.col("status").alias("loaded_status")))
    feed = claim_feed.select("feed_file", "record_no", "claim_id",
                             F.col("status").alias("feed_status"))
    return (feed.join(loaded, on="claim_id", how="inner")
            .where(~F.col("feed_status").eqNullSafe(F.col("loaded_status")))
            .select("feed_file", "record_no", "claim_id", "feed_status", "loaded_status"))


def duplicate_load_rows(claim_loads: DataFrame) -> DataFrame:
    """Load lines delivered more than once.  Rows equal in (load_id,
    line_no) are exact copies, so grouping on the claim id as well keeps one
    group per line and lets the aggregation hash its keys."""
    return (claim_loads.groupBy("load_id", "line_no", "claim_id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("load_id", "line_no", "claim_id", "copies"))


def policy_claim_counts(claim_loads: DataFrame) -> DataFrame:
    """Current claims, exposure and latest claim date per policy number."""
    cur = current_claims(claim_loads, ["claim_id", "policy_number", "amount_claimed", "claim_date"])
    return (cur.groupBy("policy_number")
            .agg(F.count(F.lit(1)).alias("claims"),
                 _exposure().alias("exposure"),
                 F.max("claim_date").alias("last_claim_date")))


def claims_status_exposure(claim_loads: DataFrame, limit=HIGH_VALUE_LIMIT) -> DataFrame:
    """Current claims, exposure and high-value claims per exact status."""
    cur = current_claims(claim_loads, ["claim_id", "status", "amount_claimed"])
    return (cur.groupBy("status")
            .agg(F.count(F.lit(1)).alias("claims"),
                 _exposure().alias("exposure"),
                 F.count_if(threshold_flag("amount_claimed", limit)).alias("high_value")))


def claims_monthly_exposure(claim_loads: DataFrame, limit=HIGH_VALUE_LIMIT) -> DataFrame:
    """Current claims, exposure and high-value claims per claim month."""
    cur = current_claims(claim_loads, ["claim_id", "claim_date", "amount_claimed"])
    return (cur.groupBy(F.year("claim_date").alias("claim_year"),
                        F.month("claim_date").alias("claim_month"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 _exposure().alias("exposure"),
                 F.count_if(threshold_flag("amount_claimed", limit)).alias("high_value")))


def claims_history(claim_loads: DataFrame) -> DataFrame:
    """Every version of every claim with the period in which it was valid.

    A version is the last delivered row per claim and updated_at, where NULL is
    a time of its own before all others.  It ends where the next one begins;
    the last one has no end and is current.
    """
    columns = [c for c in CLAIMS.column_names if c != "updated_at"]
    versions = latest_per_key(claim_loads, ["claim_id", "updated_at"], LOAD_ORDER, CLAIMS.column_names)
    timed = lead_in_group(versions, "claim_id", ["updated_at"], ["updated_at"])
    return timed.select(*columns, F.col("updated_at").alias("valid_from"),
                        F.col("next_updated_at").alias("valid_to"),
                        F.col("next_updated_at").isNull().alias("is_current"))


def claims_with_policy_at_filing(claim_loads: DataFrame, policy_loads: DataFrame) -> DataFrame:
    """Each current claim with the policy terms that were on record when it was filed.

    The versions of a policy are gathered in one row first.  A claim then picks its own among
    them, so the join gives one row per claim, however many claims a policy has.
    """
    current = latest_per_key(claim_loads, "claim_id", CLAIM_VERSION_ORDER, ["claim_id", "policy_number", "created_at"])
    versions = policy_loads.groupBy("policy_number").agg(F.collect_set(F.struct(
        "loaded_at", "load_id", "line_no", "status", "end_date", "coverage_limit")).alias("versions"))
    terms = F.array_max(F.filter("versions", lambda v: v["loaded_at"] <= F.col("created_at")))
    return current.join(versions, "policy_number", "left").withColumn("terms", terms).select(
        "claim_id", "policy_number", F.col("created_at").alias("filed_at"), F.col("terms.status").alias("policy_status"),
        F.col("terms.end_date").alias("policy_end"), "terms.coverage_limit", F.col("terms.loaded_at").alias("on_record_since"))
