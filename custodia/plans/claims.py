"""Claim reports over the delivered claim and policy load batches.

A claim's current version is its row with the greatest updated_at (NULL
lowest), then load_id, then line_no; a policy's is its row with the greatest
load_id, then line_no.  Late-loaded rows with an older updated_at never
replace a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import claims as ops
from custodia.operators.reserves import claim_reserves
from custodia.operators.versions import CLAIM_VERSION_ORDER, merge_latest
from custodia.plans.common import table
from custodia.session import run_folder
from custodia.sinks.files import observed, write_parquet

# DuckDB SQL of the shared building blocks.
_CURRENT_CLAIMS = """
current_claims AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
      ORDER BY updated_at DESC NULLS LAST, load_id DESC, line_no DESC) AS rn
    FROM claim_loads) WHERE rn = 1)"""

_CURRENT_POLICIES = """
current_policies AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number
      ORDER BY load_id DESC, line_no DESC) AS rn
    FROM policy_loads) WHERE rn = 1)"""


def merge_claim_batch(spark: SparkSession, batch: DataFrame, new_version: str,
                      current_version: str | None = None) -> int:
    """Merge one batch of claim load rows into the current-claims table.

    The previous version (``current_version``, if any) and the batch are
    merged by the current-version rule and written as a new version at
    ``new_version``; earlier versions stay as they are.  Merging batches one
    at a time in any order, or merging a batch twice, gives the same table
    as merging all at once.  Returns the rows of the new version.
    """
    previous = spark.read.parquet(current_version) if current_version else None
    merged = merge_latest(previous, batch, "claim_id", CLAIM_VERSION_ORDER)
    counted, obs = observed(merged, "merged")
    counted.write.mode("errorifexists").parquet(new_version)
    return int(obs.get.get("rows", 0))


def claims_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all claim load batches into one current row per claim, write the
    merged claims table and return it."""
    path = run_folder(spark, "claims_current") + "/claims"
    merge_claim_batch(spark, table(spark, base_dir, "claim_loads"), path)
    return spark.read.parquet(path)


CLAIMS_LATEST_VERSION_SQL = f"WITH {_CURRENT_CLAIMS} SELECT * FROM current_claims"


def high_value_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims above 10,000 with claimant fields pseudonymised."""
    return ops.high_value_claims(table(spark, base_dir, "claim_loads"))


HIGH_VALUE_CLAIMS_SQL = f"""WITH {_CURRENT_CLAIMS}
SELECT claim_id, policy_number,
       substr(sha256(claimant_name), 1, 12) AS claimant_name,
       substr(sha256(ssn_last4), 1, 12) AS ssn_last4,
       claim_date, claim_type, amount_claimed, status
FROM current_claims WHERE amount_claimed > 10000"""


def claims_outside_policy_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims dated before their policy starts or after it ends."""
    return ops.claims_outside_policy_period(table(spark, base_dir, "claim_loads"),
                                            table(spark, base_dir, "policy_loads"))


CLAIMS_OUTSIDE_POLICY_PERIOD_SQL = f"""WITH {_CURRENT_CLAIMS}, {_CURRENT_POLICIES}
SELECT c.claim_id, c.policy_number, c.claim_date, p.start_date, p.end_date,
       CASE WHEN c.claim_date < p.start_date THEN 'before_start' ELSE 'after_end' END AS position
FROM current_claims c JOIN current_policies p ON c.policy_number = p.policy_number
WHERE c.claim_date IS NOT NULL AND p.start_date IS NOT NULL AND p.end_date IS NOT NULL
  AND (c.claim_date < p.start_date OR c.claim_date > p.end_date)"""


def orphan_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims whose policy number matches no known policy."""
    return ops.orphan_claims(table(spark, base_dir, "claim_loads"),
                             table(spark, base_dir, "policy_loads"))


ORPHAN_CLAIMS_SQL = f"""WITH {_CURRENT_CLAIMS}
SELECT claim_id, policy_number FROM current_claims c
WHERE policy_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM policy_loads p WHERE p.policy_number = c.policy_number)"""


def policy_type_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims and their claimed total per policy type."""
    return ops.policy_type_exposure(table(spark, base_dir, "claim_loads"),
                                    table(spark, base_dir, "policy_loads"))


POLICY_TYPE_EXPOSURE_SQL = f"""WITH {_CURRENT_CLAIMS}, {_CURRENT_POLICIES}
SELECT p.policy_type, count(*) AS claims,
       CAST(sum(c.amount_claimed) AS DECIMAL(22,2)) AS exposure
FROM current_claims c LEFT JOIN current_policies p ON c.policy_number = p.policy_number
GROUP BY p.policy_type"""


def claim_status_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records whose status differs from the claim's current status."""
    return ops.claim_status_mismatches(table(spark, base_dir, "claim_feed"),
                                       table(spark, base_dir, "claim_loads"))


CLAIM_STATUS_MISMATCHES_SQL = f"""WITH {_CURRENT_CLAIMS}
SELECT f.feed_file, f.record_no, f.claim_id, f.status AS feed_status,
       c.status AS loaded_status
FROM claim_feed f JOIN current_claims c ON f.claim_id = c.claim_id
WHERE f.status IS DISTINCT FROM c.status"""


def duplicate_load_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load lines delivered more than once as exact copies."""
    return ops.duplicate_load_rows(table(spark, base_dir, "claim_loads"))


DUPLICATE_LOAD_ROWS_SQL = """
SELECT load_id, line_no, max(claim_id) AS claim_id, count(*) AS copies
FROM claim_loads GROUP BY load_id, line_no HAVING count(*) > 1"""


def policy_claim_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims, exposure and latest claim date per policy number."""
    return ops.policy_claim_counts(table(spark, base_dir, "claim_loads"))


POLICY_CLAIM_COUNTS_SQL = f"""WITH {_CURRENT_CLAIMS}
SELECT policy_number, count(*) AS claims,
       CAST(sum(amount_claimed) AS DECIMAL(22,2)) AS exposure,
       max(claim_date) AS last_claim_date
FROM current_claims GROUP BY policy_number"""


def claims_status_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims, exposure and high-value claims per status."""
    return ops.claims_status_exposure(table(spark, base_dir, "claim_loads"))


CLAIMS_STATUS_EXPOSURE_SQL = f"""WITH {_CURRENT_CLAIMS}
SELECT status, count(*) AS claims,
       CAST(sum(amount_claimed) AS DECIMAL(22,2)) AS exposure,
       count(*) FILTER (WHERE amount_claimed > 10000) AS high_value
FROM current_claims GROUP BY status"""


def claims_monthly_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims, exposure and high-value claims per claim month."""
    return ops.claims_monthly_exposure(table(spark, base_dir, "claim_loads"))


CLAIMS_MONTHLY_EXPOSURE_SQL = f"""WITH {_CURRENT_CLAIMS}
SELECT CAST(year(claim_date) AS INTEGER) AS claim_year,
       CAST(month(claim_date) AS INTEGER) AS claim_month,
       count(*) AS claims,
       CAST(sum(amount_claimed) AS DECIMAL(22,2)) AS exposure,
       count(*) FILTER (WHERE amount_claimed > 10000) AS high_value
FROM current_claims GROUP BY ALL"""


def claims_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write and return the history of every claim: each version with the time
    from which and until which it was valid."""
    path = path or run_folder(spark, "claims_history")
    write_parquet(ops.claims_history(table(spark, base_dir, "claim_loads")), path)
    return spark.read.parquet(path)


CLAIMS_HISTORY_SQL = """WITH versions AS (
  SELECT * FROM claim_loads
  QUALIFY row_number() OVER (PARTITION BY claim_id, updated_at ORDER BY load_id DESC, line_no DESC) = 1)
SELECT * EXCLUDE (updated_at, load_id, line_no, loaded_at), updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(claim_id) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY claim_id ORDER BY updated_at NULLS FIRST)"""


def claims_with_policy_at_filing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current claim with the policy terms on record when it was filed, to find claims on
    policies then lapsed, unknown or with other cover."""
    return ops.claims_with_policy_at_filing(table(spark, base_dir, "claim_loads"), table(spark, base_dir, "policy_loads"))


CLAIMS_WITH_POLICY_AT_FILING_SQL = """
WITH current_rows AS (
    SELECT claim_id, policy_number, created_at FROM claim_loads
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC NULLS LAST, load_id DESC, line_no DESC) = 1)
SELECT c.claim_id, c.policy_number, c.created_at AS filed_at, p.status AS policy_status, p.end_date AS policy_end,
       p.coverage_limit, p.loaded_at AS on_record_since
FROM current_rows c LEFT JOIN policy_loads p ON p.policy_number = c.policy_number AND p.loaded_at <= c.created_at
QUALIFY row_number() OVER (PARTITION BY c.claim_id ORDER BY p.loaded_at DESC NULLS LAST, p.load_id DESC, p.line_no DESC) = 1"""


def estimate_claim_reserves(spark: SparkSession, base_dir: str, year: int = 2025, quarter: int = 4) -> DataFrame:
    """How much will still be approved on claims already made, per quarter of the claim date."""
    return claim_reserves(table(spark, base_dir, "claim_loads"), year, quarter)


# Valued at the end of 2025.
ESTIMATE_CLAIM_RESERVES_SQL = """
WITH valued AS (
    SELECT claim_id, date_trunc('quarter', claim_date) AS origin,
           date_diff('quarter', claim_date, DATE '2025-10-01') AS age
    FROM (SELECT * FROM claim_loads WHERE updated_at IS NULL OR updated_at < TIMESTAMP '2026-01-01'
          QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC NULLS LAST, load_id DESC, line_no DESC) = 1)
    WHERE claim_date < DATE '2026-01-01'),
ages AS (SELECT *, unnest(range(age + 1)) AS k FROM valued),
standing AS (
    SELECT a.origin, a.age, a.k, coalesce(c.amount_approved, 0) AS amount
    FROM ages a JOIN claim_loads c ON c.claim_id = a.claim_id
     AND (c.updated_at IS NULL OR c.updated_at < a.origin + to_months(CAST(3 * (a.k + 1) AS INTEGER)))
    QUALIFY row_number() OVER (PARTITION BY a.claim_id, a.k ORDER BY c.updated_at DESC NULLS LAST, c.load_id DESC, c.line_no DESC) = 1),
factors AS (
    SELECT n.k, coalesce(sum(amount) FILTER (WHERE s.k = n.k + 1) / nullif(sum(amount) FILTER (WHERE s.k = n.k), 0),
                         CASE WHEN sum(amount) FILTER (WHERE s.k = n.k) > 0 THEN 0 ELSE 1 END) AS factor
    FROM (SELECT DISTINCT k FROM ages) n JOIN standing s ON s.age > n.k AND s.k IN (n.k, n.k + 1) GROUP BY n.k),
origins AS (
    SELECT v.origin, v.age, count(*) AS claims,
           coalesce((SELECT sum(amount) FROM standing s WHERE s.origin = v.origin AND s.k = v.age), 0) AS approved
    FROM valued v GROUP BY v.origin, v.age),
estimated AS (
    SELECT *, CAST(approved AS DOUBLE) * coalesce((SELECT product(factor) FROM factors f WHERE f.k >= o.age), 1) AS ultimate
    FROM origins o)
SELECT CAST(origin AS DATE) AS origin_quarter, claims, approved AS approved_amount, ultimate AS ultimate_amount,
       round(ultimate - CAST(approved AS DOUBLE), 2) AS reserve
FROM estimated"""
