"""Brute-force comparisons on generated rows (with NULLs, ties and repeats)
and results on a table where one key holds a third of all rows."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custodia.operators import claims as cops
from custodia.operators.loading import rows_to_insert
from custodia.operators.versions import LOAD_ORDER, current_claims

SCHEMA = ("claim_id string, policy_number string, status string, amount_claimed decimal(12,2), "
          "updated_at timestamp_ntz, load_id bigint, line_no int")
BASE = datetime(2024, 1, 1)

lines = st.tuples(
    st.sampled_from(["a", "b", "c", "A", "a "]),                 # claim ids: case and spaces matter
    st.sampled_from(["P1", "P2", None]),
    st.sampled_from(["open", "closed", None]),
    st.one_of(st.none(), st.integers(0, 30000)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.integers(1, 3),
    st.integers(1, 4),
)


def _unique_lines(raw):
    """Rows equal in (load_id, line_no) are copies: keep the first content of
    each line and repeat it."""
    seen = {}
    out = []
    for r in raw:
        key = (r[5], r[6])
        seen.setdefault(key, r)
        out.append(seen[key])
    return out


def _rows(raw):
    return [(c, p, s, None if a is None else Decimal(a) / 100,
             None if u is None else BASE + timedelta(days=u), l, n)
            for c, p, s, a, u, l, n in raw]


def _brute_latest(rows):
    best = {}
    for r in rows:
        k = (r[4] is not None, r[4] or BASE, r[5], r[6])
        if r[0] not in best or k > best[r[0]][0]:
            best[r[0]] = (k, r)
    return {cid: v[1] for cid, v in best.items()}


@settings(max_examples=25, deadline=None)
@given(st.lists(lines, min_size=1, max_size=25))
def test_current_version_equals_brute_force(spark, raw):
    rows = _rows(_unique_lines(raw))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.claim_id: tuple(r) for r in current_claims(df, df.columns).collect()}
    want = _brute_latest(rows)
    assert got == {k: tuple(v) for k, v in want.items()}


@settings(max_examples=25, deadline=None)
@given(st.lists(lines, min_size=1, max_size=25))
def test_first_version_equals_brute_force(spark, raw):
    rows = _rows(_unique_lines(raw))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.claim_id: tuple(r) for r in rows_to_insert(df, "claim_id", LOAD_ORDER).collect()}
    want = {}
    for r in sorted(rows, key=lambda r: (r[5], r[6])):
        want.setdefault(r[0], tuple(r))
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(lines, min_size=1, max_size=25))
def test_status_exposure_equals_brute_force(spark, raw):
    rows = _rows(_unique_lines(raw))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.status: (r.claims, r.exposure, r.high_value) for r in cops.claims_status_exposure(df).collect()}
    want = {}
    for r in _brute_latest(rows).values():
        n, total, hv = want.get(r[2], (0, None, 0))
        amount = r[3]
        total = total if amount is None else (amount if total is None else total + amount)
        want[r[2]] = (n + 1, total, hv + (1 if amount is not None and amount > 10000 else 0))
    assert got == want


def test_hot_policy_holding_a_third_of_claims(spark):
    n = 30000
    claims = (spark.range(n)
              .select(F.format_string("CLM-%06d", "id").alias("claim_id"),
                      F.when(F.col("id") % 3 == 0, F.lit("FLEET"))
                      .otherwise(F.format_string("POL-%05d", F.col("id") % 1000)).alias("policy_number"),
                      F.lit("open").alias("status"),
                      (F.col("id") % 100).cast("decimal(12,2)").alias("amount_claimed"),
                      F.lit(None).cast("timestamp_ntz").alias("updated_at"),
                      F.lit(1).cast("bigint").alias("load_id"),
                      F.col("id").cast("int").alias("line_no"),
                      F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("claim_date"))
              .repartition(8))
    counts = {r.policy_number: r.claims for r in cops.policy_claim_counts(claims).collect()}
    assert counts["FLEET"] == n // 3
    assert sum(counts.values()) == n
    plan = cops.policy_claim_counts(claims)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_max" in plan


def test_hot_claim_id_is_collapsed_before_the_shuffle(spark):
    n = 30000
    df = (spark.range(n)
          .select(F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("C%d", "id")).alias("claim_id"),
                  F.lit("P").alias("policy_number"), F.lit("s").alias("status"),
                  F.lit(None).cast("decimal(12,2)").alias("amount_claimed"),
                  F.lit(None).cast("timestamp_ntz").alias("updated_at"),
                  F.col("id").alias("load_id"), F.lit(1).alias("line_no"))
          .repartition(8))
    cur = current_claims(df, df.columns)
    hot = cur.where("claim_id = 'HOT'").collect()
    assert len(hot) == 1 and hot[0].load_id == max(i for i in range(n) if i % 3 == 0)
    assert cur.count() == n - n // 3 + 1
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max") > plan.index("Exchange")   # partial max runs below the shuffle
