from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from custodia.operators.loading import apply_defaults, rows_to_insert
from custodia.operators.versions import (
    CLAIM_VERSION_ORDER, LOAD_ORDER, current_claims, merge_latest,
)
from custodia.plans.loads import load_if_absent
from custodia.specs import CLAIMS, POLICIES
from tests.helpers import rows_of

SCHEMA = "claim_id string, status string, updated_at timestamp_ntz, load_id bigint, line_no int"
T1, T2 = datetime(2024, 1, 1), datetime(2024, 6, 1)


def test_latest_version_rules(spark):
    rows = [
        ("a", "old", T1, 1, 1), ("a", "new", T2, 1, 2),
        ("a", "late-but-older", T1, 9, 1),          # loaded late with an older update
        ("b", "null-update", None, 5, 1), ("b", "dated", T1, 1, 1),
        ("c", "first", T1, 1, 1), ("c", "second", T1, 1, 2),   # tie on updated_at and load
        ("d", "copy", T1, 1, 1), ("d", "copy", T1, 1, 1),      # exact repeat
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.claim_id: r.status for r in current_claims(df).collect()}
    assert got == {"a": "new", "b": "dated", "c": "second", "d": "copy"}


def test_merge_is_order_insensitive_and_idempotent(spark):
    b1 = spark.createDataFrame([("a", "x", T1, 1, 1), ("b", "y", T2, 1, 2)], SCHEMA)
    b2 = spark.createDataFrame([("a", "z", T2, 2, 1), ("b", "w", T1, 2, 2)], SCHEMA)
    once = merge_latest(merge_latest(None, b1, "claim_id", CLAIM_VERSION_ORDER), b2, "claim_id", CLAIM_VERSION_ORDER)
    other = merge_latest(merge_latest(None, b2, "claim_id", CLAIM_VERSION_ORDER), b1, "claim_id", CLAIM_VERSION_ORDER)
    twice = merge_latest(once, b2, "claim_id", CLAIM_VERSION_ORDER)
    assert rows_of(once) == rows_of(other) == rows_of(twice)


def test_current_version_aggregates_partially_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", "x", T1, 1, 1)], SCHEMA)
    plan = current_claims(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


LOAD_SCHEMA = "policy_number string, status string, load_id bigint, line_no int"


def test_insert_if_absent_first_row_wins_and_existing_keys_are_kept(spark):
    batch = spark.createDataFrame([("P1", "b", 2, 1), ("P1", "a", 1, 5), ("P2", "c", 1, 1),
                                   ("P2", "c", 1, 1), (None, "n", 1, 9)], LOAD_SCHEMA)
    new = rows_to_insert(batch, "policy_number", LOAD_ORDER)
    assert {r.policy_number: r.status for r in new.collect()} == {"P1": "a", "P2": "c"}
    existing = spark.createDataFrame([("P1",)], "policy_number string")
    new2 = rows_to_insert(batch, "policy_number", LOAD_ORDER, existing)
    assert [r.policy_number for r in new2.collect()] == ["P2"]


def test_loading_twice_inserts_nothing_and_batches_equal_one_load(spark, workdir):
    rows = [("P1", "a", 1, 1), ("P2", "b", 1, 2), ("P1", "c", 2, 1), ("P3", "d", 2, 2),
            ("P3", "e", 3, 1)]
    df = spark.createDataFrame(rows, LOAD_SCHEMA)
    one = f"{workdir}/one"
    assert load_if_absent(spark, df, POLICIES, one) == 3
    assert load_if_absent(spark, df, POLICIES, one) == 0
    step = f"{workdir}/step"
    for lid in (1, 2, 3):
        load_if_absent(spark, df.where(F.col("load_id") == lid), POLICIES, step)
    assert rows_of(spark.read.parquet(one)) == rows_of(spark.read.parquet(step))


def test_apply_defaults_fills_only_absent_columns(spark):
    run = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    feed = spark.createDataFrame(
        [("C1", "2024-02-29", 12.345, None), ("C2", "02/29/2024", 1e20, 5.0), ("C3", "", None, None),
         ("C4", "2024-2-9", float("nan"), 1.005)],
        "claim_id string, claim_date string, amount_claimed double, medical_expenses double")
    out = {r.claim_id: r for r in apply_defaults(feed, CLAIMS, run).collect()}
    assert str(out["C1"].claim_date) == "2024-02-29"
    assert out["C2"].claim_date is None and out["C3"].claim_date is None and out["C4"].claim_date is None
    assert out["C1"].amount_claimed == Decimal("12.35")        # half-up to cents
    assert out["C2"].amount_claimed is None                    # out of range
    assert out["C4"].amount_claimed is None                    # not a number
    assert out["C1"].medical_expenses is None                  # explicit NULL stays NULL
    assert out["C4"].medical_expenses == Decimal("1.01")
    assert out["C1"].created_at == datetime(2025, 1, 2, 3, 4, 5)
    assert out["C1"].status is None and out["C1"].amount_approved is None
    assert list(out["C1"].asDict()) == CLAIMS.column_names


def test_apply_defaults_uses_declared_constants(spark):
    from custodia.specs import ADVERSE_EVENTS, DRUGS
    ev = apply_defaults(spark.createDataFrame([("E1",)], "event_id string"), ADVERSE_EVENTS).first()
    assert ev.country == "US" and ev.created_at is not None
    dr = apply_defaults(spark.createDataFrame([("N1",)], "ndc_code string"), DRUGS).first()
    assert dr.status == "active"
    med = apply_defaults(spark.createDataFrame([("C1",)], "claim_id string"), CLAIMS).first()
    assert med.medical_expenses == Decimal("0.00")


def test_merging_written_versions_batch_by_batch_equals_one_merge(spark, workdir):
    from custodia.plans.claims import merge_claim_batch
    from tests.conftest import SMALL
    loads = spark.read.parquet(f"{SMALL}/claim_loads.parquet")
    ids = sorted(r.load_id for r in loads.select("load_id").distinct().collect())
    thirds = [ids[i::3] for i in range(3)]
    once = f"{workdir}/once"
    merge_claim_batch(spark, loads, once)
    current = None
    for i, part in enumerate(reversed(thirds)):          # batches out of load order
        nxt = f"{workdir}/v{i}"
        merge_claim_batch(spark, loads.where(F.col("load_id").isin(part)), nxt, current)
        current = nxt
    again = f"{workdir}/again"
    merge_claim_batch(spark, loads.where(F.col("load_id").isin(thirds[0])), again, current)
    assert rows_of(spark.read.parquet(once)) == rows_of(spark.read.parquet(current)) \
        == rows_of(spark.read.parquet(again))
