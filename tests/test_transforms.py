from datetime import date, datetime, timezone
from decimal import Decimal

from custodia.operators.transforms import (
    transform_adverse_events, transform_by_table, transform_claims, transform_drugs,
    transform_policies,
)
from custodia.specs import ADVERSE_EVENTS, CLAIMS, DRUGS, POLICIES

RUN = datetime(2024, 2, 29, 23, 59, 58, tzinfo=timezone.utc)


def _claims(spark, rows):
    return spark.createDataFrame(rows, CLAIMS.schema)


# Claimant names and SSN digits below are made up for the tests.
def claim(cid, amount, claim_date=date(2024, 2, 29), name="Ann", ssn="0042"):
    return (cid, "POL-1", name, ssn, claim_date, "auto", amount, None, "approved", None, None,
            Decimal("0.00"), None, None)


def test_claim_flags_dates_and_masks(spark):
    df = _claims(spark, [claim("a", Decimal("10000.00")), claim("b", Decimal("10000.01")),
                         claim("c", None, claim_date=None, name=None)])
    out = {r.claim_id: r for r in transform_claims(df, RUN).collect()}
    assert out["a"].is_high_value is False and out["b"].is_high_value is True
    assert out["c"].is_high_value is False
    assert (out["a"].claim_year, out["a"].claim_month) == (2024, 2)
    assert out["c"].claim_year is None and out["c"].claimant_name is None
    assert out["a"].ssn_last4 == "1e20f383137a"
    assert out["a"].amount_claimed == 10000.0 and isinstance(out["a"].amount_claimed, float)
    assert out["a"].processed_at == "2024-02-29T23:59:58.000000+00:00"
    assert out["a"].pii_masked is True


def test_claim_columns_keep_positions_then_new_ones(spark):
    df = _claims(spark, [claim("a", Decimal("1.00"))])
    out = transform_claims(df, RUN)
    assert out.columns == CLAIMS.column_names + ["claim_year", "claim_month", "is_high_value",
                                                 "processed_at", "pii_masked"]
    assert dict(out.dtypes)["amount_approved"] == "decimal(12,2)"


def test_policy_duration_may_be_negative_or_null(spark):
    rows = [("P1", "Holder", "auto", date(2024, 1, 1), date(2023, 12, 31), Decimal("1.00"),
             Decimal("2.00"), "active", None),
            ("P2", "Holder", "auto", date(2024, 1, 1), None, Decimal("1.00"), Decimal("2.00"),
             "active", None)]
    out = {r.policy_number: r for r in transform_policies(spark.createDataFrame(rows, POLICIES.schema), RUN).collect()}
    assert out["P1"].policy_duration_days == -1
    assert out["P2"].policy_duration_days is None
    assert out["P1"].policy_holder != "Holder"


def test_event_flags_are_exact(spark):
    def ev(eid, sev, outcome):
        return (eid, date(2024, 3, 1), "Drug", None, None, None, None, sev, outcome, None, "US",
                "text", None)
    rows = [ev("1", "severe", "ongoing"), ev("2", "Severe", "ongoing "), ev("3", None, None)]
    out = {r.event_id: r for r in transform_adverse_events(spark.createDataFrame(rows, ADVERSE_EVENTS.schema), RUN).collect()}
    assert (out["1"].is_severe, out["1"].is_ongoing) == (True, True)
    assert (out["2"].is_severe, out["2"].is_ongoing) == (False, False)
    assert (out["3"].is_severe, out["3"].is_ongoing) == (False, False)
    assert out["1"].narrative == "text" and out["1"].pii_masked is False


def test_drug_case_is_changed_not_trimmed_and_idempotent(spark):
    rows = [("N1", "Statinol ", "Maker", "Statin ", None, None, None)]
    df = spark.createDataFrame(rows, DRUGS.schema)
    once = transform_drugs(df, RUN)
    row = once.first()
    assert (row.drug_name, row.drug_class) == ("STATINOL ", "statin ")
    twice = transform_drugs(once.drop("processed_at", "pii_masked"), RUN).first()
    assert (twice.drug_name, twice.drug_class) == (row.drug_name, row.drug_class)


def test_unknown_table_is_copied_unchanged(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert transform_by_table(df, "claims_backup", RUN).collect() == df.collect()


def test_transforms_need_no_shuffle_and_no_python(spark):
    frames = {
        transform_claims: _claims(spark, [claim("a", Decimal("1.00"))]),
        transform_policies: spark.createDataFrame([], POLICIES.schema),
        transform_adverse_events: spark.createDataFrame([], ADVERSE_EVENTS.schema),
        transform_drugs: spark.createDataFrame([], DRUGS.schema),
    }
    for fn, frame in frames.items():
        plan = fn(frame, RUN)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, fn.__name__
        assert "Python" not in plan and "BatchEvalPython" not in plan, fn.__name__


def test_row_count_is_kept(spark):
    rows = [claim("a", Decimal("1.00"))] * 3
    assert transform_claims(_claims(spark, rows), RUN).count() == 3
