"""Constraint checks and file verdicts against plain-Python versions on
generated rows (NULLs, over-long and non-ASCII text, repeated keys and
repeated lines)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from custodia.operators.constraints import check_constraints
from custodia.operators.validation import validation_report
from custodia.specs import DRUGS, required_columns

texts = st.one_of(st.none(), st.text(alphabet="aZé ", min_size=0, max_size=6))
drug_lines = st.lists(
    st.tuples(st.sampled_from(["N1", "N2", "n1", "N1 "]), texts, texts, texts,
              st.integers(1, 2), st.integers(1, 3)),
    min_size=1, max_size=20)

SMALL_LIMITS = {"ndc_code": 3, "drug_name": 4, "manufacturer": 5, "drug_class": 2}


def _brute_violations(rows, spec):
    lines = {}
    for r in rows:
        lines.setdefault((r[4], r[5]), r)     # rows equal in (load_id, line_no) are copies
    keys = {}
    for (lid, ln), r in lines.items():
        keys.setdefault(r[0], set()).add((lid, ln))
    out = set()
    for (lid, ln), r in lines.items():
        named = dict(zip(["ndc_code", "drug_name", "manufacturer", "drug_class"], r[:4]))
        for c in spec.not_null:
            if named[c] is None:
                out.add((lid, ln, r[0], f"not_null:{c}"))
        for c, n in spec.lengths.items():
            if named.get(c) is not None and len(named[c]) > n:
                out.add((lid, ln, r[0], f"length:{c}"))
        if r[0] is not None and len(keys[r[0]]) > 1:
            out.add((lid, ln, r[0], f"primary_key:{spec.key}"))
    return out


@settings(max_examples=25, deadline=None)
@given(drug_lines)
def test_constraints_equal_brute_force(spark, raw):
    from dataclasses import replace
    spec = replace(DRUGS, lengths=SMALL_LIMITS)
    lines = {}
    rows = []
    for r in raw:
        rows.append(lines.setdefault((r[4], r[5]), r))
    df = spark.createDataFrame(rows, "ndc_code string, drug_name string, manufacturer string, "
                                     "drug_class string, load_id bigint, line_no int")
    got = {(r.load_id, r.line_no, r.ndc_code, r.violation) for r in check_constraints(df, spec).collect()}
    assert got == _brute_violations(rows, spec)


CONTRACTS = required_columns()
keys = st.sampled_from([
    "dev/insurance/claims/2024/01/01/000000/claims.parquet",
    "dev/pharma/drugs/2024/01/01/000000/drugs.parquet",
    "dev/pharma/other/2024/01/01/000000/x.parquet",
    "dev/x.parquet", "x.parquet", "dev/pharma/drugs/a.json"])
names = st.lists(st.sampled_from(CONTRACTS["drugs"] + CONTRACTS["claims"][:3] + ["NDC_CODE"]),
                 max_size=6, unique=True)
profiles = st.lists(
    st.tuples(keys, st.integers(0, 5000), st.one_of(st.none(), st.integers(0, 3)),
              st.one_of(st.none(), names), st.one_of(st.none(), st.just("bad file"))),
    min_size=1, max_size=12, unique_by=lambda t: t[0])


def _brute_verdict(key, size, rows, cols, error):
    parts = key.split("/")
    table = parts[2] if len(parts) > 2 else "unknown"
    if error is not None:
        return table, [error]
    errors = []
    if rows is None or rows < 1:  # an unknown count doesn't prove that there are rows
        errors.append(f"Row count {rows} below minimum 1")
    missing = [c for c in CONTRACTS.get(table, []) if c not in (cols or [])]
    if missing:
        errors.append(f"Missing required columns: {missing}")
    return table, errors


@settings(max_examples=25, deadline=None)
@given(profiles)
def test_verdicts_equal_brute_force(spark, raw):
    df = spark.createDataFrame([("b",) + r for r in raw],
                               "bucket string, key string, size_bytes bigint, num_rows bigint, "
                               "column_names array<string>, read_error string")
    got = {r.key: (r.table_name, list(r.errors), r.passed) for r in validation_report(df).collect()}
    want = {}
    for key, size, rows, cols, error in raw:
        if key.endswith(".parquet"):
            table, errors = _brute_verdict(key, size, rows, cols, error)
            want[key] = (table, errors, not errors)
    assert got == want


NOTICE = ("notice_id bigint, received_at timestamp_ntz, "
          "records array<struct<s3:struct<bucket:struct<name:string>, object:struct<key:string, size:bigint>>>>")
notice_keys = st.sampled_from([
    "dev/insurance/claims/2024/01/01/000000/claims.parquet",
    "dev/pharma/drugs/2024/01/01/000000/drugs.parquet",
    "dev/finance/drugs/2024/01/01/000000/drugs.parquet",
    "tst/pharma/drugs/2024/01/01/000000/drugs.parquet",
    "dev/pharma/drugs/2024/01/01/000000/drugs.json"])
notices = st.lists(st.tuples(st.integers(1, 5),
                             st.one_of(st.none(), st.lists(notice_keys, max_size=3))),
                   min_size=1, max_size=8)
passing = st.dictionaries(notice_keys, st.booleans())


@settings(max_examples=25, deadline=None)
@given(notices, passing)
def test_dispatch_equals_brute_force(spark, raw_notices, verdicts):
    from datetime import datetime

    from custodia.plans.dispatch import dispatches

    t = datetime(2024, 1, 1)
    first = {}
    for nid, recs in raw_notices:          # a notice delivered again is an exact copy
        first.setdefault(nid, recs)
    rows = [(nid, t, None if first[nid] is None else
             [{"s3": {"bucket": {"name": "b"}, "object": {"key": k, "size": 1}}} for k in first[nid]])
            for nid, _ in raw_notices]
    notice_df = spark.createDataFrame(rows, NOTICE)
    cols = ["claim_id", "policy_number", "claimant_name", "claim_date", "claim_type",
            "amount_claimed", "status", "ndc_code", "drug_name", "manufacturer", "drug_class"]
    prof = spark.createDataFrame(
        [("b", k, 1, 1 if ok else 0, cols, None) for k, ok in verdicts.items()],
        "bucket string, key string, size_bytes bigint, num_rows bigint, "
        "column_names array<string>, read_error string")
    got = {(r.notice_id, r.key) for r in dispatches(notice_df, prof).collect()}
    want = set()
    for nid, recs in first.items():
        files = {k for k in (recs or []) if k.startswith("dev/") and k.endswith(".parquet")}
        if files and all(verdicts.get(k, False) for k in files):
            want |= {(nid, k) for k in files if k.split("/")[1] in ("insurance", "pharma")}
    assert got == want
