"""Jobs over raw-zone files, on small files made up for the tests: whole, cut
off, empty, without rows, and lacking columns."""

import datetime as dt
import io
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from custodia.functions.columns import ts_path
from custodia.plans import zone_files

WHEN = dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
COLUMNS = ("policy_number", "claimant_name", "ssn_last4", "claim_type", "status", "adjuster_id", "incident_location")


def claims_file(ids, **values) -> bytes:
    day, moment = dt.date(2024, 5, 6), dt.datetime(2024, 5, 6, 7, 8)
    data = {"claim_id": pa.array(ids, pa.string()), **{c: pa.array(["x"] * len(ids), pa.string()) for c in COLUMNS},
            "claim_date": pa.array([day] * len(ids), pa.date32())}
    for c in ("amount_claimed", "amount_approved", "medical_expenses"):
        data[c] = pa.array([Decimal("12000.50")] * len(ids), pa.decimal128(12, 2))
    for c in ("created_at", "updated_at"):
        data[c] = pa.array([moment] * len(ids), pa.timestamp("us"))
    data |= {c: pa.array(v) for c, v in values.items() if v is not None}
    out = io.BytesIO()
    pq.write_table(pa.table({c: v for c, v in data.items() if c not in values or values[c] is not None}), out)
    return out.getvalue()


def zone(workdir, files, requests=()):
    pq.write_table(pa.table({
        "bucket": pa.array([f[0] for f in files], pa.string()), "key": pa.array([f[1] for f in files], pa.string()),
        "content": pa.array([f[2] for f in files], pa.binary())}), f"{workdir}/zone_files.parquet")
    pq.write_table(pa.Table.from_pylist([
        {"request_id": n, "bucket": b, "key": k, "domain": "insurance", "table_name": t, "env": "dev"}
        for n, (b, k, t) in enumerate(requests)] or [{"request_id": 0}]), f"{workdir}/transform_requests.parquet")
    return workdir


def key(name, ts="2026/01/01/000000", table="claims", domain="insurance"):
    return f"dev/{domain}/{table}/{ts}/{name}.parquet"


def test_arrived_files_are_held_back_routed_or_published(spark, workdir):
    good, no_ssn = claims_file(["a", "b"]), claims_file(["a"], ssn_last4=None)
    base = zone(workdir, [
        ("one", key("a"), good), ("one", key("b"), good[:-40]), ("two", key("a"), good),
        ("one", key("c", "2026/01/02/000000"), no_ssn), ("one", key("d", "2026/01/03/000000", domain="retail"), good),
        ("one", key("e", "2026/01/04/000000"), claims_file([])), ("one", key("f", table="claims_backup"), good)])
    root = f"{workdir}/out"
    rows = zone_files.process_arrived_files(spark, base, root=root).collect()
    assert {(r.bucket, r.key[-9:-8], r.outcome, r.rows_published) for r in rows} == {
        ("one", "a", "blocked", 0), ("one", "b", "blocked", 0), ("two", "a", "published", 2),
        ("one", "c", "failed", 0), ("one", "d", "unrouted", 0), ("one", "e", "blocked", 0), ("one", "f", "failed", 0)}
    published = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/processed/claims").collect()
    assert len(published) == 2 and all(r.claimant_name == "2d711642b726" for r in published)
    audit = spark.read.parquet(f"{root}/audit")
    assert {(r.status, r.error_message is None) for r in audit.collect()} == {("success", True), ("failed", False)}
    assert audit.count() == 3


def test_requests_fail_alone_and_one_key_in_two_buckets_is_two_files(spark, workdir):
    good = claims_file(["a", "b"])
    base = zone(workdir, [("one", key("a"), good), ("two", key("a"), claims_file(["c"])), ("one", key("b"), b""),
                          ("one", key("c"), claims_file([]))],
                [("one", key("a"), "claims"), ("one", key("a"), "claims"), ("two", key("a"), "claims"),
                 ("one", key("b"), "claims"), ("one", key("z"), "claims"), ("one", key("c"), "claims"),
                 ("one", key("a"), "claims_backup")])
    rows = {r.request_id: r for r in zone_files.run_transform_requests(spark, base).collect()}
    assert [(rows[n].status, rows[n].rows_written) for n in range(7)] == [
        ("success", 2), ("success", 2), ("success", 1), ("failed", 0), ("failed", 0), ("success", 0), ("failed", 0)]
    assert all((r.error_message is None) == (r.status == "success") for r in rows.values())
    allowed = zone_files.run_transform_requests(spark, base, allow_unknown=True)
    assert allowed.where("request_id = 6").first().status == "success"
    assert sorted(r.claim_id for r in zone_files.transform_snapshot_by_location(spark, base).collect()) == ["a", "b", "c"]


def test_one_file_is_transformed_by_its_location(spark, workdir):
    base = zone(workdir, [("one", key("a"), claims_file(["a"])), ("one", key("b"), claims_file(["b"]))])
    files = spark.read.parquet(f"{base}/zone_files.parquet")
    run = zone_files.transform_location(files, "one", key("b"), "insurance", "claims", "dev", f"{workdir}/out", WHEN)
    assert [(r.status, r.rows_read, r.rows_written) for r in run.collect()] == [("success", 1, 1)]
    row = spark.read.parquet(f"{workdir}/out/processed/claims/{ts_path(WHEN)}").first()
    assert (row.claim_id, row.is_high_value, row.bucket) == ("b", True, "one")


def test_validation_reports_unreadable_and_poor_files(spark, workdir):
    good = claims_file(["a"])
    base = zone(workdir, [("one", key("a"), good), ("one", key("b"), None), ("one", key("c"), good[:50]),
                          ("one", key("d"), claims_file([], status=None))])
    rows = {r.key[-9]: r for r in zone_files.validate_zone_files(spark, base, f"{workdir}/out").collect()}
    assert [rows[k].readable for k in "abcd"] == [True, False, False, True]
    assert [rows[k].passed for k in "abcd"] == [True, False, False, False]
    assert rows["d"].errors == ["Row count 0 below minimum 1", "Missing required columns: ['status']"]
    assert spark.read.parquet(f"{workdir}/out/unreadable").where("error <> ''").count() == 2


def test_snapshots_are_compared_with_the_last_one_that_counts(spark, workdir):
    name = lambda day: f"2026/01/0{day}/000000"
    base = zone(workdir, [
        ("one", key("a", name(1)), claims_file(["a", "b"])), ("one", key("b", name(1)), claims_file(["c"])),
        ("one", key("a", name(2)), claims_file(["a", "a"])),  # a repeated id: passed over
        ("one", key("a", name(3)), claims_file(["c", "b", "d"], status=["x", None, "x"], claim_type=["x", "y", "x"]))])
    rows = zone_files.claims_snapshot_changes(spark, base).collect()
    assert {(r.claim_id, r.change, *r.changed_columns) for r in rows} == {
        ("a", "removed"), ("b", "changed", "claim_type", "status"), ("d", "added")}
    assert {(r.previous_ts, r.snapshot_ts) for r in rows} == {(name(1), name(3))}


def test_damaged_json_files_are_set_aside(spark, workdir):
    text = json.dumps([{"claim_id": "a", "claimant_name": None, "amount_claimed": 5}, {"claim_id": "a", "ssn_last4": "x"}])
    place = "dev/insurance/claims/2026/01/0{}/000000/claims_raw.json"
    contents = [text, text[:-1], "", None, "{}", "[1]", "[]"]
    base = zone(workdir, [("one", place.format(n), c and c.encode()) for n, c in enumerate(contents)])
    rows = zone_files.ingest_claim_files(spark, base, f"{workdir}/out").orderBy("record_no").collect()
    assert [(r.record_no, r.claimant_name, r.ssn_last4, r.amount_claimed) for r in rows] == [
        (0, "dc937b598926", None, 5.0), (1, None, "2d711642b726", None)]
    assert spark.read.parquet(f"{workdir}/out/rejected").count() == 5


def test_files_keep_all_their_columns_and_unfit_values_are_null(spark, workdir):
    """Amounts and dates as text, as a hand-made export could hold them, and columns that no table declares."""
    odd = claims_file(["a", "b"], amount_claimed=["n/a", "20000.5"], claim_date=["2024-02-03", "3 Feb"], photos=[[1, 1], None],
                      note=["same", "same"])
    upper = pq.read_table(io.BytesIO(claims_file(["c"])))
    out = io.BytesIO()
    pq.write_table(upper.rename_columns([c.upper() for c in upper.column_names]), out)
    base = zone(workdir, [("one", key("a"), odd), ("one", key("b"), out.getvalue()), ("one", key("c"), odd[:-30]),
                          ("two", key("a"), claims_file(["d"], ssn_last4=None))], [("one", key("a"), "claims"), ("one", key("b"), "claims")])
    assert [r.status for r in zone_files.run_transform_requests(spark, base).collect()] == ["success", "success"]
    rows = {r.claim_id: r for r in zone_files.transform_snapshot_by_location(spark, base).collect()}
    assert [(rows[i].amount_claimed, rows[i].is_high_value, rows[i].claim_year) for i in "abc"] == [
        (None, False, 2024), (20000.5, True, None), (12000.5, True, 2024)]

    spark.read.parquet(f"{base}/zone_files.parquet").write.parquet(f"{base}/evolved_files.parquet")
    report = zone_files.publish_evolved_files(spark, base, f"{workdir}/out").collect()
    found = {(r.bucket, r.key[-9], r.column_name): (r.position, r.filled, r.distinct_values) for r in report}
    assert {k[:2] for k in found} == {("one", "a"), ("one", "b")}
    assert [found["one", "a", c][1:] for c in ("photos", "note", "amount_claimed", "claim_date", "claim_year", "ssn_last4")] == [
        (1, 1), (2, 1), (1, 1), (2, 2), (1, 1), (2, 1)]
    names = [c for _, _, c in sorted((v[0], *k[1:]) for k, v in found.items() if k[1] == "a")]
    assert names[-6:] == ["note", "claim_year", "claim_month", "is_high_value", "processed_at", "pii_masked"]
    audit = spark.read.parquet(f"{workdir}/out/audit").groupBy("status").count().collect()
    assert {r[0]: r[1] for r in audit} == {"success": 2, "failed": 2}
