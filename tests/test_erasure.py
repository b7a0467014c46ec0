"""Erasing people from claims files, on small files made up for the tests."""

import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from custodia.plans.erasure import erase_people
from custodia.sources.claimants import json_records, without_records


def parquet(people, name="claimant_name", **more):
    out = io.BytesIO()
    pq.write_table(pa.table({"n": pa.array(range(len(people)), pa.int16()), name: pa.array([p[0] for p in people], pa.string()),
                             "ssn_last4": pa.array([p[1] for p in people], pa.string()), **more}), out, row_group_size=2)
    return out.getvalue()


def as_json(people):
    return json.dumps([{"claimant_name": n, "ssn_last4": s, "amount": 1.50} for n, s in people], indent=1).encode()


PEOPLE = [("Ann Lee", "0042"), ("Bob", "1"), (" ann LEE ", "0042"), ("Ann Lee", "42"), (None, "0042"), ("Ann Lee", None)]


def test_only_records_of_people_who_asked_are_erased(spark, workdir):
    one = {"dev/a.parquet": parquet(PEOPLE), "dev/A.parquet": parquet(PEOPLE, "Claimant_Name"), "dev/b.json": as_json(PEOPLE),
           "dev/clean.json": as_json(PEOPLE[1:2]), "dev/cut.parquet": parquet(PEOPLE)[:-9], "dev/cut.json": as_json(PEOPLE)[:-2],
           "dev/empty.json": b"", "dev/none.parquet": None, "dev/none.json": b"[]", "dev/text.txt": as_json(PEOPLE),
           "dev/drugs.parquet": parquet(PEOPLE, "drug_name"), "dev/all.json": as_json(PEOPLE[:1])}
    rows = [("one", k, bytearray(c) if c is not None else None) for k, c in one.items()] + [("two", "dev/b.json", bytearray(as_json(PEOPLE)))]
    files = spark.createDataFrame(rows, "bucket string, key string, content binary")
    requests = spark.createDataFrame([(1, "ANN LEE", "0042"), (2, "ann lee ", "0042"), (3, "Cy", "9"), (4, "Ann Lee", None)],
                                     "request_id bigint, claimant_name string, ssn_last4 string")
    erased = {(r.bucket, r.key): (r.records, r.erased) for r in erase_people(requests, files, f"{workdir}/1").collect()}
    assert erased == {("one", "dev/a.parquet"): (6, 2), ("one", "dev/A.parquet"): (6, 2), ("one", "dev/b.json"): (6, 2),
                      ("two", "dev/b.json"): (6, 2), ("one", "dev/all.json"): (1, 1)}
    rewritten = spark.read.parquet(f"{workdir}/1/rewritten")
    new = {(r.bucket, r.key): bytes(r.content) for r in rewritten.collect()}
    assert set(new) == set(erased) and json.loads(new["one", "dev/all.json"]) == []
    before, after = (pq.read_table(io.BytesIO(c)) for c in (one["dev/a.parquet"], new["one", "dev/a.parquet"]))
    assert after.schema == before.schema and after.equals(before.take([1, 3, 4, 5]))
    assert json.loads(new["one", "dev/b.json"]) == [json.loads(one["dev/b.json"])[n] for n in (1, 3, 4, 5)]
    assert {r.key for r in spark.read.parquet(f"{workdir}/1/unsearched").collect()} == {
        "dev/cut.parquet", "dev/cut.json", "dev/empty.json", "dev/none.parquet", "dev/drugs.parquet"}
    audit = {r.source_table[-1]: r.records_extracted for r in spark.read.parquet(f"{workdir}/1/audit").collect()}
    assert audit == {"1": 9, "2": 9, "3": 0, "4": 0}
    assert erase_people(requests, rewritten, f"{workdir}/2").count() == 0


@pytest.mark.parametrize("text", ["", "{}", "[1]", "[{}", "[{},]", "[{}] x", "[{} {}]", '[{"a": NaN}]', "\ufeff[]", "[,{}]"])
def test_what_is_no_array_of_objects_is_refused(text):
    with pytest.raises(ValueError):
        list(json_records(text))


def test_kept_records_keep_their_text():
    text = b' [ {"a": 1.50} ,\n {"a":2},{"a": "\\u00e9"}\n] '
    assert without_records("x.json", text, {0}) == b' [ {"a":2},{"a": "\\u00e9"}\n] '
    assert without_records("x.json", text, {1}) == b' [ {"a": 1.50},{"a": "\\u00e9"}\n] '
    assert without_records("x.json", text, {0, 1, 2}) == b" [ \n] "
