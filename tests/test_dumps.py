"""Extraction from database dumps, on the given dumps and on small ones made up for the tests."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from custodia.plans.dumps import extract_database_dumps, extract_dumps
from custodia.sources.dumps import dump_blocks, table_rows
from custodia.specs import CLAIMS, EXTRACT_ORDER, SPECS
from tests.conftest import ODD, SMALL
from tests.helpers import norm, rows_of

WHEN = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def copied(name, lines, columns=None, end="\\.\n"):
    spec = SPECS[name]
    return (f"--\nCOPY {spec.domain}.{name} ({', '.join(columns or spec.column_names)}) FROM stdin;\n"
            + "".join(line + "\n" for line in lines) + end)


def claim(claim_id, name="x", amount="1.50", date="2024-05-06"):
    return "\t".join([claim_id, "P", name, "0042", date, "auto", amount, "\\N", "open", "a", "", "\\N",
                      "2024-05-06 07:08:09", "2024-05-06 07:08:09.5"])


def whole(*claims):
    return "".join(copied(n, claims if n == "claims" else []) for n in EXTRACT_ORDER)


def frame(spark, *contents):
    rows = [(n, bytearray(c.encode() if isinstance(c, str) else c) if c is not None else None) for n, c in enumerate(contents)]
    return spark.createDataFrame(rows, "dump_id bigint, content binary")


def plain_claims(dump_id, content):
    """The claims of one dump, read line by line."""
    lines = content.decode().split("\n")
    start = next((i for i, line in enumerate(lines) if line.startswith("COPY insurance.claims (")), None)
    if start is None or "\\." not in lines[start:]:
        return []
    columns = re.search(r"\((.*)\)", lines[start])[1].split(", ")
    plain = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}
    convert = {"string": lambda v: re.sub(r"\\(.)", lambda m: plain.get(m[1], m[1]), v), "date": dt.date.fromisoformat,
               "timestamp_ntz": dt.datetime.fromisoformat}
    rows = []
    for line in lines[start + 1:lines.index("\\.", start)]:
        row = dict(zip(columns, line.split("\t")))
        rows.append((dump_id, *(None if row[c] == "\\N" else convert.get(t, Decimal)(row[c]) for c, t in CLAIMS.columns)))
    return rows


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_claims_equal_a_plain_reading_of_the_dumps(spark, base, workdir):
    dumps = spark.read.parquet(f"{base}/database_dumps.parquet").collect()
    want = [row for d in dumps if d.content for row in plain_claims(d.dump_id, bytes(d.content))]
    assert want and rows_of(extract_database_dumps(spark, base, workdir)) == sorted((tuple(map(norm, r)) for r in want), key=repr)


def test_texts_come_back_as_stored(spark, workdir):
    names = {"tab": ("a\\tb", "a\tb"), "n": ("a\\\\nb", "a\\nb"), "feed": ("\\\\\\n", "\\\n"), "null": ("\\\\N", "\\N"),
             "plain": (" N ", " N "), "empty": ("", ""), "other": ("\\x", "x"), "dollar": ("$1\\\\", "$1\\")}
    rows = extract_dumps(frame(spark, whole(*(claim(k, v[0]) for k, v in names.items()))), workdir)["claims"].collect()
    assert {r.claim_id: r.claimant_name for r in rows} == {k: v[1] for k, v in names.items()}


def test_a_damaged_table_fails_alone_and_stops_its_dump(spark, workdir):
    order = CLAIMS.column_names[::-1]
    turned = copied("claims", ["\t".join(claim("t").split("\t")[::-1])], order)
    good_policies = "".join(copied(n, []) for n in EXTRACT_ORDER[1:])
    contents = [whole(claim("a"), claim("b")), turned + good_policies, None, "", whole(claim("c", amount="n/a")),
                whole(claim("d", date="2024")), whole(claim("e"))[:300], copied("claims", [claim("f")]), whole(),
                whole("too\tfew"), whole(claim("g", name="\u00e9")).encode("latin-1")]
    tables = extract_dumps(frame(spark, *contents), workdir, run_time=WHEN)
    assert sorted((r.dump_id, r.claim_id) for r in tables["claims"].collect()) == [(0, "a"), (0, "b"), (1, "t"), (7, "f")]
    row = tables["claims"].where("claim_id = 't'").first()
    assert row.amount_claimed == Decimal("1.50") and row.ssn_last4 == "0042" and row.incident_location == ""
    audit = {}
    for r in spark.read.parquet(f"{workdir}/audit").orderBy("source_table").collect():
        audit.setdefault(int(re.search(r"dump_id=(\d+)", r.target_location)[1]), []).append(
            (r.source_table.split(".")[1], r.status, r.records_extracted))
    failed = [("claims", "failed", 0)]
    assert {n for n, runs in audit.items() if runs == failed} == {2, 3, 4, 5, 6, 9, 10}
    assert audit[7] == [("claims", "success", 1), ("policies", "failed", 0)]
    assert len(audit[0]) == len(audit[1]) == len(audit[8]) == 4
    tags = {r.dataset: r.tags for r in spark.read.parquet(f"{workdir}/manifest").collect()}
    assert tags["dev/insurance/claims/2026/01/02/030405/dump_id=0"]["record_count"] == "2" and len(tags) == 13


def test_a_large_table_is_cut_into_parts_of_whole_lines(spark):
    ids = [f"c{n}" for n in range(500)]
    blocks = dump_blocks(frame(spark, whole(*map(claim, ids))), ["insurance.claims"], part_bytes=1000).cache()
    assert blocks.count() > 20
    assert sorted(r.claim_id for r in table_rows(blocks, CLAIMS).where("unfit IS NULL").collect()) == sorted(ids)
