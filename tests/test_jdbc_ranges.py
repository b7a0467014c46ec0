import duckdb

from custodia.sources.jdbc import hash_predicates, range_predicates


def test_ranges_cover_every_row_once():
    preds = range_predicates("claim_id", ["CLM-3", "CLM-1", "O'Brien"])
    assert len(preds) == 4
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM (VALUES ('CLM-0'), ('CLM-1'), ('CLM-2'), ('CLM-3'), "
                "('O''Brien'), ('Z'), (NULL)) v(claim_id)")
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in preds]
    assert sum(counts) == 7 and all(c > 0 for c in counts)


def test_no_boundaries_is_one_range():
    assert range_predicates("k", []) == ["1 = 1"]


def test_each_row_is_read_once_under_a_collation_that_ignores_case():
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR COLLATE NOCASE)")
    keys = ["a", "A", "b", "B", "C", "c", "Z", "", "it's", None, "ab"]
    con.executemany("INSERT INTO t VALUES (?)", [[k] for k in keys])
    for bounds in (["a", "B"], ["B", "a"], ["a", "A", "c"], ["it's"], []):
        read = [k for p in range_predicates("k", bounds) for k, in con.execute(f"SELECT k FROM t WHERE {p}").fetchall()]
        assert sorted(map(str, read)) == sorted(map(str, keys))
    hashed = hash_predicates("CAST(hash(k) % 1000 AS BIGINT) - 500", 4)
    read = [k for p in hashed for k, in con.execute(f"SELECT k FROM t WHERE {p}").fetchall()]
    assert len(hashed) == 4 and sorted(map(str, read)) == sorted(map(str, keys))
