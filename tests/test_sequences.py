from pyspark.sql import functions as F

from custodia.operators.sequences import lead_in_group


def test_lead_matches_brute_force_with_a_hot_group(spark):
    n = 5000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("g%d", F.col("id") % 97)).alias("g"),
        ((F.col("id") * 7919) % 100003).alias("t"),
        F.col("id").alias("v"))
    out = lead_in_group(df, "g", ["t", "v"], ["v", "t"], num_partitions=7).collect()
    rows = sorted(((r.g, r.t, r.v) for r in df.collect()))
    want = {}
    for i, (g, t, v) in enumerate(rows):
        nxt = rows[i + 1] if i + 1 < len(rows) and rows[i + 1][0] == g else None
        want[v] = (nxt[2], nxt[1]) if nxt else (None, None)
    assert {r.v: (r.next_v, r.next_t) for r in out} == want


def test_empty_and_single_row_groups(spark):
    df = spark.createDataFrame([("a", 1, 10), ("b", 1, 20), ("b", 2, 21)], "g string, t int, v int")
    got = {r.v: r.next_v for r in lead_in_group(df, "g", ["t"], ["v"], num_partitions=8).collect()}
    assert got == {10: None, 20: 21, 21: None}


def test_lead_is_consistent_when_rows_arrive_in_shuffle_order(spark):
    # Rows coming out of an aggregation reach the range partitioning in no
    # fixed order; the result must still equal the brute-force answer.
    base = spark.range(20000).select((F.col("id") % 4000).alias("k"), F.col("id"))
    df = (base.groupBy("k").agg(F.max("id").alias("v"))
          .select(F.when(F.col("k") % 2 == 0, F.lit("HOT")).otherwise(F.format_string("g%d", F.col("k") % 50)).alias("g"),
                  F.col("k").alias("t"), "v"))
    out = lead_in_group(df, "g", ["t"], ["t"], num_partitions=16).collect()
    assert all(r.next_t is None or r.next_t > r.t for r in out)
    rows = sorted((r.g, r.t) for r in df.collect())
    want = {(g, t): (rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == g else None)
            for i, (g, t) in enumerate(rows)}
    assert {(r.g, r.t): r.next_t for r in out} == want
