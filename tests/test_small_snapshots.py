"""Small raw files are transformed like large ones, into the same partitions."""

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from custodia.plans import dispatch
from custodia.plans.dispatch import run_requested_transforms

WHEN = datetime(2025, 2, 3, 4, 5, 6)
REQUEST = "bucket string, key string, domain string, table_name string, env string"
DAY = "dev/insurance/claims/2024/05/05/000000"


def _claims(spark, count, first=0):
    """Made-up claims with odd values and one column that the table does not declare."""
    return spark.range(first, first + count).select(
        F.concat(F.lit("C"), "id").alias("claim_id"), F.lit("P1").alias("policy_number"),
        F.when(F.col("id") % 2 == 0, "Ann Ö").alias("claimant_name"), F.lit("1234").alias("ssn_last4"),
        F.lit("2024-01-05").cast("date").alias("claim_date"), F.lit(Decimal("20000.10")).alias("amount_claimed"),
        F.lit(Decimal("1.50")).alias("medical_expenses"), F.lit("open").alias("status"),
        F.lit("1883-11-18 12:00:00.000001").cast("timestamp_ntz").alias("created_at"),
        F.lit("2024-01-05 01:02:03").cast("timestamp").alias("seen_at"), F.array("id").alias("notes"))


def _request(spark, *keys):
    return spark.createDataFrame([("raw", k, "insurance", "claims", "dev") for k in keys], REQUEST)


def _partitions(root):
    return sorted({os.path.relpath(d, root) for d, _, names in os.walk(root) if any(n.endswith(".parquet") for n in names)})


def test_small_files_give_the_rows_and_partitions_of_sparks_own_reader_and_writer(spark, workdir, monkeypatch):
    keys = [f"{DAY}/a b='1'#.parquet", f"{DAY}/c^2=5%.parquet", "dev/insurance/claims/2024/05/06/000000/d.parquet"]
    for n, key in enumerate(keys):
        _claims(spark, 5, 10 * n).coalesce(1).write.parquet(f"{workdir}/raw/{key}")
    run = lambda out: run_requested_transforms(spark, _request(spark, *keys), workdir, f"{workdir}/{out}", f"{workdir}/{out}-audit", WHEN)
    assert run("small") == {"success": 3}
    monkeypatch.setattr(dispatch, "SMALL_BYTES", -1)
    assert run("large") == {"success": 3}
    small, large = (spark.read.parquet(f"{workdir}/{out}/claims") for out in ("small", "large"))
    assert _partitions(f"{workdir}/small") == _partitions(f"{workdir}/large")
    assert small.dtypes == large.dtypes and sorted(map(str, small.collect())) == sorted(map(str, large.collect()))


def test_a_small_file_is_one_output_file_and_spark_opens_no_path_for_it(spark, workdir, monkeypatch):
    keys = [f"{DAY}/{n}.parquet" for n in range(9)]
    for key in keys:
        _claims(spark, 3).coalesce(1).write.parquet(f"{workdir}/raw/{key}")
    monkeypatch.setattr(dispatch, "transform_files", None)
    assert run_requested_transforms(spark, _request(spark, *keys), workdir, f"{workdir}/out", f"{workdir}/audit", WHEN) == {"success": 9}
    assert sum(n.endswith(".parquet") for _, _, names in os.walk(f"{workdir}/out") for n in names) == 9


def test_a_replay_replaces_its_own_output_whichever_way_it_was_written(spark, workdir, monkeypatch):
    key = f"{DAY}/a.parquet"
    counts = []
    for rows, limit in ((4, -1), (3, 1 << 24), (2, 1 << 24), (5, -1), (1, 1 << 24)):
        _claims(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{workdir}/raw/{key}")
        monkeypatch.setattr(dispatch, "SMALL_BYTES", limit)
        assert run_requested_transforms(spark, _request(spark, key), workdir, f"{workdir}/out", f"{workdir}/audit", WHEN) == {"success": 1}
        counts.append(spark.read.parquet(f"{workdir}/out/claims").count())
    assert counts == [4, 3, 2, 5, 1]
