import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from custodia.plans.reprocess import rerun_snapshots
from custodia.operators.zones import choose_snapshots
from custodia.sinks.audit_log import read_audit
from custodia.sources.zone import profile_files
from custodia.specs import CLAIMS
from custodia.streaming.arrivals import read_arrivals, start_arrivals
from custodia.streaming.dispatch import DispatchSinks, read_dispatches, start_dispatch

LISTING = "bucket string, key string, size_bytes bigint, last_modified timestamp_ntz"
T = datetime(2024, 1, 1, 0, 0, 0)


def _run_arrivals(spark, landing, sink, ckpt, schema):
    listing = spark.readStream.schema(schema).parquet(landing)
    start_arrivals(listing, sink, ckpt, env="dev").awaitTermination()


def test_arrivals_once_across_restarts_and_replays(spark, workdir):
    landing, sink, ckpt = f"{workdir}/landing", f"{workdir}/sink", f"{workdir}/ckpt"
    first = spark.createDataFrame([
        ("b", "dev/pharma/drugs/2024/01/01/000000/drugs.parquet", 10, T),
        ("b", "dev/pharma/drugs/2024/01/01/000000/drugs.PARQUET", 10, T),
        ("b", "dev/pharma/drugs/2024/01/01/000000/_SUCCESS", 0, T),
        ("b", "tst/pharma/drugs/2024/01/01/000000/drugs.parquet", 10, T),
        ("b", "dev/pharma/drugs/2024/01/02/000000/empty.parquet", 0, T),
    ], LISTING)
    first.write.mode("append").parquet(landing)
    _run_arrivals(spark, landing, sink, ckpt, first.schema)
    second = spark.createDataFrame([
        ("b", "dev/pharma/drugs/2024/01/01/000000/drugs.parquet", 10, T),     # seen before
        ("archive", "dev/pharma/drugs/2024/01/01/000000/drugs.parquet", 10, T),
        ("b", "dev/insurance/claims/2024/01/03/000000/claims.parquet", 10, datetime(2024, 1, 3)),
    ], LISTING)
    second.write.mode("append").parquet(landing)
    _run_arrivals(spark, landing, sink, ckpt, first.schema)      # restart from the checkpoint
    first.write.mode("append").parquet(landing)                  # the first rows arrive again
    _run_arrivals(spark, landing, sink, ckpt, first.schema)
    got = sorted((r.bucket, r.key) for r in read_arrivals(spark, sink).collect())
    assert got == [
        ("archive", "dev/pharma/drugs/2024/01/01/000000/drugs.parquet"),
        ("b", "dev/insurance/claims/2024/01/03/000000/claims.parquet"),
        ("b", "dev/pharma/drugs/2024/01/01/000000/drugs.parquet"),
        ("b", "dev/pharma/drugs/2024/01/02/000000/empty.parquet"),
    ]


NOTICE = ("notice_id bigint, received_at timestamp_ntz, "
          "records array<struct<s3:struct<bucket:struct<name:string>, object:struct<key:string, size:bigint>>>>")


def _claims_rows(n):
    # Claimant names are made up for the test.
    return [(f"CLM-{i}", "POL-1", f"Person {i}", "0042", date(2024, 1, 1), "auto",
             Decimal("20000.00"), None, "approved", None, None, Decimal("0.00"), None, None)
            for i in range(n)]


def _raw_zone(spark, root):
    """A small raw zone: a two-part claims snapshot and an empty drugs file."""
    claims_dir = f"{root}/dev/insurance/claims/2024/01/01/000000"
    spark.createDataFrame(_claims_rows(6), CLAIMS.schema).repartition(2).write.parquet(claims_dir)
    drugs_dir = f"{root}/dev/pharma/drugs/2024/01/02/000000"
    spark.createDataFrame([], "ndc_code string, drug_name string, manufacturer string, drug_class string") \
        .coalesce(1).write.parquet(drugs_dir)
    files = []
    for d in (claims_dir, drugs_dir):
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                files.append(("raw", os.path.relpath(f"{d}/{f}", root), f"{d}/{f}"))
    return spark.createDataFrame(files, "bucket string, key string, path string")


def _notice(nid, keys):
    return (nid, T, [{"s3": {"bucket": {"name": "raw"}, "object": {"key": k, "size": 1}}} for k in keys])


def test_dispatch_stream_transforms_released_snapshots_once(spark, workdir):
    raw_root = f"{workdir}/raw"
    files = _raw_zone(spark, raw_root)
    profiles = profile_files(files)
    keys = [r.key for r in files.collect()]
    claim_keys = [k for k in keys if "/claims/" in k]
    drug_keys = [k for k in keys if "/drugs/" in k]
    landing, ckpt = f"{workdir}/landing", f"{workdir}/ckpt"
    sinks = DispatchSinks(f"{workdir}/dispatches", f"{workdir}/audit", workdir, f"{workdir}/processed")
    notices = spark.createDataFrame([_notice(1, claim_keys), _notice(2, drug_keys)], NOTICE)

    def run():
        stream = spark.readStream.schema(notices.schema).parquet(landing)
        start_dispatch(stream, profiles, sinks, ckpt).awaitTermination()

    notices.write.mode("append").parquet(landing)
    run()
    notices.write.mode("append").parquet(landing)      # the same notices delivered again
    run()
    dispatched = read_dispatches(spark, sinks.dispatch_path)
    assert sorted(r.key for r in dispatched.collect()) == sorted(claim_keys)
    audit = read_audit(spark, sinks.audit_path)
    by_status = {}
    for r in audit.collect():
        by_status.setdefault(r.status, []).append(r)
    assert len(by_status["triggered"]) == len(claim_keys)
    assert sum(r.records_extracted for r in by_status["success"]) == 6
    out = spark.read.parquet(f"{workdir}/processed/claims").where("bucket = 'raw' AND ts = '2024/01/01/000000'")
    assert out.count() == 6 and out.where("is_high_value").count() == 6
    assert out.where(F.col("claimant_name").startswith("Person")).count() == 0


def test_reprocess_reads_the_newest_snapshot(spark, workdir):
    raw_root = f"{workdir}/raw"
    files = _raw_zone(spark, raw_root)
    older = f"{raw_root}/dev/insurance/claims/2023/01/01/000000"
    spark.createDataFrame(_claims_rows(2), CLAIMS.schema).coalesce(1).write.parquet(older)
    listing = files.unionByName(spark.createDataFrame(
        [("raw", os.path.relpath(f"{older}/{f}", raw_root), "") for f in os.listdir(older) if f.endswith(".parquet")],
        "bucket string, key string, path string")).drop("path")
    run = datetime(2025, 2, 3, 4, 5, 6)
    chosen = choose_snapshots(listing, [("insurance", "claims")], "raw", "dev", run)
    assert {r.snapshot_ts for r in chosen.collect()} == {"2024/01/01/000000"}
    assert {r.output_path for r in chosen.collect()} == {"dev/insurance/claims/2025/02/03/040506/"}
    states = rerun_snapshots(spark, chosen, raw_root, f"{workdir}/processed", "dev", run)
    assert [s[3] for s in states] == ["SUCCEEDED"]
    assert spark.read.parquet(states[0][2]).count() == 6


def test_replayed_transform_requests_are_audited_once(spark, workdir):
    from custodia.plans.dispatch import run_requested_transforms
    raw_root = f"{workdir}/raw"
    files = _raw_zone(spark, raw_root)
    claim_key = [r.key for r in files.collect() if "/claims/" in r.key][0]
    requests = spark.createDataFrame([("raw", claim_key, "insurance", "claims", "dev")],
                                     "bucket string, key string, domain string, table_name string, env string")
    audit = f"{workdir}/audit"
    for _ in range(2):
        run_requested_transforms(spark, requests, workdir, f"{workdir}/processed", audit)
    rows = read_audit(spark, audit).collect()
    part = spark.read.parquet(f"{raw_root}/{claim_key}").count()   # this file, not its neighbour
    assert [(r.status, r.records_extracted) for r in rows] == [("success", part)]


def test_dispatch_stream_profiles_announced_files_itself(spark, workdir):
    raw_root = f"{workdir}/raw"
    files = _raw_zone(spark, raw_root)
    keys = [r.key for r in files.collect()]
    claim_keys = [k for k in keys if "/claims/" in k]
    drug_keys = [k for k in keys if "/drugs/" in k]
    broken = "dev/pharma/drugs/2024/03/01/000000/drugs.parquet"
    os.makedirs(os.path.dirname(f"{raw_root}/{broken}"), exist_ok=True)
    with open(f"{raw_root}/{broken}", "wb") as fh:
        fh.write(b"damaged")   # deliberately corrupted bytes for the test
    landing, ckpt = f"{workdir}/landing", f"{workdir}/ckpt"
    sinks = DispatchSinks(f"{workdir}/dispatches", f"{workdir}/audit", workdir, f"{workdir}/processed")
    notices = spark.createDataFrame([_notice(1, claim_keys), _notice(2, drug_keys),
                                     _notice(3, [broken]), _notice(4, claim_keys[:1] + [broken])],
                                    NOTICE)
    notices.write.mode("append").parquet(landing)
    stream = spark.readStream.schema(notices.schema).parquet(landing)
    start_dispatch(stream, None, sinks, ckpt).awaitTermination()
    got = sorted((r.notice_id, r.key) for r in read_dispatches(spark, sinks.dispatch_path).collect())
    assert got == sorted((1, k) for k in claim_keys)


def test_only_requested_files_of_known_tables_are_transformed(spark, workdir):
    """A blocked neighbour stays out, buckets are kept apart, later files are added."""
    from custodia.plans.dispatch import run_requested_transforms
    folder = "dev/insurance/claims/2024/05/05/000000"
    files = {("raw", f"{folder}/a.parquet"): 1, ("raw", f"{folder}/blocked.parquet"): 2,
             ("raw", f"{folder}/later.parquet"): 4, ("archive", f"{folder}/a.parquet"): 8,
             ("raw", "dev/insurance/claims_backup/2024/05/05/000000/b.parquet"): 1}
    for (bucket, key), n in files.items():
        spark.createDataFrame(_claims_rows(n), CLAIMS.schema).coalesce(1).write.parquet(f"{workdir}/{bucket}/{key}")
    ask = lambda *rows: run_requested_transforms(
        spark, spark.createDataFrame([(b, k, "insurance", k.split("/")[2], "dev") for b, k in rows],
                                     "bucket string, key string, domain string, table_name string, env string"),
        workdir, f"{workdir}/processed", f"{workdir}/audit")
    backup = ("raw", "dev/insurance/claims_backup/2024/05/05/000000/b.parquet")
    assert ask(("raw", f"{folder}/a.parquet"), ("archive", f"{folder}/a.parquet"), backup) == {"success": 2, "failed": 1}
    rows_in = lambda bucket: spark.read.parquet(f"{workdir}/processed/claims").where(
        (F.col("bucket") == bucket) & (F.col("ts") == folder[-17:])).count()
    assert (rows_in("raw"), rows_in("archive")) == (1, 8)
    assert ask(("raw", f"{folder}/later.parquet")) == {"success": 1}
    assert rows_in("raw") == 5
    assert not os.path.exists(f"{workdir}/processed/claims_backup")


def test_an_object_seen_twice_keeps_its_earliest_time(spark, workdir):
    landing, sink, ckpt = f"{workdir}/landing", f"{workdir}/sink", f"{workdir}/ckpt"
    rows = spark.createDataFrame([("raw", "dev/a/b/c.parquet", datetime(2024, m, 1)) for m in (5, 1)],
                                 "bucket string, key string, last_modified timestamp_ntz").coalesce(1)
    rows.write.parquet(landing)
    _run_arrivals(spark, landing, sink, ckpt, rows.schema)
    assert [r.last_modified for r in read_arrivals(spark, sink).collect()] == [datetime(2024, 1, 1)]


def test_many_files_are_one_job_and_a_damaged_one_fails_alone(spark, workdir):
    from custodia.plans.dispatch import run_requested_transforms
    folder = f"{workdir}/raw/dev/insurance/claims/2024/05/05/000000"
    spark.createDataFrame(_claims_rows(12), CLAIMS.schema).repartition(12).write.parquet(folder)
    names = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    rows = [("raw", f"dev/insurance/claims/2024/05/05/000000/{name}", "insurance", "claims", "dev") for name in names]

    def jobs(count):
        group = f"transform {count} {os.path.basename(workdir)} {len(os.listdir(workdir))}"
        spark.sparkContext.setJobGroup(group, group)
        requests = spark.createDataFrame(rows[:count], "bucket string, key string, domain string, table_name string, env string")
        states = run_requested_transforms(spark, requests, workdir, f"{workdir}/out{count}", f"{workdir}/audit{count}", max_parallel=1)
        return states, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    (few, jobs_for_few), (many, jobs_for_many) = jobs(2), jobs(len(rows))
    assert (few, many) == ({"success": 2}, {"success": len(rows)}) and jobs_for_many <= jobs_for_few + 1
    written = spark.read.parquet(f"{workdir}/out{len(rows)}/claims").count()
    with open(f"{folder}/{names[3]}", "r+b") as damaged:   # deliberately corrupted pages behind a sound footer
        damaged.seek(4)
        damaged.write(b"\xff" * 200)
    states, _ = jobs(len(rows))
    assert states == {"success": len(rows) - 1, "failed": 1}
    assert spark.read.parquet(f"{workdir}/out{len(rows)}/claims").count() == written == 12
