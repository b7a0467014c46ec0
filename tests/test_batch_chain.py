"""The batch chain on the layout this library writes: extract snapshots
(folders of part files), list and profile the zone, route, transform."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from custodia.operators.validation import route_objects, validation_report
from custodia.plans.dispatch import run_requested_transforms, snapshot_ts
from custodia.plans.extract import extract_tables
from custodia.sinks.audit_log import read_audit
from custodia.sources.zone import list_zone_files, profile_files
from tests.conftest import SMALL

RUN = datetime(2025, 6, 7, 8, 9, 10, tzinfo=timezone.utc)


def test_snapshot_ts_is_found_at_any_depth():
    assert snapshot_ts("dev/insurance/claims/2025/06/07/080910") == "2025/06/07/080910"
    assert snapshot_ts("dev/insurance/claims/2025/06/07/080910/claims.parquet") == "2025/06/07/080910"
    assert snapshot_ts("dev/claims") is None


def test_extract_profile_route_transform(spark, workdir):
    raw = f"{workdir}/raw"
    sources = {"claims": spark.read.parquet(f"{SMALL}/claim_loads.parquet"),
               "drugs": spark.read.parquet(f"{SMALL}/drug_catalog.parquet")}
    extract_tables(spark, sources, raw, f"{workdir}/manifest", f"{workdir}/audit", "dev", RUN)
    listing = list_zone_files(spark, raw, glob="*.parquet").withColumn("bucket", F.lit("raw"))
    files = listing.select("bucket", "key", F.concat(F.lit(raw + "/"), "key").alias("path"))
    profiles = profile_files(files)
    report = validation_report(profiles)
    assert report.where(~F.col("passed")).count() == 0
    routed = route_objects(profiles).withColumn("env", F.lit("dev"))
    results = run_requested_transforms(spark, routed, workdir, f"{workdir}/processed", f"{workdir}/audit", RUN)
    assert results == {"success": files.count()}
    out = spark.read.parquet(f"{workdir}/processed/claims").where("bucket = 'raw' AND ts = '2025/06/07/080910'")
    assert out.count() == sources["claims"].count()
    assert "claim_year" in out.columns
    statuses = sorted(r.status for r in read_audit(spark, f"{workdir}/audit").collect())
    assert statuses == ["success"] * (2 + files.count())   # two extracts, one transform per file
