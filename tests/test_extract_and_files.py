import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from custodia.plans.extract import extract_tables
from custodia.sources.zone import profile_files
from custodia.sinks.audit_log import read_audit
from tests.conftest import SMALL
from tests.helpers import rows_of

RUN = datetime(2025, 5, 6, 7, 8, 9, tzinfo=timezone.utc)


def test_extract_round_trip_audit_and_tags(spark, workdir):
    claims = spark.read.parquet(f"{SMALL}/claim_loads.parquet")
    drugs = spark.read.parquet(f"{SMALL}/drug_catalog.parquet")
    results = extract_tables(spark, {"claims": claims, "drugs": drugs}, f"{workdir}/raw",
                             f"{workdir}/manifest", f"{workdir}/audit", "dev", RUN)
    assert [(r[0], r[3], r[5]) for r in results] == [
        ("claims", "dev/insurance/claims/2025/05/06/070809/claims.parquet", "success"),
        ("drugs", "dev/pharma/drugs/2025/05/06/070809/drugs.parquet", "success")]
    back = spark.read.parquet(f"{workdir}/raw/dev/insurance/claims/2025/05/06/070809/claims.parquet")
    assert rows_of(back) == rows_of(claims)
    audit = {r.pipeline_name: r for r in read_audit(spark, f"{workdir}/audit").collect()}
    assert audit["rds_extract_insurance_claims"].records_extracted == claims.count()
    tags = {r.dataset: r.tags for r in spark.read.parquet(f"{workdir}/manifest").collect()}
    t = tags["dev/pharma/drugs/2025/05/06/070809/drugs.parquet"]
    assert t["classification"] == "sensitive" and t["format"] == "parquet"
    assert t["record_count"] == str(drugs.count()) and t["ingestion_ts"] == "2025-05-06"


def test_extract_stops_after_first_failure(spark, workdir):
    good = spark.read.parquet(f"{SMALL}/claim_loads.parquet")
    broken = good.select(F.col("claim_id").cast("int").alias("x"))   # fails under ANSI casts
    results = extract_tables(spark, {"claims": good, "policies": broken, "drugs": good},
                             f"{workdir}/raw", f"{workdir}/manifest", f"{workdir}/audit", "dev", RUN)
    assert [(r[0], r[4], r[5]) for r in results] == [("claims", good.count(), "success"),
                                                     ("policies", 0, "failed")]
    audit = {r.pipeline_name: r for r in read_audit(spark, f"{workdir}/audit").collect()}
    assert audit["rds_extract_insurance_policies"].status == "failed"
    assert audit["rds_extract_insurance_policies"].error_message
    assert "rds_extract_pharma_drugs" not in audit


def test_profile_files_reads_footers_and_reports_bad_files(spark, workdir):
    ok = f"{workdir}/ok"
    spark.range(5).coalesce(1).withColumn("claim_id", F.col("id").cast("string")).write.parquet(ok)
    part = [f for f in os.listdir(ok) if f.endswith(".parquet")][0]
    empty = f"{workdir}/empty.parquet"
    open(empty, "wb").close()
    corrupt = f"{workdir}/corrupt.parquet"
    with open(corrupt, "wb") as fh:
        fh.write(b"not a parquet file")   # deliberately damaged bytes for the test
    zero_rows = f"{workdir}/zero"
    spark.range(0).coalesce(1).write.parquet(zero_rows)
    zpart = [f for f in os.listdir(zero_rows) if f.endswith(".parquet")][0]
    files = spark.createDataFrame(
        [("b", "ok", f"{ok}/{part}"), ("b", "empty", empty), ("b", "corrupt", corrupt),
         ("b", "zero", f"{zero_rows}/{zpart}")], "bucket string, key string, path string")
    got = {r.key: r for r in profile_files(files, num_tasks=2).collect()}
    assert got["ok"].num_rows == 5 and got["ok"].column_names == ["id", "claim_id"]
    assert got["ok"].read_error is None and got["ok"].size_bytes > 0
    assert got["empty"].read_error == "Parquet file size is 0 bytes"
    assert got["corrupt"].read_error and got["corrupt"].num_rows is None
    assert got["zero"].num_rows == 0 and got["zero"].read_error is None
