from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from custodia.operators import summaries as s
from custodia.plans import feeds
from custodia.sinks.manifest import landing_manifest
from custodia.sources.json_feed import AE_FEED_SCHEMA, CLAIM_FEED_SCHEMA, scan_json_array
from tests.conftest import SMALL
from tests.helpers import rows_of

RUN = datetime(2024, 11, 20, 8, 30, 0, tzinfo=timezone.utc)


def test_empty_feed_summaries(spark):
    empty = spark.createDataFrame([], CLAIM_FEED_SCHEMA)
    row = s.claims_exposure(empty).first()
    assert (row.records, row.exposure, row.exposure_text) == (0, 0.0, "$0.00")
    assert s.claims_by_status(empty).count() == 0
    ev = spark.createDataFrame([], AE_FEED_SCHEMA)
    assert [(r.is_total, r.events) for r in s.events_by_severity(ev).collect()] == [(True, 0)]
    assert s.severe_event_ids(ev.withColumn("feed_file", F.lit("f")).withColumn("record_no", F.lit(0))).count() == 0


def test_exposure_text_and_null_amounts(spark):
    # Made-up claim amounts, one of them missing.
    rows = [(1234.5,), (77.25,), (910.0,), (None,)]
    df = spark.createDataFrame(rows, "amount_claimed double")
    row = s.claims_exposure(df).first()
    assert (row.records, row.exposure, row.exposure_text) == (4, 2221.75, "$2,221.75")


def test_severity_groups_are_exact(spark):
    rows = [("severe",), ("Severe",), ("severe ",), (None,), ("severe",)]
    df = spark.createDataFrame(rows, "severity string")
    got = {(r.severity, r.is_total): r.events for r in s.events_by_severity(df).collect()}
    assert got == {("severe", False): 2, ("Severe", False): 1, ("severe ", False): 1,
                   (None, False): 1, (None, True): 5}


def test_json_array_files_are_read_with_declared_schema(spark, workdir):
    path = f"{workdir}/claims.json"
    # A made-up JSON array file with one null field and one list field.
    with open(path, "w") as fh:
        fh.write('[{"event_id": "AE-1", "report_date": "2024-01-02", "severity": "severe",'
                 ' "concomitant_medications": ["a", "A", "a"], "country": null},'
                 ' {"event_id": "AE-2", "concomitant_medications": []}]')
    df = scan_json_array(spark, AE_FEED_SCHEMA, path)
    rows = {r.event_id: r for r in df.collect()}
    assert df.columns == AE_FEED_SCHEMA.fieldNames()
    assert rows["AE-1"].concomitant_medications == ["a", "A", "a"]
    assert rows["AE-2"].concomitant_medications == [] and rows["AE-2"].report_date is None


def test_ingest_round_trip_and_manifest(spark, workdir):
    feed = spark.read.parquet(f"{SMALL}/ae_feed.parquet")
    run = feeds.land_and_publish(
        spark, feed, feeds.AE_FEED, f"{workdir}/raw", f"{workdir}/processed",
        f"{workdir}/manifest", f"{workdir}/summary", feeds.ae_feed_summary,
        env="dev", run_time=RUN)
    assert run.raw_path.endswith("dev/pharma/adverse_events/2024/11/20/083000/ae_raw.json")
    assert run.processed_path.endswith("dev/pharma/adverse_events/processed/2024/11/20/083000/ae_processed.json")
    raw = spark.read.schema(feed.schema).json(run.raw_path)
    processed = spark.read.schema(feed.schema).json(run.processed_path)
    assert rows_of(raw) == rows_of(feed) == rows_of(processed)
    manifest = {r.zone: r for r in spark.read.parquet(run.manifest_path).collect()}
    assert manifest["raw"].tags == {"env": "dev", "domain": "pharma", "classification": "sensitive",
                                    "compliance": "hipaa-candidate"}
    assert manifest["processed"].tags == {"env": "dev", "domain": "pharma", "classification": "internal"}
    assert manifest["raw"].record_count == feed.count()
    summary = spark.read.parquet(run.summary_path)
    total = summary.where("measure = 'total'").first().records
    assert total == feed.count()


def test_claim_ingest_masks_nulls_as_text_none(spark):
    out = feeds.ingest_claim_feed(spark, SMALL, run_time=RUN)
    feed = spark.read.parquet(f"{SMALL}/claim_feed.parquet")
    assert out.count() == feed.count()
    assert out.where("claimant_name IS NULL OR ssn_last4 IS NULL").count() == 0
    assert out.where(F.length("ssn_last4") != 12).count() == 0


def test_landing_manifest_tags(spark):
    feed = spark.createDataFrame([("dev/insurance/claims/2024/01/02/030405/claims_raw.json",)] * 3,
                                 "feed_file string")
    rows = {r.zone: r for r in landing_manifest(feed, "insurance", "claims", "claims_raw.json",
                                                "claims_masked.json", "dev", "2024-01-02").collect()}
    assert rows["processed"].dataset == "dev/insurance/claims/processed/2024/01/02/030405/claims_masked.json"
    assert rows["raw"].record_count == 3
    assert rows["raw"].tags == {"env": "dev", "domain": "insurance", "classification": "sensitive",
                                "pii": "true", "ingestion_ts": "2024-01-02"}
    assert rows["processed"].tags == {"env": "dev", "domain": "insurance", "classification": "internal",
                                      "pii": "false", "pii_masked": "true"}


def test_a_damaged_json_file_fails_with_its_path(spark, workdir):
    path = f"{workdir}/cut.json"
    with open(path, "w") as fh:
        fh.write('[{"claim_id": "A"}, {"claim_id": "B"}, {"claim_')   # deliberately cut for the test
    with pytest.raises(Exception, match="cut.json"):
        scan_json_array(spark, CLAIM_FEED_SCHEMA, path).collect()
