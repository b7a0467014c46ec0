from custodia.__main__ import jobs, main
from tests.conftest import SMALL


def test_jobs_are_discovered():
    found = jobs()
    for name in ("claims_status_exposure", "validate_raw_objects", "transform_claims",
                 "ingest_claim_feed", "recent_runs", "load_batch_quality"):
        assert name in found


def test_run_writes_the_result(spark, workdir):
    assert main(["run", "claims_by_status", SMALL, "--output", f"{workdir}/out"]) == 0
    out = spark.read.parquet(f"{workdir}/out")
    assert out.columns == ["status", "records"]
    assert sum(r.records for r in out.collect()) == spark.read.parquet(f"{SMALL}/claim_feed.parquet").count()
