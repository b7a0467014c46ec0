from custodia.operators import validation as v

PROFILE = ("bucket string, key string, size_bytes bigint, num_rows bigint, "
           "column_names array<string>, read_error string")
CLAIM_COLS = ["claim_id", "policy_number", "claimant_name", "claim_date", "claim_type",
              "amount_claimed", "status"]
DRUG_COLS = ["ndc_code", "drug_name", "manufacturer", "drug_class"]


def _profiles(spark, rows):
    return spark.createDataFrame(rows, PROFILE)


def test_verdicts(spark):
    rows = [
        ("b", "dev/insurance/claims/2024/01/01/000000/claims.parquet", 1075, 5, CLAIM_COLS, None),
        ("b", "dev/insurance/claims/2024/01/02/000000/claims.parquet", 10, 0, CLAIM_COLS, None),
        ("b", "dev/insurance/claims/2024/01/03/000000/claims.parquet", 10, 0, ["claim_id", "STATUS"], None),
        ("b", "dev/pharma/drugs/2024/01/01/000000/drugs.parquet", 0, None, None, "Parquet file size is 0 bytes"),
        ("b", "dev/pharma/other/2024/01/01/000000/other.parquet", 10, 1, ["x"], None),
        ("b", "dev/pharma/drugs/2024/01/01/000000/drugs.json", 10, None, None, None),
        ("b", "dev/pharma/drugs/2024/01/01/000000/drugs.PARQUET", 10, 1, DRUG_COLS, None),
        ("b", "dev/x.parquet", 10, 1, [], None),
    ]
    out = {r.key: r for r in v.validation_report(_profiles(spark, rows)).collect()}
    assert len(out) == 6   # .json and .PARQUET are not Parquet keys
    ok = out["dev/insurance/claims/2024/01/01/000000/claims.parquet"]
    assert ok.passed and ok.errors == [] and ok.file_size_kb == 1.05 and ok.table_name == "claims"
    empty = out["dev/insurance/claims/2024/01/02/000000/claims.parquet"]
    assert empty.errors == ["Row count 0 below minimum 1"] and not empty.passed
    both = out["dev/insurance/claims/2024/01/03/000000/claims.parquet"]
    assert both.errors == ["Row count 0 below minimum 1",
                           "Missing required columns: ['policy_number', 'claimant_name', "
                           "'claim_date', 'claim_type', 'amount_claimed', 'status']"]
    bad = out["dev/pharma/drugs/2024/01/01/000000/drugs.parquet"]
    assert bad.errors == ["Parquet file size is 0 bytes"] and bad.row_count is None
    assert bad.file_size_kb is None and bad.columns is None
    assert out["dev/pharma/other/2024/01/01/000000/other.parquet"].passed   # no contract
    short = out["dev/x.parquet"]
    assert short.table_name == "unknown" and short.passed


def test_release_route_and_failure_counts(spark):
    rows = [
        ("b", "dev/insurance/claims/2024/01/01/000000/part-0.parquet", 10, 3, CLAIM_COLS, None),
        ("b", "dev/insurance/claims/2024/01/01/000000/part-1.parquet", 10, 0, CLAIM_COLS, None),
        ("b", "dev/pharma/drugs/2024/01/01/000000/drugs.parquet", 10, 2, DRUG_COLS, None),
        ("b", "dev/finance/drugs/2024/01/01/000000/drugs.parquet", 10, 2, DRUG_COLS, None),
        ("b", "dev/pharma/drugs/2024/02/01/000000/_SUCCESS", 0, None, None, None),
    ]
    p = _profiles(spark, rows)
    batches = {r.batch_key: r for r in v.release_batches(p).collect()}
    assert batches["dev/insurance/claims/2024/01/01/000000"].failed_files == 1
    assert not batches["dev/insurance/claims/2024/01/01/000000"].released
    assert batches["dev/pharma/drugs/2024/01/01/000000"].released
    assert "dev/pharma/drugs/2024/02/01/000000" not in batches      # only non-Parquet files
    routed = {r.key: r for r in v.route_objects(p).collect()}
    assert set(routed) == {"dev/pharma/drugs/2024/01/01/000000/drugs.parquet",
                           "dev/insurance/claims/2024/01/01/000000/part-0.parquet"}
    assert routed["dev/pharma/drugs/2024/01/01/000000/drugs.parquet"].pipeline_name == "glue_trigger_pharma_drugs"
    assert [r.domain for r in v.unrouted_objects(p).collect()] == ["finance"]
    fails = {r.table_name: r for r in v.failures_by_table(p).collect()}
    assert (fails["claims"].files, fails["claims"].too_few_rows, fails["claims"].failed) == (2, 1, 1)


NOTICE = ("notice_id bigint, received_at timestamp_ntz, "
          "records array<struct<s3:struct<bucket:struct<name:string>, object:struct<key:string, size:bigint>>>>")


def rec(key, bucket="b"):
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": 1}}}


def test_gate_blocks_a_notice_with_one_failing_file(spark):
    import datetime
    t = datetime.datetime(2024, 1, 1)
    good = "dev/pharma/drugs/2024/01/01/000000/drugs.parquet"
    bad = "dev/insurance/claims/2024/01/01/000000/claims.parquet"
    profiles = _profiles(spark, [("b", good, 10, 2, DRUG_COLS, None), ("b", bad, 10, 0, CLAIM_COLS, None)])
    notices = spark.createDataFrame([
        (1, t, [rec(good)]),
        (2, t, [rec(good), rec(bad)]),                       # one of two fails
        (3, t, [rec("dev/pharma/drugs/2024/01/01/000000/drugs.json")]),   # no Parquet file
        (4, t, None), (5, t, []),                            # no records
        (1, t, [rec(good)]),                                 # delivered twice
        (6, t, [rec(good.upper())]),                         # unknown object
        (7, t, [rec("tst/pharma/drugs/2024/01/01/000000/drugs.parquet")]),
    ], NOTICE)
    arrivals = v.select_arrivals(notices, "dev")
    assert sorted(r.notice_id for r in arrivals.collect()) == [1, 2, 2]
    rows = v.dispatch_rows(v.gate_notices(arrivals, profiles)).collect()
    assert [(r.notice_id, r.source_table, r.status) for r in rows] == [
        (1, f"s3://b/{good}", "triggered")]
