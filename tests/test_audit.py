from datetime import datetime

from custodia.operators import audit as a

SCHEMA = ("run_id bigint, pipeline_name string, source_table string, status string, "
          "started_at timestamp_ntz, completed_at timestamp_ntz, error_message string")
T = datetime(2024, 1, 1, 10, 0, 0, 123456)


def test_recent_runs_ties_and_short_errors(spark):
    long_error = "e" * 80
    rows = [(1, "job", "s", "failed", T, T, long_error), (2, "job", "s", "success", T, T, None),
            (3, "job", "s", "success", datetime(2023, 1, 1), None, None),
            (4, "job", "s", "success", datetime(2022, 1, 1), None, None),
            (5, "other", "s", "triggered", T, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.pipeline_name, r.rank, r.run_id) for r in a.recent_runs(df).orderBy("pipeline_name", "rank").collect()]
    assert got == [("job", 1, 1), ("job", 2, 2), ("job", 3, 3), ("other", 1, 5)]
    first = a.recent_runs(df).where("run_id = 1").first()
    assert first.error_60 == "e" * 60 and first.started_second == datetime(2024, 1, 1, 10, 0, 0)


def test_latest_activity_failure_summary_and_outcomes(spark):
    rows = [(1, "job", "s", "failed", T, T, "boom"), (2, "job", "s", "failed", T, T, "bang"),
            (3, "job", "s", "triggered", T, None, None), (4, "idle", "s", None, T, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    la = {r.pipeline_name: r for r in a.latest_activity(df).collect()}
    assert set(la) == {"job"} and la["job"].run_id == 2
    fs = {r.pipeline_name: r for r in a.run_failure_summary(df).collect()}
    assert (fs["job"].runs, fs["job"].failed, fs["job"].last_error) == (3, 2, "bang")
    assert fs["idle"].last_failed_at is None and fs["idle"].failed == 0
    out = {r.run_id: r for r in a.run_outcomes(df).collect()}
    assert out[1].ended and not out[3].ended and not out[4].ended
    assert out[3].error == "No error message"
    chosen = a.run_outcomes(df, [1, 3])
    assert sorted(r.run_id for r in chosen.collect()) == [1, 3]
    assert a.all_ended(chosen).first().all_ended is False


def test_dispatch_duplicates(spark):
    rows = [(1, "glue_trigger_x", "s3://b/k", "triggered", T, T, None),
            (2, "glue_trigger_x", "s3://b/k", "triggered", datetime(2025, 1, 1), T, None),
            (3, "glue_trigger_x", "s3://b/j", "triggered", T, T, None),
            (4, "glue_trigger_x", "s3://b/j", "failed", T, T, None)]
    out = a.dispatch_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.source_table, r.dispatches) for r in out] == [("s3://b/k", 2)]


def test_truncation_does_not_depend_on_the_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York (clocks jump to 03:00).
    gap = datetime(2024, 3, 10, 2, 30, 15, 500000)
    df = spark.createDataFrame([(1, "job", "s", "success", gap, gap, None)], SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = a.recent_runs(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.started_second == datetime(2024, 3, 10, 2, 30, 15)
