"""Alerts raised in parts, cases of duplicate reports, and extracts of changes that fail."""

import datetime as dt

from pyspark.sql import functions as F

from custodia.operators.events import link_duplicate_reports
from custodia.plans import extract
from custodia.sinks.audit_log import read_audit
from custodia.streaming import alerts
from tests.conftest import ODD, duck_over
from tests.helpers import assert_same


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, workdir):
    reports = spark.read.parquet(f"{ODD}/ae_reports.parquet")
    newest_first = [F.col("loaded_at") > F.lit("2024-06-01"), F.col("loaded_at") <= F.lit("2024-06-01")]
    for part in newest_first + newest_first[:1]:  # the last slice repeats the first one
        reports.where(part).repartition(2).write.mode("append").parquet(f"{workdir}/landing")
        stream = spark.readStream.schema(reports.schema).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/landing")
        alerts.start_alerts(stream, f"{workdir}/out").awaitTermination()
    assert_same(alerts.read_alerts(spark, f"{workdir}/out"), duck_over(ODD), alerts.STREAM_SEVERE_EVENT_ALERTS_SQL)


def test_no_severe_event_gives_no_alert(spark, workdir):
    spark.read.parquet(f"{ODD}/ae_reports.parquet").limit(0).write.parquet(f"{workdir}/ae_reports.parquet")
    assert alerts.stream_severe_event_alerts(spark, workdir, root=f"{workdir}/out").count() == 0


def test_cases_link_events_through_others(spark):
    day = lambda n: dt.date(2024, 2, 27) + dt.timedelta(n)
    rows = [("c", day(0), "A", "x", 1), ("b", day(1), " a ", "x", 1), ("a", day(2), "A", "X ", 1), ("d", day(4), "A", "x", 1),
            ("e", day(4), "A", "x", 1), ("f", day(4), "A", None, 1), ("g", None, "A", "x", 1), ("h", day(1), "B", "x", 1),
            ("i", day(0), "B", "x", 1), ("i", day(9), "B", "x", 2), ("h", day(1), "B", "x", 1)]
    reports = spark.createDataFrame(
        [(*r[:4], "18-44", "F", r[4], 0) for r in rows], "event_id string, report_date date, drug_name string, "
        "adverse_event_type string, patient_age_group string, patient_gender string, load_id bigint, line_no int")
    cases = {days: {(r.event_id, r.case_id, r.case_events) for r in link_duplicate_reports(reports, days).collect()} for days in (0, 1, 2)}
    assert cases[0] == {("d", "d", 2), ("e", "d", 2)}
    assert cases[1] == cases[0] | {(e, "a", 3) for e in "abc"}
    assert cases[2] == {(e, "a", 5) for e in "abcde"}


def test_a_failed_extract_of_changes_is_made_up_for_later(spark, workdir, monkeypatch):
    audit = spark.createDataFrame([("rds_extract_pharma_drugs", "success", dt.datetime(2024, 1, 1)),
                                   ("rds_extract_pharma_drugs", "failed", dt.datetime(2025, 1, 1)),
                                   ("rds_extract_pharma_drugs", "success", dt.datetime(2023, 1, 1))],
                                  "pipeline_name string, status string, started_at timestamp_ntz")
    assert extract.last_extracts(audit) == {"drugs": dt.datetime(2024, 1, 1)}
    write = extract.write_raw_snapshot

    def fail_for_policies(df, path):
        if "/policies/" in path:
            raise OSError("no space left")
        return write(df, path)

    monkeypatch.setattr(extract, "write_raw_snapshot", fail_for_policies)
    rows = extract.extract_changes(spark, ODD, root=workdir)
    assert {r.table_name for r in rows.select("table_name").distinct().collect()} >= {"claims", "adverse_events"}
    runs = {r.pipeline_name: (r.status, r.records_extracted) for r in read_audit(spark, f"{workdir}/audit").collect()}
    assert len(runs) == 4 and runs["rds_extract_insurance_policies"] == ("failed", 0)
