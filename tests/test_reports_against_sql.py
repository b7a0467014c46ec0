"""Every report that SQL can state is compared with its DuckDB SQL, on the
small scale tables and on the odd tables (NULLs, repeats, repeated keys)."""

from datetime import datetime, timezone

import pytest

from custodia.functions.columns import iso_run_time, ts_path
from custodia.plans import audit, claims, dispatch, events, extract, feeds, loads, monitoring, reprocess, transforms, zone
from custodia.streaming import alerts
from tests.conftest import ODD, SMALL, duck_over
from tests.helpers import assert_same

RUN_TIME = datetime(2025, 3, 4, 5, 6, 7, 890123, tzinfo=timezone.utc)

CASES = [
    (audit.recent_runs, audit.RECENT_RUNS_SQL),
    (audit.latest_activity, audit.LATEST_ACTIVITY_SQL),
    (audit.run_outcomes, audit.RUN_OUTCOMES_SQL),
    (audit.run_failure_summary, audit.RUN_FAILURE_SUMMARY_SQL),
    (audit.dispatch_duplicates, audit.DISPATCH_DUPLICATES_SQL),
    (claims.claims_latest_version, claims.CLAIMS_LATEST_VERSION_SQL),
    (claims.high_value_claims, claims.HIGH_VALUE_CLAIMS_SQL),
    (claims.claims_outside_policy_period, claims.CLAIMS_OUTSIDE_POLICY_PERIOD_SQL),
    (claims.orphan_claims, claims.ORPHAN_CLAIMS_SQL),
    (claims.policy_type_exposure, claims.POLICY_TYPE_EXPOSURE_SQL),
    (claims.claim_status_mismatches, claims.CLAIM_STATUS_MISMATCHES_SQL),
    (claims.duplicate_load_rows, claims.DUPLICATE_LOAD_ROWS_SQL),
    (claims.policy_claim_counts, claims.POLICY_CLAIM_COUNTS_SQL),
    (claims.claims_status_exposure, claims.CLAIMS_STATUS_EXPOSURE_SQL),
    (claims.claims_monthly_exposure, claims.CLAIMS_MONTHLY_EXPOSURE_SQL),
    (events.events_by_drug_severity, events.EVENTS_BY_DRUG_SEVERITY_SQL),
    (events.events_monthly_by_severity, events.EVENTS_MONTHLY_BY_SEVERITY_SQL),
    (events.severe_ongoing_events, events.SEVERE_ONGOING_EVENTS_SQL),
    (events.events_by_drug_class, events.EVENTS_BY_DRUG_CLASS_SQL),
    (events.events_unknown_ndc, events.EVENTS_UNKNOWN_NDC_SQL),
    (events.top_drugs_by_severe_events, events.TOP_DRUGS_BY_SEVERE_EVENTS_SQL),
    (claims.claims_history, claims.CLAIMS_HISTORY_SQL),
    (claims.claims_with_policy_at_filing, claims.CLAIMS_WITH_POLICY_AT_FILING_SQL),
    (claims.estimate_claim_reserves, claims.ESTIMATE_CLAIM_RESERVES_SQL),
    (events.link_duplicate_reports, events.LINK_DUPLICATE_REPORTS_SQL),
    (alerts.stream_severe_event_alerts, alerts.STREAM_SEVERE_EVENT_ALERTS_SQL),
    (extract.extract_changes, extract.EXTRACT_CHANGES_SQL),
    (zone.reconcile_zone_listing, zone.RECONCILE_ZONE_LISTING_SQL),
    (events.events_by_country, events.EVENTS_BY_COUNTRY_SQL),
    (events.drug_event_disproportionality, events.DRUG_EVENT_DISPROPORTIONALITY_SQL),
    (events.events_by_comedication, events.EVENTS_BY_COMEDICATION_SQL),
    (feeds.ingest_claim_feed, feeds.INGEST_CLAIM_FEED_SQL),
    (feeds.ingest_adverse_event_feed, feeds.INGEST_ADVERSE_EVENT_FEED_SQL),
    (feeds.claims_exposure, feeds.CLAIMS_EXPOSURE_SQL),
    (feeds.claims_by_status, feeds.CLAIMS_BY_STATUS_SQL),
    (feeds.claims_by_type, feeds.CLAIMS_BY_TYPE_SQL),
    (feeds.events_by_severity, feeds.EVENTS_BY_SEVERITY_SQL),
    (feeds.events_by_drug, feeds.EVENTS_BY_DRUG_SQL),
    (feeds.severe_event_ids, feeds.SEVERE_EVENT_IDS_SQL),
    (feeds.dataset_manifest, feeds.DATASET_MANIFEST_SQL),
    (loads.load_claims_if_absent, loads.LOAD_CLAIMS_IF_ABSENT_SQL),
    (loads.load_policies_if_absent, loads.LOAD_POLICIES_IF_ABSENT_SQL),
    (loads.load_adverse_events_if_absent, loads.LOAD_ADVERSE_EVENTS_IF_ABSENT_SQL),
    (loads.load_drugs_if_absent, loads.LOAD_DRUGS_IF_ABSENT_SQL),
    (loads.claim_constraint_violations, loads.CLAIM_CONSTRAINT_VIOLATIONS_SQL),
    (loads.policy_constraint_violations, loads.POLICY_CONSTRAINT_VIOLATIONS_SQL),
    (loads.adverse_event_constraint_violations, loads.ADVERSE_EVENT_CONSTRAINT_VIOLATIONS_SQL),
    (loads.drug_constraint_violations, loads.DRUG_CONSTRAINT_VIOLATIONS_SQL),
    (loads.table_row_counts, loads.TABLE_ROW_COUNTS_SQL),
    (transforms.transform_row_counts, transforms.TRANSFORM_ROW_COUNTS_SQL),
    (zone.validate_raw_objects, zone.VALIDATE_RAW_OBJECTS_SQL),
    (zone.validation_failures_by_table, zone.VALIDATION_FAILURES_BY_TABLE_SQL),
    (zone.release_batches, zone.RELEASE_BATCHES_SQL),
    (zone.route_objects, zone.ROUTE_OBJECTS_SQL),
    (zone.unrouted_objects, zone.UNROUTED_OBJECTS_SQL),
    (zone.select_parquet_arrivals, zone.SELECT_PARQUET_ARRIVALS_SQL),
    (zone.parse_object_keys, zone.PARSE_OBJECT_KEYS_SQL),
    (zone.zone_inventory, zone.ZONE_INVENTORY_SQL),
    (zone.latest_snapshots, zone.LATEST_SNAPSHOTS_SQL),
    (dispatch.dispatch_validated_objects, zone.DISPATCH_VALIDATED_OBJECTS_SQL),
    (monitoring.load_batch_quality, monitoring.LOAD_BATCH_QUALITY_SQL),
    (monitoring.late_claim_versions, monitoring.LATE_CLAIM_VERSIONS_SQL),
    (monitoring.undispatched_objects, monitoring.UNDISPATCHED_OBJECTS_SQL),
    (monitoring.claims_approval_ratio, monitoring.CLAIMS_APPROVAL_RATIO_SQL),
    (monitoring.snapshot_release_latency, monitoring.SNAPSHOT_RELEASE_LATENCY_SQL),
    (monitoring.conform_claim_feed_rejects, monitoring.CONFORM_CLAIM_FEED_REJECTS_SQL),
    (monitoring.drug_status_changes, monitoring.DRUG_STATUS_CHANGES_SQL),
    (monitoring.policy_renewal_gaps, monitoring.POLICY_RENEWAL_GAPS_SQL),
    (monitoring.claims_per_adjuster, monitoring.CLAIMS_PER_ADJUSTER_SQL),
    (monitoring.load_batch_impact, monitoring.LOAD_BATCH_IMPACT_SQL),
    (monitoring.policy_claim_coverage, monitoring.POLICY_CLAIM_COVERAGE_SQL),
    (monitoring.feed_load_gaps, monitoring.FEED_LOAD_GAPS_SQL),
    (monitoring.event_feed_gaps, monitoring.EVENT_FEED_GAPS_SQL),
]


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), duck_over(base), sql)


TEMPLATED = [
    (transforms.transform_claims, transforms.TRANSFORM_CLAIMS_SQL_TEMPLATE),
    (transforms.transform_policies, transforms.TRANSFORM_POLICIES_SQL_TEMPLATE),
    (transforms.transform_adverse_events, transforms.TRANSFORM_ADVERSE_EVENTS_SQL_TEMPLATE),
    (transforms.transform_drugs, transforms.TRANSFORM_DRUGS_SQL_TEMPLATE),
]


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,template", TEMPLATED, ids=[c[0].__name__ for c in TEMPLATED])
def test_transform_matches_sql(spark, base, job, template):
    df = job(spark, base, run_time=RUN_TIME)
    assert_same(df, duck_over(base), template.format(processed_at=iso_run_time(RUN_TIME)))


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_conform_claim_feed_matches_sql(spark, base):
    df = feeds.conform_claim_feed(spark, base, run_time=RUN_TIME)
    sql = feeds.CONFORM_CLAIM_FEED_SQL_TEMPLATE.format(
        run_time=RUN_TIME.replace(tzinfo=None).isoformat(sep=" "))
    assert_same(df, duck_over(base), sql)


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_load_claim_feed_matches_sql_and_inserts_once(spark, base, workdir):
    df = loads.load_claim_feed(spark, base, run_time=RUN_TIME, root=workdir)
    conformed = feeds.CONFORM_CLAIM_FEED_SQL_TEMPLATE.format(
        run_time=RUN_TIME.replace(tzinfo=None).isoformat(sep=" "))
    assert_same(df, duck_over(base), loads.LOAD_CLAIM_FEED_SQL_TEMPLATE.format(conformed=conformed))
    assert loads.load_claim_feed(spark, base, root=workdir).count() == 0


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_processed_output_paths_matches_sql(spark, base):
    df = zone.processed_output_paths(spark, base, env="dev", run_time=RUN_TIME)
    sql = zone.PROCESSED_OUTPUT_PATHS_SQL_TEMPLATE.format(env="dev", ts=ts_path(RUN_TIME))
    assert_same(df, duck_over(base), sql)


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_reprocess_selection_matches_sql(spark, base):
    df = reprocess.reprocess_snapshots(spark, base, env="dev", run_time=RUN_TIME)
    sql = reprocess.REPROCESS_SNAPSHOTS_SQL_TEMPLATE.format(env="dev", bucket=zone.RAW_BUCKET,
                                                            ts=ts_path(RUN_TIME))
    assert_same(df, duck_over(base), sql)
