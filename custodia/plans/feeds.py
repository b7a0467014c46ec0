"""JSON feed jobs: landing, publishing, conforming and summarising the claim
and adverse-event records that arrive as JSON array files.

Landing writes the records unchanged (NULL fields kept) as JSON to the raw
zone; publishing reads the landed copy back, masks the domain's personal
fields and writes JSON to the processed zone; both datasets are labelled in
the manifest table.  Output folders are named after the run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.columns import ts_path
from custodia.functions.masking import mask_columns
from custodia.operators import summaries as ops
from custodia.operators.loading import apply_defaults
from custodia.plans.common import run_time_or_now, table
from custodia.session import run_folder
from custodia.sinks.files import append_parquet, write_json
from custodia.sinks.manifest import MANIFEST_DDL, landing_manifest, tag_map, landing_tags
from custodia.specs import CLAIMS, FEED_PII


@dataclass(frozen=True)
class FeedLayout:
    """Where a feed lands: ``<env>/<domain>/<table>/<ts>/<raw_name>`` in the
    raw zone and ``<env>/<domain>/<table>/processed/<ts>/<processed_name>``
    in the processed zone."""
    domain: str
    table: str
    raw_name: str
    processed_name: str

    def raw_key(self, env: str, ts: str) -> str:
        return f"{env}/{self.domain}/{self.table}/{ts}/{self.raw_name}"

    def processed_key(self, env: str, ts: str) -> str:
        return f"{env}/{self.domain}/{self.table}/processed/{ts}/{self.processed_name}"


CLAIM_FEED = FeedLayout("insurance", "claims", "claims_raw.json", "claims_masked.json")
AE_FEED = FeedLayout("pharma", "adverse_events", "ae_raw.json", "ae_processed.json")


@dataclass
class IngestRun:
    raw_path: str
    processed_path: str
    manifest_path: str
    summary_path: str
    records: int
    published: int


def land_and_publish(spark: SparkSession, records: DataFrame, layout: FeedLayout,
                     raw_root: str, processed_root: str, manifest_path: str,
                     summary_path: str, summarise, env: str = "dev",
                     run_time: datetime | None = None, order: list[str] | None = None,
                     hash_nulls: bool = True) -> IngestRun:
    """Land ``records`` unchanged, publish a masked copy, label both in the
    manifest and write the summary of the unmasked input."""
    run_time = run_time_or_now(run_time)
    ts = ts_path(run_time)
    raw_path = f"{raw_root}/{layout.raw_key(env, ts)}"
    processed_path = f"{processed_root}/{layout.processed_key(env, ts)}"
    schema = records.schema

    rows = records.sortWithinPartitions(*order) if order else records
    landed_count = write_json(rows, raw_path)
    landed = spark.read.schema(schema).json(raw_path)

    pii = FEED_PII.get(layout.domain, ())
    masked = mask_columns(landed, pii, hash_nulls=hash_nulls)
    published_count = write_json(masked, processed_path)

    date = run_time.strftime("%Y-%m-%d")
    manifest = spark.createDataFrame(
        [(layout.raw_key(env, ts), "raw", landed_count),
         (layout.processed_key(env, ts), "processed", published_count)],
        "dataset string, zone string, record_count bigint")
    manifest = manifest.withColumn(
        "tags", F.when(F.col("zone") == "raw", tag_map(landing_tags(env, layout.domain, "raw", date)))
        .otherwise(tag_map(landing_tags(env, layout.domain, "processed", date))))
    append_parquet(manifest, manifest_path)

    summarise(landed).write.mode("errorifexists").parquet(summary_path)
    return IngestRun(raw_path, processed_path, manifest_path, summary_path,
                     landed_count, published_count)


def claim_feed_summary(records: DataFrame) -> DataFrame:
    """Record count and exposure overall, and counts per status and per
    claim type, from one grouping-sets aggregation."""
    cents = F.col("amount_claimed").try_cast("decimal(20,2)")
    agg = (records.groupingSets([[], ["status"], ["claim_type"]], "status", "claim_type")
           .agg(F.count(F.lit(1)).alias("records"), F.sum(cents).alias("exposure"),
                F.grouping_id().alias("gid")))
    return agg.select(
        F.when(F.col("gid") == 3, F.lit("total")).when(F.col("gid") == 1, F.lit("status"))
        .otherwise(F.lit("claim_type")).alias("measure"),
        F.when(F.col("gid") == 1, F.col("status")).when(F.col("gid") == 2, F.col("claim_type")).alias("value"),
        "records",
        F.when(F.col("gid") == 3, F.coalesce(F.col("exposure"), F.lit(0))).cast("double").alias("exposure"))


def ae_feed_summary(records: DataFrame) -> DataFrame:
    """Counts per severity and per drug, the total, and the severe event
    ids, as one table."""
    counts = (records.groupingSets([[], ["severity"], ["drug_name"]], "severity", "drug_name")
              .agg(F.count(F.lit(1)).alias("records"), F.grouping_id().alias("gid")))
    counts = counts.select(
        F.when(F.col("gid") == 3, F.lit("total")).when(F.col("gid") == 1, F.lit("severity"))
        .otherwise(F.lit("drug_name")).alias("measure"),
        F.when(F.col("gid") == 1, F.col("severity")).when(F.col("gid") == 2, F.col("drug_name")).alias("value"),
        "records")
    severe = ops.severe_event_ids(records).select(
        F.lit("severe_event").alias("measure"), F.col("event_id").alias("value"),
        F.lit(1).cast("bigint").alias("records"))
    return counts.unionByName(severe)


def ingest_claim_feed(spark: SparkSession, base_dir: str, env: str = "dev",
                      run_time: datetime | None = None) -> DataFrame:
    """Land the claim feed, publish it with claimant_name and ssn_last4
    masked (a NULL is hashed as the text ``None``), label both datasets and
    summarise the unmasked input.  Returns the published copy."""
    folder = run_folder(spark, "ingest_claims")
    run = land_and_publish(
        spark, table(spark, base_dir, "claim_feed"), CLAIM_FEED,
        raw_root=f"{folder}/raw", processed_root=f"{folder}/processed",
        manifest_path=f"{folder}/manifest", summary_path=f"{folder}/summary",
        summarise=claim_feed_summary, env=env, run_time=run_time,
        order=["feed_file", "record_no"])
    schema = table(spark, base_dir, "claim_feed").schema
    return spark.read.schema(schema).json(run.processed_path)


INGEST_CLAIM_FEED_SQL = """
SELECT claim_id, policy_number,
       substr(sha256(coalesce(claimant_name, 'None')), 1, 12) AS claimant_name,
       substr(sha256(coalesce(ssn_last4, 'None')), 1, 12) AS ssn_last4,
       claim_date, claim_type, amount_claimed, status, adjuster_id,
       incident_location, medical_expenses, feed_file, record_no
FROM claim_feed"""


def ingest_adverse_event_feed(spark: SparkSession, base_dir: str, env: str = "dev",
                              run_time: datetime | None = None) -> DataFrame:
    """Land the adverse-event feed, publish the processed copy (the domain
    has no personal fields, so it equals the input), label both datasets
    and summarise.  Returns the published copy."""
    folder = run_folder(spark, "ingest_adverse_events")
    run = land_and_publish(
        spark, table(spark, base_dir, "ae_feed"), AE_FEED,
        raw_root=f"{folder}/raw", processed_root=f"{folder}/processed",
        manifest_path=f"{folder}/manifest", summary_path=f"{folder}/summary",
        summarise=ae_feed_summary, env=env, run_time=run_time,
        order=["feed_file", "record_no"])
    schema = table(spark, base_dir, "ae_feed").schema
    return spark.read.schema(schema).json(run.processed_path)


INGEST_ADVERSE_EVENT_FEED_SQL = "SELECT * FROM ae_feed"


def conform_claim_feed(spark: SparkSession, base_dir: str,
                       run_time: datetime | None = None) -> DataFrame:
    """Claim feed records under the claims table's declared types, omitted
    columns filled with their defaults (created_at and updated_at: the run
    time; amount_approved: NULL)."""
    feed = table(spark, base_dir, "claim_feed")
    return apply_defaults(feed, CLAIMS, run_time_or_now(run_time), keep=["feed_file", "record_no"])


CONFORM_CLAIM_FEED_SQL_TEMPLATE = """
SELECT claim_id, policy_number, claimant_name, ssn_last4,
       CASE WHEN regexp_full_match(claim_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END AS claim_date,
       claim_type,
       TRY_CAST(amount_claimed AS DECIMAL(12,2)) AS amount_claimed,
       CAST(NULL AS DECIMAL(12,2)) AS amount_approved,
       status, adjuster_id, incident_location,
       TRY_CAST(medical_expenses AS DECIMAL(12,2)) AS medical_expenses,
       TIMESTAMP '{run_time}' AS created_at, TIMESTAMP '{run_time}' AS updated_at,
       feed_file, record_no
FROM claim_feed"""


def claims_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and total claimed amount over the claim feed."""
    return ops.claims_exposure(table(spark, base_dir, "claim_feed"))


CLAIMS_EXPOSURE_SQL = """
WITH t AS (SELECT count(*) AS records,
                  coalesce(sum(CAST(amount_claimed AS DECIMAL(20,2))), 0) AS total
           FROM claim_feed)
SELECT records, CAST(total AS DOUBLE) AS exposure,
       '$' || format('{:,.2f}', total) AS exposure_text
FROM t"""


def claims_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim feed records per exact status."""
    return ops.claims_by_status(table(spark, base_dir, "claim_feed"))


CLAIMS_BY_STATUS_SQL = "SELECT status, count(*) AS records FROM claim_feed GROUP BY status"


def claims_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim feed records per exact claim type."""
    return ops.claims_by_type(table(spark, base_dir, "claim_feed"))


CLAIMS_BY_TYPE_SQL = "SELECT claim_type, count(*) AS records FROM claim_feed GROUP BY claim_type"


def events_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverse-event feed records per exact severity, plus the total."""
    return ops.events_by_severity(table(spark, base_dir, "ae_feed"))


EVENTS_BY_SEVERITY_SQL = """
SELECT severity, false AS is_total, count(*) AS events FROM ae_feed GROUP BY severity
UNION ALL
SELECT NULL, true, count(*) FROM ae_feed"""


def events_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverse-event feed records per exact drug name."""
    return ops.events_by_drug(table(spark, base_dir, "ae_feed"))


EVENTS_BY_DRUG_SQL = "SELECT drug_name, count(*) AS events FROM ae_feed GROUP BY drug_name"


def severe_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records whose severity is exactly 'severe'."""
    return ops.severe_event_ids(table(spark, base_dir, "ae_feed"))


SEVERE_EVENT_IDS_SQL = "SELECT event_id, feed_file, record_no FROM ae_feed WHERE severity = 'severe'"


def dataset_manifest(spark: SparkSession, base_dir: str, env: str = "dev",
                     run_date: str | None = None) -> DataFrame:
    """Manifest rows for every landed feed file and its processed copy,
    appended to the manifest table and returned."""
    date = run_date or run_time_or_now(None).strftime("%Y-%m-%d")
    claims = landing_manifest(table(spark, base_dir, "claim_feed"), "insurance", "claims",
                              CLAIM_FEED.raw_name, CLAIM_FEED.processed_name, env, date)
    events = landing_manifest(table(spark, base_dir, "ae_feed"), "pharma", "adverse_events",
                              AE_FEED.raw_name, AE_FEED.processed_name, env, date)
    path = run_folder(spark, "manifest") + "/manifest"
    append_parquet(claims.unionByName(events), path)
    return spark.read.schema(MANIFEST_DDL).parquet(path)


# DuckDB SQL of the manifest for env 'dev' on today's UTC date.
DATASET_MANIFEST_SQL = """
WITH today AS (SELECT strftime(CAST(now() AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS d),
claims AS (SELECT feed_file, count(*) AS n FROM claim_feed GROUP BY feed_file),
events AS (SELECT feed_file, count(*) AS n FROM ae_feed GROUP BY feed_file)
SELECT feed_file AS dataset, 'raw' AS zone, n AS record_count,
       MAP {'env': 'dev', 'domain': 'insurance', 'classification': 'sensitive', 'pii': 'true',
            'ingestion_ts': (SELECT d FROM today)} AS tags
FROM claims
UNION ALL
SELECT replace(replace(feed_file, '/claims_raw.json', '/claims_masked.json'), '/claims/', '/claims/processed/'),
       'processed', n,
       MAP {'env': 'dev', 'domain': 'insurance', 'classification': 'internal', 'pii': 'false',
            'pii_masked': 'true'}
FROM claims
UNION ALL
SELECT feed_file, 'raw', n,
       MAP {'env': 'dev', 'domain': 'pharma', 'classification': 'sensitive',
            'compliance': 'hipaa-candidate'}
FROM events
UNION ALL
SELECT replace(replace(feed_file, '/ae_raw.json', '/ae_processed.json'), '/adverse_events/', '/adverse_events/processed/'),
       'processed', n,
       MAP {'env': 'dev', 'domain': 'pharma', 'classification': 'internal'}
FROM events"""
