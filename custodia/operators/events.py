"""Analytics over current adverse-event versions and the drug catalog.

Reports that look drugs up in the catalog first aggregate the events per
product code (one drug may carry a large share of all reports), so the join
to the catalog sees one row per code instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.columns import normalize_lower, normalize_upper
from custodia.operators.versions import current_drugs, current_events


def events_by_drug_severity(ae_reports: DataFrame) -> DataFrame:
    """Current events per drug name (trimmed, upper case) and severity
    (trimmed, lower case); NULL is its own group."""
    cur = current_events(ae_reports, ["event_id", "drug_name", "severity"])
    return (cur.groupBy(normalize_upper("drug_name", trim=True).alias("drug_name"),
                        normalize_lower("severity", trim=True).alias("severity"))
            .agg(F.count(F.lit(1)).alias("events")))


def events_monthly_by_severity(ae_reports: DataFrame) -> DataFrame:
    """Current events per report year, month and normalised severity."""
    cur = current_events(ae_reports, ["event_id", "report_date", "severity"])
    return (cur.groupBy(F.year("report_date").alias("report_year"),
                        F.month("report_date").alias("report_month"),
                        normalize_lower("severity", trim=True).alias("severity"))
            .agg(F.count(F.lit(1)).alias("events")))


def severe_ongoing_events(ae_reports: DataFrame) -> DataFrame:
    """Current events whose severity is exactly ``severe`` and outcome
    exactly ``ongoing``."""
    cols = ["event_id", "report_date", "drug_name", "ndc_code", "country", "severity", "outcome"]
    cur = current_events(ae_reports, cols)
    return (cur.where((F.col("severity") == F.lit("severe")) & (F.col("outcome") == F.lit("ongoing")))
            .select("event_id", "report_date", "drug_name", "ndc_code", "country"))


def events_by_drug_class(ae_reports: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Current events and severe events per catalog drug class (trimmed,
    lower case; NULL when the code is NULL or unknown)."""
    cur = current_events(ae_reports, ["event_id", "ndc_code", "severity"])
    per_code = (cur.groupBy("ndc_code")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(normalize_lower("severity", trim=True) == F.lit("severe")).alias("severe")))
    classes = (current_drugs(drug_catalog, ["ndc_code", "drug_class"])
               .select("ndc_code", normalize_lower("drug_class", trim=True).alias("drug_class")))
    return (per_code.join(classes, on="ndc_code", how="left")
            .groupBy("drug_class")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.sum("severe").cast("bigint").alias("severe")))


def events_unknown_ndc(ae_reports: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Current events whose product code is NULL (``missing``) or not in the
    catalog (``unknown``).  The catalog side is reduced to distinct codes, so
    the join meets one row per code; a hot code on the event side is split by
    adaptive execution, or the code set is broadcast when its measured size
    allows."""
    cur = current_events(ae_reports, ["event_id", "ndc_code", "drug_name"])
    known = (drug_catalog.select("ndc_code").where(F.col("ndc_code").isNotNull()).distinct()
             .withColumn("_known", F.lit(True)))
    reason = (F.when(F.col("ndc_code").isNull(), F.lit("missing"))
              .when(F.col("_known").isNull(), F.lit("unknown")))
    return (cur.join(known, on="ndc_code", how="left")
            .select("event_id", "ndc_code", "drug_name", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def top_drugs_by_severe_events(ae_reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` normalised drug names with the most current severe events,
    ties by name (binary order), ranked 1 to ``k``."""
    cur = current_events(ae_reports, ["event_id", "drug_name", "severity"])
    counts = (cur.where(normalize_lower("severity", trim=True) == F.lit("severe"))
              .select(normalize_upper("drug_name", trim=True).alias("drug_name"))
              .where(F.col("drug_name").isNotNull())
              .groupBy("drug_name").agg(F.count(F.lit(1)).alias("severe_events")))
    # A global top-k: each partition keeps its own k best, one task merges.
    top = counts.orderBy(F.desc("severe_events"), F.asc("drug_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("severe_events"), F.asc("drug_name")))
    return top.select(rank.alias("rank"), "drug_name", "severe_events")


def events_by_country(ae_reports: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Current events per country code.  Spellings are compared trimmed and in
    upper case; of several codes for a spelling the first counts, and a country
    without a known spelling stands as it is.  Events are counted per spelling
    before the look-up, so the join sees one row per spelling."""
    counted = (current_events(ae_reports, ["event_id", "country"])
               .groupBy(normalize_upper("country", trim=True).alias("spelling"))
               .agg(F.count(F.lit(1)).alias("events")))
    codes = (country_codes.groupBy(normalize_upper("spelling", trim=True).alias("spelling"))
             .agg(F.min("country_code").alias("country_code")))
    return (counted.join(codes, "spelling", "left")
            .groupBy(F.coalesce("country_code", "spelling").alias("country"))
            .agg(F.sum("events").alias("events")))


def drug_event_disproportionality(ae_reports: DataFrame) -> DataFrame:
    """Proportional reporting ratio of each drug and kind of event: the share of
    that kind among the drug's events over its share among all other drugs'.
    It is NULL where no other drug has such an event.  Totals are taken over
    the counted pairs, never over single events."""
    cols = ["event_id", "drug_name", "adverse_event_type"]
    pairs = (current_events(ae_reports, cols).dropna(subset=cols[1:])
             .groupBy(normalize_upper("drug_name", trim=True).alias("drug_name"),
                      normalize_lower("adverse_event_type", trim=True).alias("adverse_event_type"))
             .agg(F.count(F.lit(1)).alias("events")))
    drugs = pairs.groupBy("drug_name").agg(F.sum("events").alias("drug_events"))
    types = pairs.groupBy("adverse_event_type").agg(F.sum("events").alias("type_events"))
    total = pairs.agg(F.sum("events").alias("all_events")).scalar()
    elsewhere = F.col("type_events") - F.col("events")
    ratio = ((F.col("events") / F.col("drug_events"))
             / (elsewhere / (F.col("all_events") - F.col("drug_events"))))
    return (pairs.join(drugs, "drug_name").join(types, "adverse_event_type")
            .select("drug_name", "adverse_event_type", "events", "drug_events", "type_events",
                    total.alias("all_events"))
            .withColumn("prr", F.when(elsewhere > 0, ratio)))


def events_by_comedication(ae_feed: DataFrame) -> DataFrame:
    """Distinct events, and severe ones, per drug and medicine taken with it.
    Each event is first reduced to one row per pair, so repeats count once."""
    taken = (ae_feed.select("event_id", "severity",
                            normalize_upper("drug_name", trim=True).alias("drug_name"),
                            F.explode("concomitant_medications").alias("medication"))
             .withColumn("medication", normalize_upper("medication", trim=True))
             .dropna(subset=["drug_name", "medication"]))
    severe = F.coalesce(F.col("severity") == "severe", F.lit(False))
    return (taken.groupBy("drug_name", "medication", "event_id").agg(F.max(severe).alias("severe"))
            .groupBy("drug_name", "medication")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("severe").alias("severe_events")))


def link_duplicate_reports(ae_reports: DataFrame, days: int = 1) -> DataFrame:
    """Cases of events that agree in drug, kind of event, age group and gender and were reported
    at most ``days`` apart, directly or through others.

    Events are first counted per day.  Cases are runs of these days, so what is sorted per group
    is bounded by the calendar, also where one drug has most of the events.
    """
    alike = ["drug_name", "adverse_event_type", "patient_age_group", "patient_gender"]
    events = (current_events(ae_reports, ["event_id", "report_date", *alike])
              .select("event_id", "report_date", *(normalize_upper(c, trim=True).alias(c) for c in alike))
              .dropna(subset=["report_date", *alike]))
    by_day = Window.partitionBy(*alike).orderBy("report_date")
    starts = F.coalesce(F.date_diff("report_date", F.lag("report_date").over(by_day)) > days, F.lit(True))
    case = Window.partitionBy(*alike, "run")
    cases = (events.groupBy(*alike, "report_date").agg(F.min("event_id").alias("first_id"), F.count(F.lit(1)).alias("events"))
             .withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_day))
             .select(*alike, "report_date", F.min("first_id").over(case).alias("case_id"),
                     F.sum("events").over(case).alias("case_events")).where("case_events > 1"))
    return events.join(cases, [*alike, "report_date"]).select("event_id", "case_id", "case_events")
