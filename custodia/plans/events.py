"""Adverse-event reports over the delivered event load batches and the drug
catalog.  An event's current version is its row with the greatest load_id,
then line_no; so is a catalog code's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import events as ops
from custodia.plans.common import table

_CURRENT_EVENTS = """
current_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
      ORDER BY load_id DESC, line_no DESC) AS rn
    FROM ae_reports) WHERE rn = 1)"""

_CURRENT_DRUGS = """
current_drugs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ndc_code
      ORDER BY load_id DESC, line_no DESC) AS rn
    FROM drug_catalog) WHERE rn = 1)"""


def events_by_drug_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events per normalised drug name and severity."""
    return ops.events_by_drug_severity(table(spark, base_dir, "ae_reports"))


EVENTS_BY_DRUG_SEVERITY_SQL = f"""WITH {_CURRENT_EVENTS}
SELECT upper(trim(drug_name)) AS drug_name, lower(trim(severity)) AS severity,
       count(*) AS events
FROM current_events GROUP BY ALL"""


def events_monthly_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events per report month and normalised severity."""
    return ops.events_monthly_by_severity(table(spark, base_dir, "ae_reports"))


EVENTS_MONTHLY_BY_SEVERITY_SQL = f"""WITH {_CURRENT_EVENTS}
SELECT CAST(year(report_date) AS INTEGER) AS report_year,
       CAST(month(report_date) AS INTEGER) AS report_month,
       lower(trim(severity)) AS severity, count(*) AS events
FROM current_events GROUP BY ALL"""


def severe_ongoing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events that are severe and still ongoing (exact text)."""
    return ops.severe_ongoing_events(table(spark, base_dir, "ae_reports"))


SEVERE_ONGOING_EVENTS_SQL = f"""WITH {_CURRENT_EVENTS}
SELECT event_id, report_date, drug_name, ndc_code, country
FROM current_events WHERE severity = 'severe' AND outcome = 'ongoing'"""


def events_by_drug_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events and severe events per catalog drug class."""
    return ops.events_by_drug_class(table(spark, base_dir, "ae_reports"),
                                    table(spark, base_dir, "drug_catalog"))


EVENTS_BY_DRUG_CLASS_SQL = f"""WITH {_CURRENT_EVENTS}, {_CURRENT_DRUGS}
SELECT lower(trim(d.drug_class)) AS drug_class, count(*) AS events,
       count(*) FILTER (WHERE lower(trim(e.severity)) = 'severe') AS severe
FROM current_events e LEFT JOIN current_drugs d ON e.ndc_code = d.ndc_code
GROUP BY ALL"""


def events_unknown_ndc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events whose product code is missing or not in the catalog."""
    return ops.events_unknown_ndc(table(spark, base_dir, "ae_reports"),
                                  table(spark, base_dir, "drug_catalog"))


EVENTS_UNKNOWN_NDC_SQL = f"""WITH {_CURRENT_EVENTS}
SELECT event_id, ndc_code, drug_name,
       CASE WHEN ndc_code IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM current_events e
WHERE ndc_code IS NULL
   OR NOT EXISTS (SELECT 1 FROM drug_catalog d WHERE d.ndc_code = e.ndc_code)"""


def top_drugs_by_severe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten drug names with the most current severe events."""
    return ops.top_drugs_by_severe_events(table(spark, base_dir, "ae_reports"))


TOP_DRUGS_BY_SEVERE_EVENTS_SQL = f"""WITH {_CURRENT_EVENTS},
counts AS (
  SELECT upper(trim(drug_name)) AS drug_name, count(*) AS severe_events
  FROM current_events
  WHERE lower(trim(severity)) = 'severe' AND drug_name IS NOT NULL
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY severe_events DESC, drug_name ASC) AS INTEGER) AS rank,
       drug_name, severe_events
FROM counts ORDER BY severe_events DESC, drug_name ASC LIMIT 10"""


def events_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events per country, its spellings brought to one code."""
    return ops.events_by_country(table(spark, base_dir, "ae_reports"),
                                 table(spark, base_dir, "country_codes"))


EVENTS_BY_COUNTRY_SQL = f"""WITH {_CURRENT_EVENTS}, codes AS (
  SELECT upper(trim(spelling)) AS spelling, min(country_code) AS code
  FROM country_codes GROUP BY 1)
SELECT coalesce(code, upper(trim(country))) AS country, count(*) AS events
FROM current_events LEFT JOIN codes ON upper(trim(country)) = codes.spelling GROUP BY 1"""


def drug_event_disproportionality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more often a kind of event is reported for a drug than for the others."""
    return ops.drug_event_disproportionality(table(spark, base_dir, "ae_reports"))


DRUG_EVENT_DISPROPORTIONALITY_SQL = f"""WITH {_CURRENT_EVENTS}, named AS (
  SELECT upper(trim(drug_name)) AS drug_name, lower(trim(adverse_event_type)) AS adverse_event_type
  FROM current_events WHERE drug_name IS NOT NULL AND adverse_event_type IS NOT NULL),
counted AS (
  SELECT drug_name, adverse_event_type, count(*) AS events,
         (SELECT count(*) FROM named d WHERE d.drug_name = n.drug_name) AS drug_events,
         (SELECT count(*) FROM named t WHERE t.adverse_event_type = n.adverse_event_type) AS type_events,
         (SELECT count(*) FROM named) AS all_events
  FROM named n GROUP BY drug_name, adverse_event_type)
SELECT *, CASE WHEN type_events > events THEN
  (events / drug_events) / ((type_events - events) / (all_events - drug_events)) END AS prr
FROM counted"""


def events_by_comedication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed events per drug and medicine taken alongside it."""
    return ops.events_by_comedication(table(spark, base_dir, "ae_feed"))


EVENTS_BY_COMEDICATION_SQL = """WITH taken AS (
  SELECT event_id, severity, upper(trim(drug_name)) AS drug_name,
         upper(trim(unnest(concomitant_medications))) AS medication
  FROM ae_feed)
SELECT drug_name, medication, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE severity = 'severe') AS severe_events
FROM taken WHERE drug_name IS NOT NULL AND medication IS NOT NULL GROUP BY ALL"""


def link_duplicate_reports(spark: SparkSession, base_dir: str, days: int = 1) -> DataFrame:
    """Events probably reported more than once under different ids, grouped into cases."""
    return ops.link_duplicate_reports(table(spark, base_dir, "ae_reports"), days)


LINK_DUPLICATE_REPORTS_SQL = f"""WITH RECURSIVE {_CURRENT_EVENTS}, described AS (
  SELECT event_id, report_date, upper(trim(drug_name)) AS drug, upper(trim(adverse_event_type)) AS kind,
         upper(trim(patient_age_group)) AS age, upper(trim(patient_gender)) AS gender
  FROM current_events),
links AS (
  SELECT a.event_id AS a, b.event_id AS b FROM described a JOIN described b USING (drug, kind, age, gender)
  WHERE abs(date_diff('day', a.report_date, b.report_date)) <= 1),
reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a AS event_id, min(b) AS case_id, count(*) AS case_events FROM reached GROUP BY a HAVING count(*) > 1"""
