"""JSON feeds: files holding one JSON array of records (or JSON Lines).

Records are read with an explicit schema, so dates stay text, list fields
keep their order, and columns keep their declared order instead of the
sorted order schema inference would give.  ``multiLine`` reads a whole array
file as one input split; many files are read in parallel, one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from custodia.specs import struct_of

CLAIM_FEED_SCHEMA = struct_of([
    ("claim_id", "string"), ("policy_number", "string"), ("claimant_name", "string"),
    ("ssn_last4", "string"), ("claim_date", "string"), ("claim_type", "string"),
    ("amount_claimed", "double"), ("status", "string"), ("adjuster_id", "string"),
    ("incident_location", "string"), ("medical_expenses", "double")])

AE_FEED_SCHEMA = struct_of([
    ("event_id", "string"), ("report_date", "string"), ("drug_name", "string"),
    ("ndc_code", "string"), ("patient_age_group", "string"), ("patient_gender", "string"),
    ("adverse_event_type", "string"), ("severity", "string"), ("outcome", "string"),
    ("reporter_type", "string"), ("country", "string"),
    ("concomitant_medications", "array<string>"), ("narrative", "string")])


def scan_json_array(spark: SparkSession, schema: T.StructType, *paths: str,
                    array_files: bool = True) -> DataFrame:
    """Read JSON records with ``schema``.  ``array_files`` reads files that
    each hold one JSON array; otherwise one record per line is expected.
    A damaged file fails the read, with its path in the error: it is never
    read as rows of NULLs."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if array_files:
        reader = reader.option("multiLine", True)
    return reader.json(list(paths))
