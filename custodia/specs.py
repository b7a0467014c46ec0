"""Declarative table specs.

Each business table is described once: its columns and types, primary key,
NOT NULL columns, declared text lengths, column defaults, the columns the file
validator requires, its personal (PII) columns and its domain.  Operators read
these specs, so a new table needs a spec and no new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NOW = "__now__"  # marker for a default of the current (run) time

_SIMPLE_TYPES = {
    "string": T.StringType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "array<string>": T.ArrayType(T.StringType()),
}


def type_of(name: str) -> T.DataType:
    """Spark type for the type names used in the specs."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(c, type_of(t), True) for c, t in columns])


@dataclass(frozen=True)
class TableSpec:
    name: str
    domain: str
    key: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...]
    lengths: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)
    required: tuple[str, ...] = ()
    pii: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return struct_of(self.columns)

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


CLAIMS = TableSpec(
    name="claims",
    domain="insurance",
    key="claim_id",
    columns=(
        ("claim_id", "string"),
        ("policy_number", "string"),
        ("claimant_name", "string"),
        ("ssn_last4", "string"),
        ("claim_date", "date"),
        ("claim_type", "string"),
        ("amount_claimed", "decimal(12,2)"),
        ("amount_approved", "decimal(12,2)"),
        ("status", "string"),
        ("adjuster_id", "string"),
        ("incident_location", "string"),
        ("medical_expenses", "decimal(12,2)"),
        ("created_at", "timestamp_ntz"),
        ("updated_at", "timestamp_ntz"),
    ),
    not_null=("policy_number", "claimant_name", "ssn_last4", "claim_date",
              "claim_type", "amount_claimed", "status"),
    lengths={"claim_id": 20, "policy_number": 20, "claimant_name": 100,
             "ssn_last4": 4, "claim_type": 50, "status": 20, "adjuster_id": 10,
             "incident_location": 100},
    defaults={"medical_expenses": 0, "created_at": NOW, "updated_at": NOW},
    required=("claim_id", "policy_number", "claimant_name", "claim_date",
              "claim_type", "amount_claimed", "status"),
    pii=("claimant_name", "ssn_last4"),
)

POLICIES = TableSpec(
    name="policies",
    domain="insurance",
    key="policy_number",
    columns=(
        ("policy_number", "string"),
        ("policy_holder", "string"),
        ("policy_type", "string"),
        ("start_date", "date"),
        ("end_date", "date"),
        ("premium_amount", "decimal(10,2)"),
        ("coverage_limit", "decimal(12,2)"),
        ("status", "string"),
        ("created_at", "timestamp_ntz"),
    ),
    not_null=("policy_holder", "policy_type", "start_date", "end_date",
              "premium_amount", "coverage_limit", "status"),
    lengths={"policy_number": 20, "policy_holder": 100, "policy_type": 50,
             "status": 20},
    defaults={"created_at": NOW},
    required=("policy_number", "policy_holder", "policy_type", "start_date",
              "end_date", "premium_amount", "status"),
    pii=("policy_holder",),
)

ADVERSE_EVENTS = TableSpec(
    name="adverse_events",
    domain="pharma",
    key="event_id",
    columns=(
        ("event_id", "string"),
        ("report_date", "date"),
        ("drug_name", "string"),
        ("ndc_code", "string"),
        ("patient_age_group", "string"),
        ("patient_gender", "string"),
        ("adverse_event_type", "string"),
        ("severity", "string"),
        ("outcome", "string"),
        ("reporter_type", "string"),
        ("country", "string"),
        ("narrative", "string"),
        ("created_at", "timestamp_ntz"),
    ),
    not_null=("report_date", "drug_name", "severity"),
    lengths={"event_id": 20, "drug_name": 100, "ndc_code": 20,
             "patient_age_group": 10, "patient_gender": 1,
             "adverse_event_type": 50, "severity": 20, "outcome": 30,
             "reporter_type": 30, "country": 5},
    defaults={"country": "US", "created_at": NOW},
    required=("event_id", "report_date", "drug_name", "severity", "outcome",
              "country"),
    pii=(),
)

DRUGS = TableSpec(
    name="drugs",
    domain="pharma",
    key="ndc_code",
    columns=(
        ("ndc_code", "string"),
        ("drug_name", "string"),
        ("manufacturer", "string"),
        ("drug_class", "string"),
        ("approval_date", "date"),
        ("status", "string"),
        ("created_at", "timestamp_ntz"),
    ),
    not_null=("drug_name",),
    lengths={"ndc_code": 20, "drug_name": 100, "manufacturer": 100,
             "drug_class": 50, "status": 20},
    defaults={"status": "active", "created_at": NOW},
    required=("ndc_code", "drug_name", "manufacturer", "drug_class"),
    pii=(),
)

SPECS = {s.name: s for s in (CLAIMS, POLICIES, ADVERSE_EVENTS, DRUGS)}

# Extract order of the source tables: claims, policies, adverse events, drugs.
EXTRACT_ORDER = ("claims", "policies", "adverse_events", "drugs")

# The domains that have a transform job, and the job each is routed to.
DOMAIN_ROUTES = {"insurance": "insurance", "pharma": "pharma"}

# Personal fields of the JSON feeds, per domain (the pharma feed has none).
FEED_PII = {"insurance": ("claimant_name", "ssn_last4"), "pharma": ()}

# Load-batch bookkeeping columns that follow the business columns in the
# delivered load tables.
LOAD_COLUMNS = ("load_id", "line_no", "loaded_at")

# Audit log layout.
AUDIT_SCHEMA = struct_of([
    ("run_id", "string"), ("pipeline_name", "string"), ("source_table", "string"),
    ("target_location", "string"), ("records_extracted", "bigint"), ("status", "string"),
    ("started_at", "timestamp_ntz"), ("completed_at", "timestamp_ntz"),
    ("error_message", "string")])

# Statuses after which a run has ended.
TERMINAL_STATUSES = ("success", "failed")

MIN_ROWS = 1  # minimum rows a raw Parquet file needs, for every table


def required_columns() -> dict[str, list[str]]:
    """Validator contract: required column names per table name."""
    return {name: list(spec.required) for name, spec in SPECS.items()}
