"""Table transforms from the raw to the processed zone.

Each transform keeps every row and every other column; replaced columns keep
their position and new columns are appended.  All are narrow projections of
built-in expressions: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import (
    cast_money, date_parts, duration_days, equality_flag, normalize_lower, normalize_upper, stamp_run,
    threshold_flag,
)
from custodia.functions.masking import mask


def _is_text(df: DataFrame, name: str) -> bool:
    return df.select(name).dtypes[0][1] == "string"


def transform_claims(df: DataFrame, run_time: datetime, salt: str | None = None) -> DataFrame:
    """Mask claimant_name and ssn_last4, cast amount_claimed and
    medical_expenses to double, add claim_year, claim_month, is_high_value
    and the run stamps.  amount_approved is left as it is."""
    year, month = date_parts("claim_date", _is_text(df, "claim_date"))
    return df.withColumns({
        "claimant_name": mask("claimant_name", salt),
        "ssn_last4": mask("ssn_last4", salt),
        "amount_claimed": cast_money("amount_claimed", _is_text(df, "amount_claimed")),
        "medical_expenses": cast_money("medical_expenses", _is_text(df, "medical_expenses")),
    }).withColumns({
        "claim_year": year,
        "claim_month": month,
        "is_high_value": threshold_flag("amount_claimed"),
        **stamp_run(run_time, masked=True),
    })


def transform_policies(df: DataFrame, run_time: datetime, salt: str | None = None) -> DataFrame:
    """Mask policy_holder, cast premium_amount and coverage_limit to double,
    add policy_duration_days (end minus start) and the run stamps."""
    return df.withColumns({
        "policy_holder": mask("policy_holder", salt),
        "premium_amount": cast_money("premium_amount", _is_text(df, "premium_amount")),
        "coverage_limit": cast_money("coverage_limit", _is_text(df, "coverage_limit")),
    }).withColumns({
        "policy_duration_days": duration_days("end_date", "start_date"),
        **stamp_run(run_time, masked=True),
    })


def transform_adverse_events(df: DataFrame, run_time: datetime, salt: str | None = None) -> DataFrame:
    """Add is_severe and is_ongoing (exact text), report_year, report_month
    and the run stamps.  Nothing is masked."""
    year, month = date_parts("report_date", _is_text(df, "report_date"))
    return df.withColumns({
        "is_severe": equality_flag("severity", "severe"),
        "is_ongoing": equality_flag("outcome", "ongoing"),
        "report_year": year,
        "report_month": month,
        **stamp_run(run_time, masked=False),
    })


def transform_drugs(df: DataFrame, run_time: datetime, salt: str | None = None) -> DataFrame:
    """Upper-case drug_name and lower-case drug_class (no trimming), add the
    run stamps."""
    return df.withColumns({
        "drug_name": normalize_upper("drug_name"),
        "drug_class": normalize_lower("drug_class"),
    }).withColumns(stamp_run(run_time, masked=False))


TRANSFORMS: dict[str, Callable[..., DataFrame]] = {
    "claims": transform_claims,
    "policies": transform_policies,
    "adverse_events": transform_adverse_events,
    "drugs": transform_drugs,
}


def transform_by_table(df: DataFrame, table: str, run_time: datetime,
                       salt: str | None = None) -> DataFrame:
    """Pick the transform by table name; any other table is copied as it is,
    without stamps."""
    fn = TRANSFORMS.get(table)
    return df if fn is None else fn(df, run_time, salt)
