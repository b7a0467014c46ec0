"""Derived-column expressions used by the table transforms and summaries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_VALUE_LIMIT = 10000  # claims strictly above this amount are high value


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def cast_money(col: Column | str, text: bool = False) -> Column:
    """Amount to double.  In a ``text`` column, what is not a number becomes NULL."""
    return F.when(_c(col).rlike(NUMBER), _c(col).try_cast("double")) if text else _c(col).try_cast("double")


def date_parts(col: Column | str, text: bool = False) -> tuple[Column, Column]:
    """Calendar year and month (1-12) of a date; NULL for NULL.  In a ``text``
    column, what is not a yyyy-MM-dd date gives NULL."""
    d = F.when(_c(col).rlike(DAY), _c(col).try_cast("date")) if text else _c(col).try_cast("date")
    return F.year(d), F.month(d)


def duration_days(end: Column | str, start: Column | str) -> Column:
    """End minus start in days; may be negative; NULL if either is NULL."""
    return F.datediff(_c(end).try_cast("date"), _c(start).try_cast("date"))


def threshold_flag(col: Column | str, limit=HIGH_VALUE_LIMIT) -> Column:
    """True when the value is strictly above ``limit``; NULL gives false."""
    return F.coalesce(_c(col) > F.lit(limit), F.lit(False))


def equality_flag(col: Column | str, value: str) -> Column:
    """Exact, case-sensitive equality; NULL gives false."""
    return _c(col).eqNullSafe(F.lit(value))


def normalize_upper(col: Column | str, trim: bool = False) -> Column:
    c = _c(col)
    return F.upper(F.trim(c) if trim else c)


def normalize_lower(col: Column | str, trim: bool = False) -> Column:
    """Lower case, character by character: a capital sigma does not depend on
    its place in the word."""
    c = F.translate(_c(col), "\u03a3", "\u03c3")
    return F.lower(F.trim(c) if trim else c)


def _utc(run_time: datetime) -> datetime:
    if run_time.tzinfo is None:
        return run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(timezone.utc)


def iso_run_time(run_time: datetime) -> str:
    """ISO-8601 text of the run time: six fraction digits and ``+00:00``."""
    return _utc(run_time).isoformat(timespec="microseconds")


def ntz_literal(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal holding the UTC wall-clock time of
    ``moment`` (naive values are taken as UTC).  Built from text, so it does
    not depend on the session or process time zone."""
    text = _utc(moment).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    return F.lit(text).cast("timestamp_ntz")


def truncate_to_second(col: Column | str) -> Column:
    """A ``timestamp_ntz`` truncated to the whole second, computed from its
    fields, so no time zone is involved."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.floor(F.second(c)).cast("decimal(8,6)"))


def utc_wall_clock(col: Column | str) -> Column:
    """A zoned timestamp (an instant) as its UTC wall-clock ``timestamp_ntz``."""
    return F.to_utc_timestamp(_c(col), F.current_timezone()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` (``timestamp_ntz``), as a double.
    The difference is a day-time interval, read field by field, so no time
    zone is involved."""
    d = _c(end) - _c(start)
    return (F.extract(F.lit("DAY"), d).cast("double") * 86400
            + F.extract(F.lit("HOUR"), d).cast("double") * 3600
            + F.extract(F.lit("MINUTE"), d).cast("double") * 60
            + F.extract(F.lit("SECOND"), d).cast("double"))


def ts_path(run_time: datetime) -> str:
    """Run time as the ``yyyy/MM/dd/HHmmss`` path segment (UTC)."""
    return _utc(run_time).strftime("%Y/%m/%d/%H%M%S")


def stamp_run(run_time: datetime, masked: bool) -> dict[str, Column]:
    """The two run stamps every processed row carries."""
    return {"processed_at": F.lit(iso_run_time(run_time)),
            "pii_masked": F.lit(bool(masked))}


def money_text(col: Column | str) -> Column:
    """Money as display text, e.g. ``$68,700.00``."""
    return F.concat(F.lit("$"), F.format_number(_c(col), 2))


def size_kb(col: Column | str, digits: int) -> Column:
    """Bytes to kilobytes, rounded half-even to ``digits`` decimals."""
    return F.bround(_c(col).cast("double") / F.lit(1024.0), digits)
