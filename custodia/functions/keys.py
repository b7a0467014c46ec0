"""Object-key parsing for the zone layout
``<env>/<domain>/<table>/<yyyy>/<MM>/<dd>/<HHmmss>/<file>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def key_segment(key: Column | str, index: int) -> Column:
    """Segment ``index`` (0-based) of the key split on '/'.  A missing segment
    gives ``unknown``; an empty one stays empty."""
    return F.coalesce(F.get(F.split(_c(key), "/"), index), F.lit(UNKNOWN))


def key_domain(key: Column | str = "key") -> Column:
    return key_segment(key, 1)


def key_table(key: Column | str = "key") -> Column:
    return key_segment(key, 2)


def batch_key(key: Column | str = "key") -> Column:
    """The key without its last '/' segment (the snapshot folder); empty when
    the key has no '/'."""
    return F.regexp_extract(_c(key), r"^(.*)/[^/]*$", 1)


def processed_bucket(bucket: Column | str = "bucket") -> Column:
    """Processed-zone bucket: every ``raw`` in the name becomes ``processed``."""
    return F.replace(_c(bucket), F.lit("raw"), F.lit("processed"))


def is_parquet_key(key: Column | str = "key") -> Column:
    """Keys ending in ``.parquet`` (case-sensitive)."""
    return _c(key).endswith(".parquet")


def under_env(key: Column | str, env: str) -> Column:
    """Keys under the environment prefix ``<env>/`` (case-sensitive)."""
    return _c(key).startswith(f"{env}/")
