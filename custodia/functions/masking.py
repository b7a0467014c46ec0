"""Pseudonymisation of personal fields.

A mask is the first 12 lower-case hex digits of SHA-256 over the UTF-8 text.
It is computed by Spark's native ``sha2`` so masking never leaves the JVM.

The mask is unsalted and only 48 bits long: it pseudonymises, it does not
anonymise (a four-digit field has only 10,000 values and can be reversed with
a look-up table).  Pass ``salt`` to key the hash with a secret; salted masks
no longer equal the published unsalted values.  Never use a mask as a key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK_LENGTH = 12
NULL_TEXT = "None"  # how the record masker spells a null before hashing it


def digest(col: Column | str, salt: str | None = None) -> Column:
    """The full digest that a mask is the start of: long enough to group by."""
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.sha2(text if salt is None else F.concat(F.lit(salt), text), 256)


def mask(col: Column | str, salt: str | None = None,
         hash_nulls: bool = False) -> Column:
    """Mask one column.  NULL stays NULL unless ``hash_nulls`` is set, in which
    case a NULL is hashed as the text ``None``."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    if hash_nulls:
        text = F.coalesce(text, F.lit(NULL_TEXT))
    if salt is not None:
        text = F.concat(F.lit(salt), text)
    return F.substring(F.sha2(text, 256), 1, MASK_LENGTH)


def mask_columns(df: DataFrame, columns: Iterable[str], salt: str | None = None,
                 hash_nulls: bool = False) -> DataFrame:
    """Mask the listed columns that exist in ``df``; others are skipped and
    every other column is kept in place."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: mask(c, salt, hash_nulls) for c in present})
