"""Conversions to the landing table's column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647


def landing_postcode(text: Column) -> Column:
    """Postcode text as the landing table's integer.

    All ASCII digits and at most 2147483647, leading zeros dropped; any
    other text (letters, spaces, a longer number) gives null.
    """
    digits = F.regexp_replace(text, "^0+", "")
    return F.when(
        text.rlike(r"^[0-9]+\z") & (F.length(digits) <= 10),
        F.when(F.length(digits) == 0, F.lit(0)).otherwise(
            F.when(digits.cast("bigint") <= INT_MAX, digits.cast("bigint").cast("int"))),
    )
