"""Text column expressions: white space, key normalisation, email parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and new lines too)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_key(col: Column) -> Column:
    """Trimmed, lower-cased text: how a person's email or name compares loosely."""
    return F.lower(strip_ws(col))


def casefold_rtrim(col: Column) -> Column:
    """Lower-cased text without trailing spaces (leading spaces still count).

    This is how a case-insensitive, trailing-space-insensitive unique column
    compares its values.
    """
    return F.lower(F.rtrim(col))


def email_domain(col: Column) -> Column:
    """Text after the last '@', trimmed and lower-cased; null without an '@'."""
    return F.when(
        F.instr(col, "@") > 0,
        F.lower(strip_ws(F.substring_index(col, "@", -1))),
    )


def address_country(col: Column) -> Column:
    """The last ', '-separated part of a one-line address, trimmed; null if none."""
    return F.when(
        F.instr(col, ", ") > 0,
        strip_ws(F.substring_index(col, ", ", -1)),
    )


def email_problem(col: Column) -> Column:
    """The first reason an email is not plausibly formed, or null when it is."""
    local = F.substring_index(col, "@", 1)
    domain = F.substring_index(col, "@", -1)
    at_count = F.length(col) - F.length(F.regexp_replace(col, "@", ""))
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col.rlike(r"(?U)\s"), F.lit("space"))
        .when(at_count != 1, F.lit("at_count"))
        .when(F.length(local) == 0, F.lit("local"))
        .when(
            (F.length(domain) == 0)
            | (F.instr(domain, ".") == 0)
            | domain.startswith(".")
            | domain.endswith("."),
            F.lit("domain"),
        )
    )
