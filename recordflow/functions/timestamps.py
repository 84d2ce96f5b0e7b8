"""ISO-8601 parsing and rendering that does not depend on the session time zone.

Profiles carry dates as text (``1993-07-20T09:44:18.674Z``).  Only ISO-8601
is accepted: a date, or a date-time with an optional fraction and an optional
``Z`` or ``+hh:mm`` offset.  A value without a zone is UTC, a date alone is
midnight UTC, and any other text gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

# The two text forms the keyed store holds.
KEYED_TEXT_PATTERNS = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z",
    r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\+0000\z",
)


def iso_instant(text: Column) -> Column:
    """ISO-8601 text as an instant (``TIMESTAMP``); other text gives null."""
    explicit = (
        F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_HAS_ZONE), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(ISO_PATTERN), explicit.try_cast("timestamp"))


def utc_wallclock(instant: Column) -> Column:
    """An instant as its UTC wall-clock time (``TIMESTAMP_NTZ``).

    Plain arithmetic on microseconds since the epoch: no session time zone
    is involved, so daylight-saving gaps and overlaps cannot shift it.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(instant))


def iso_wallclock(text: Column) -> Column:
    """ISO-8601 text as UTC wall-clock time, an offset converted to UTC."""
    return utc_wallclock(iso_instant(text))


def keyed_text(wallclock: Column) -> Column:
    """UTC wall-clock time as the keyed store's text, with millisecond precision.

    Built from the value's own fields, since formatting a wall-clock value
    would pass it through the session time zone.
    """
    millis = F.floor(F.date_part(F.lit("SECOND"), wallclock) * 1000).cast("int") % 1000
    return F.when(wallclock.isNotNull(), F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%03dZ", F.year(wallclock), F.month(wallclock),
        F.dayofmonth(wallclock), F.hour(wallclock), F.minute(wallclock), F.second(wallclock), millis))


def keyed_text_instant(text: Column) -> Column:
    """Keyed-store text in either stored format as an instant; other text null."""
    ok = text.rlike(KEYED_TEXT_PATTERNS[0]) | text.rlike(KEYED_TEXT_PATTERNS[1])
    return F.when(ok, text.try_cast("timestamp"))


def age_at(dob: Column, as_of: Column) -> Column:
    """Whole years completed from the date of ``dob`` to ``as_of``."""
    born = F.to_date(dob)
    years = F.year(as_of) - F.year(born)
    before_birthday = (F.month(as_of) < F.month(born)) | (
        (F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < F.dayofmonth(born))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
