"""Profile records: topic message values and API envelopes.

Messages
    A message value is UTF-8 JSON of one flat profile.  :func:`parse_message`
    classifies each value (``ok``, ``null``, ``empty``, ``not_object``,
    ``malformed``) and extracts the eleven fields by exact, case-sensitive
    name.  JSON strings are kept as decoded text and numbers as their JSON
    text; missing or null fields are null and unknown fields are ignored.

Envelopes
    An API body is ``{"results": [profile, ...], ...}``.  The body is parsed
    once into a ``VARIANT``, which, unlike a struct, tells an absent key from
    a JSON null: a present null leaf counts as present, a path below a null
    or absent parent does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.specs import PROFILE_FIELDS

# JSON white space around a document.
_JSON_SPACE = " \t\n\r"

_MESSAGE_SCHEMA = ", ".join(f"`{f}` STRING" for f in PROFILE_FIELDS) + ", `_corrupt` STRING"

# Paths of a raw profile read by the flattening, as (flat column, JSON path).
ENVELOPE_PATHS = (
    ("first_name", "$.name.first"),
    ("last_name", "$.name.last"),
    ("gender", "$.gender"),
    ("street_number", "$.location.street.number"),
    ("street_name", "$.location.street.name"),
    ("city", "$.location.city"),
    ("state", "$.location.state"),
    ("country", "$.location.country"),
    ("postcode", "$.location.postcode"),
    ("email", "$.email"),
    ("username", "$.login.username"),
    ("dob", "$.dob.date"),
    ("registered", "$.registered.date"),
    ("phone", "$.phone"),
    ("picture", "$.picture.medium"),
)

# JSON as the standard has it, without the parser's extensions.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The text written for a missing part of an address.
NULL_TEXT = "None"


def message_text(value: Column) -> Column:
    """A binary message value decoded as UTF-8 text."""
    return value.cast("string")


def parse_message(value: Column) -> Column:
    """Classify and parse a binary message value.

    Returns ``struct<status string, fields struct<...>>``.  ``status`` is
    ``ok`` for a JSON object, else ``null``, ``empty``, ``not_object`` (JSON
    null, array, string or number) or ``malformed`` (not UTF-8, cut off or
    not JSON).  ``fields`` holds the eleven profile fields, null unless ok.
    """
    text = message_text(value)
    parsed = F.from_json(text, _MESSAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})

    def classified(once: Column) -> Column:
        text, parsed = once["text"], once["parsed"]
        is_object = F.btrim(text, F.lit(_JSON_SPACE)).startswith("{")
        status = (
            F.when(text.isNull(), F.lit("null"))
            .when(F.octet_length(text) == 0, F.lit("empty"))
            .when(~F.is_valid_utf8(text) | ~once["whole"], F.lit("malformed"))
            .when(~is_object, F.lit("not_object"))
            .when(parsed.isNotNull() & parsed["_corrupt"].isNull(), F.lit("ok"))
            .otherwise(F.lit("malformed"))
        )
        fields = F.when(status == "ok", parsed.dropFields("_corrupt"))
        return F.struct(status.alias("status"), fields.alias("fields"))

    # As the element of an array the parsed value is computed once, however often it is used.
    once = F.struct(text.alias("text"), parsed.alias("parsed"), is_json(text).alias("whole"))
    return F.get(F.transform(F.array(once), classified), F.lit(0))


def is_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value; a parser alone accepts text after it."""
    end = F.md5(text)  # follows the value in an array; no text contains its own digest
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == end), F.lit(False))


def envelope(body: Column) -> Column:
    """The first profile of an API body and the number of further ones.

    Returns ``struct<first variant, extra int>``; null when the body is null,
    not JSON, not an object, or has no non-empty ``results`` array.
    """
    doc = F.try_parse_json(body)
    results = F.try_variant_get(doc, "$.results", "array<variant>")
    return F.when(
        is_json(body) & (F.size(results) > 0),
        F.struct(
            F.get(results, 0).alias("first"),
            (F.size(results) - 1).cast("int").alias("extra"),
        ),
    )


def path_present(record: Column, path: str) -> Column:
    """True when ``path`` exists in ``record``; a JSON null leaf counts as present."""
    return F.try_variant_get(record, path, "variant").isNotNull()


def path_text(record: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as is, numbers as their digits."""
    return F.try_variant_get(record, path, "string")


def is_complete(record: Column) -> Column:
    """True when every one of the fifteen flattened paths is present."""
    cond = record.isNotNull()
    for _, path in ENVELOPE_PATHS:
        cond = cond & path_present(record, path)
    return cond


def format_address(number: Column, street: Column, city: Column, state: Column,
                   country: Column, null_text: str = NULL_TEXT) -> Column:
    """``<number> <street>, <city>, <state>, <country>`` with null parts as text."""
    part = [F.coalesce(c, F.lit(null_text)) for c in (number, street, city, state, country)]
    return F.concat(part[0], F.lit(" "), part[1], F.lit(", "), part[2], F.lit(", "),
                    part[3], F.lit(", "), part[4])


def flatten_record(record: Column) -> list[Column]:
    """The eleven flat profile columns of a raw profile, in wire order."""
    t = {name: path_text(record, path) for name, path in ENVELOPE_PATHS}
    address = format_address(t["street_number"], t["street_name"], t["city"], t["state"], t["country"])
    cols = dict(t)
    cols["address"] = address
    return [cols[f].alias(f) for f in PROFILE_FIELDS]


def encode_profile(fields: list[Column] | None = None) -> Column:
    """UTF-8 JSON of the eleven profile fields in order, null fields written."""
    cols = fields or [F.col(f) for f in PROFILE_FIELDS]
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")
