"""Table specifications: columns, length limits, required columns and keys.

A :class:`TableSpec` carries what the target databases of the original
application declared in DDL (``VARCHAR(n)``, ``NOT NULL``, ``UNIQUE``,
primary and foreign keys).  Parquet enforces none of these, so the operators
in :mod:`recordflow.operators` enforce them from the spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eleven fields of a flat profile, in wire order.
PROFILE_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "postcode",
    "email",
    "username",
    "dob",
    "registered",
    "phone",
    "picture",
)

# Identifying columns kept in the protected identity table.
IDENTITY_FIELDS = ("first_name", "last_name", "email", "username")

# The remaining columns, kept in the attribute table.
ATTRIBUTE_FIELDS = ("gender", "address", "postcode", "dob", "registered", "phone", "picture")

# Maximum lengths, in characters, of the VARCHAR columns of the profile tables.
PROFILE_LENGTHS = {
    "first_name": 50,
    "last_name": 50,
    "gender": 10,
    "email": 100,
    "username": 50,
    "postcode": 50,
    "phone": 20,
}


@dataclass(frozen=True)
class TableSpec:
    """Columns (name -> Spark SQL type) and the rules a table enforces."""

    name: str
    columns: tuple[tuple[str, str], ...]
    lengths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    namespace: str = "recordflow"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


def _profile_columns(postcode_type: str, time_type: str) -> tuple[tuple[str, str], ...]:
    types = {"postcode": postcode_type, "dob": time_type, "registered": time_type}
    return tuple((f, types.get(f, "STRING")) for f in PROFILE_FIELDS)


LANDING = TableSpec(
    name="landing_users",
    columns=_profile_columns("INT", "TIMESTAMP_NTZ"),
    lengths={k: v for k, v in PROFILE_LENGTHS.items() if k != "postcode"},
    unique=("email", "username"),
)

STAGING = TableSpec(
    name="staged_users",
    columns=(("id", "BIGINT"),) + _profile_columns("STRING", "TIMESTAMP_NTZ"),
    lengths=dict(PROFILE_LENGTHS),
    unique=("email", "username"),
    primary_key=("id",),
)

KEYED = TableSpec(
    name="keyed_users",
    columns=_profile_columns("STRING", "STRING"),
    required=("first_name", "last_name", "email"),
    primary_key=("first_name", "last_name", "email"),
)

IDENTITY = TableSpec(
    name="secret_users",
    columns=(("id", "BIGINT"),) + tuple((f, "STRING") for f in IDENTITY_FIELDS),
    lengths={"first_name": 50, "last_name": 50, "email": 100, "username": 50},
    required=("id",) + IDENTITY_FIELDS,
    unique=("email", "username"),
    primary_key=("id",),
    namespace="recordflow_protected",
)

ATTRIBUTE = TableSpec(
    name="user_details",
    columns=(("id", "BIGINT"), ("critical_user_id", "BIGINT"))
    + tuple((f, "TIMESTAMP_NTZ" if f in ("dob", "registered") else "STRING") for f in ATTRIBUTE_FIELDS),
    lengths={"gender": 10, "postcode": 50, "phone": 20},
    required=("id", "critical_user_id"),
    primary_key=("id",),
)

TARGET_TABLES = (LANDING, STAGING, KEYED, IDENTITY, ATTRIBUTE)
