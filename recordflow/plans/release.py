"""Tables made from cleaned profiles for readers outside: a star schema, and a release without personal data."""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import address_country, strip_ws
from recordflow.operators.ordering import dense_ordinals
from recordflow.operators.skew import dealt_out
from recordflow.session import cut_lineage, read_table, scratch_path
from recordflow.sinks.commit import commit_pair, committed

PLACE = ["city", "state", "country"]
PLACES_SCHEMA = "place_id BIGINT, city STRING, state STRING, country STRING"
REGISTRATIONS_SCHEMA = "detail_id BIGINT, place_id BIGINT, gender STRING, birth_year INT, registered_date DATE"
SMALLEST_GROUP = 5

# What the star schema holds, without its keys of places.
REGISTRATIONS_SQL = """
WITH d AS (
  SELECT *, string_split(address, ', ') AS p FROM user_details
  WHERE dob IS NOT NULL AND critical_user_id IN (SELECT id FROM secret_users)
)
SELECT id AS detail_id, CASE WHEN len(p) >= 4 THEN trim(p[-3]) END AS city, CASE WHEN len(p) >= 4 THEN trim(p[-2]) END AS state,
       CASE WHEN len(p) >= 4 THEN trim(p[-1]) END AS country, gender, year(dob)::int AS birth_year, registered::date AS registered_date
FROM d
"""

# What the release holds, without its pseudonyms.
RELEASED_SQL = """
WITH d AS (
  SELECT critical_user_id, gender, (year(dob) // 10 * 10)::int AS birth_decade,
         CASE WHEN contains(address, ', ') THEN trim(string_split(address, ', ')[-1]) END AS country,
         date_trunc('month', registered)::date AS registered_month
  FROM user_details WHERE dob IS NOT NULL AND critical_user_id IN (SELECT id FROM secret_users)
), large AS (
  SELECT gender, birth_decade, country FROM d GROUP BY ALL HAVING count(DISTINCT critical_user_id) >= 5
)
SELECT d.gender, d.birth_decade, d.country, registered_month FROM d JOIN large l ON d.gender IS NOT DISTINCT FROM l.gender
   AND d.birth_decade = l.birth_decade AND d.country IS NOT DISTINCT FROM l.country
"""


def _profiles(identity: DataFrame, details: DataFrame) -> DataFrame:
    """Attribute rows with a birth date and an identity row."""
    return details.where(F.col("dob").isNotNull()).join(
        identity.select(F.col("id").alias("critical_user_id")), "critical_user_id", "left_semi")


def place_of(address: Column) -> list[Column]:
    """City, state and country of a one-line address; null if it has fewer than four parts."""
    parts = F.split(address, ", ")
    return [F.when(F.size(parts) >= 4, strip_ws(F.try_element_at(parts, F.lit(-at)))).alias(name)
            for name, at in zip(PLACE, (3, 2, 1))]


def load_star(identity: DataFrame, details: DataFrame, lake: str, load_id: str) -> None:
    """Load registrations, and the places they name, that are not in the star schema at ``lake``.

    ``places`` has one row per place, with a key that later loads keep; ``registrations``
    refers to it.  Both are committed together, so a load that stopped leaves nothing
    visible, and loading the same rows again adds nothing.
    """
    spark = identity.sparkSession
    places = committed(spark, lake, "places", PLACES_SCHEMA).drop("load_id")
    loaded = committed(spark, lake, "registrations", REGISTRATIONS_SCHEMA)
    new = cut_lineage(_profiles(identity, details).join(
        loaded.select(F.col("detail_id").alias("id")), "id", "left_anti").select(
        F.col("id").alias("detail_id"), *place_of(F.col("address")), "gender", F.year("dob").alias("birth_year"),
        F.to_date("registered").alias("registered_date")))
    if new.isEmpty():
        return
    last = places.agg(F.max("place_id").alias("last")).first()["last"] or 0
    named = new.where(F.col("country").isNotNull()).select(PLACE).distinct().join(places, PLACE, "left_anti")
    added = dense_ordinals(named, PLACE, "place_id", start=last + 1)
    known = places.unionByName(added)
    facts = new.join(dealt_out(known), PLACE, "left").select(
        "detail_id", "place_id", "gender", "birth_year", "registered_date")
    commit_pair(added.select("place_id", *PLACE), facts, lake, load_id, "places", "registrations")


def warehouse_star_schema(spark: SparkSession, root: str, lake: str | None = None, load_id: str = "load-1") -> DataFrame:
    """Load cleaned profiles into the star schema; return all registrations with their places."""
    lake = lake or scratch_path(spark, "star")
    load_star(read_table(spark, root, "secret_users"), read_table(spark, root, "user_details"), lake, load_id)
    facts = committed(spark, lake, "registrations", REGISTRATIONS_SCHEMA).drop("load_id")
    places = committed(spark, lake, "places", PLACES_SCHEMA).drop("load_id")
    return facts.join(places, "place_id", "left").select(
        "detail_id", "place_id", *PLACE, "gender", "birth_year", "registered_date")


def pseudonym(key: Column, secret: bytes) -> Column:
    """A keyed hash of ``key``.

    The secret goes to the executors inside the function, so it is in no plan, event log or
    setting, as it would be as a literal.
    """
    def run(keys: pa.Array) -> pa.Array:
        return pa.array([None if k is None else hmac.new(secret, str(k).encode(), hashlib.sha256).hexdigest()
                         for k in keys.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(key)


def deidentify(identity: DataFrame, details: DataFrame, secret: bytes, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Profiles without personal data: pseudonym, gender, birth decade, country and month of registration.

    Profiles that share gender, decade and country with fewer than ``smallest`` people,
    themselves included, are left out.
    """
    group = ["gender", "birth_decade", "country"]
    rows = _profiles(identity, details).select(
        "critical_user_id", "gender", (F.floor(F.year("dob") / 10) * 10).cast("int").alias("birth_decade"),
        address_country(F.col("address")).alias("country"), F.trunc("registered", "month").alias("registered_month"))
    sizes = rows.select("critical_user_id", *group).distinct().groupBy(group).count().where(F.col("count") >= smallest)
    large = dealt_out(sizes.select(*(F.col(g).alias(f"_{g}") for g in group)))
    alike = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    return rows.join(large, alike, "left_semi").select(
        pseudonym(F.col("critical_user_id"), secret).alias("pseudonym"), *group, "registered_month")


def deidentified_profiles(spark: SparkSession, root: str, lake: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Write the release without personal data to the lake and return it.

    The secret of the pseudonyms comes from the caller or the environment variable
    ``RECORDFLOW_SECRET``.  Without one a new secret is drawn and forgotten, so that nobody
    can trace or compare the pseudonyms of the release.
    """
    lake = lake or scratch_path(spark, "release")
    secret = secret or os.environ.get("RECORDFLOW_SECRET", "").encode() or secrets.token_bytes(32)
    path = f"{lake}/released_profiles"
    deidentify(read_table(spark, root, "secret_users"), read_table(spark, root, "user_details"), secret).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)
