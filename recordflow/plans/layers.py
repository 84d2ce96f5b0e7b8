"""Raw, cleaned and aggregated layers, and one view over batch and speed results.

bronze  the identity and attribute tables copied raw, one partition per load id
silver  attribute rows joined to their identity row, email normalised, age added
gold    silver profiles counted by gender, age decade and registration month
serving the keyed speed store, plus batch profiles for emails it does not hold
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import normalize_key
from recordflow.functions.timestamps import age_at, keyed_text_instant, utc_wallclock
from recordflow.session import read_table, scratch_path
from recordflow.sinks.parquet import write_snapshot
from recordflow.specs import PROFILE_FIELDS

# The reporting date and load id used when neither the caller nor the session
# settings ``recordflow.as_of`` / ``recordflow.load_id`` give one.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_LOAD_ID = "initial"


def _as_of(as_of) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("date")


def _setting(spark: SparkSession, name: str, given, default):
    return given if given is not None else (spark.conf.get(f"recordflow.{name}", None) or default)


def bronze_snapshot(spark: SparkSession, root: str, lake: str | None = None,
                    load_id: str | None = None) -> DataFrame:
    """The identity table copied raw into the lake, tagged with ``load_id``."""
    lake = lake or scratch_path(spark, "lake")
    load_id = _setting(spark, "load_id", load_id, DEFAULT_LOAD_ID)
    rows = read_table(spark, root, "secret_users")
    return write_snapshot(rows, f"{lake}/bronze/secret_users", "load_id", load_id).select(
        *rows.columns, "load_id")


def bronze_details_snapshot(spark: SparkSession, root: str, lake: str | None = None,
                            load_id: str | None = None) -> DataFrame:
    """The attribute table copied raw into the lake, tagged with ``load_id``."""
    lake = lake or scratch_path(spark, "lake")
    load_id = _setting(spark, "load_id", load_id, DEFAULT_LOAD_ID)
    rows = read_table(spark, root, "user_details")
    return write_snapshot(rows, f"{lake}/bronze/user_details", "load_id", load_id).select(
        *rows.columns, "load_id")


def refine(identity: DataFrame, details: DataFrame, as_of=None) -> DataFrame:
    """Silver rows: one per attribute row with a parent and a birth date."""
    i = identity.select(F.col("id"), "first_name", "last_name",
                        normalize_key(F.col("email")).alias("email"), "username")
    d = details.where(F.col("dob").isNotNull()).select(
        F.col("id").alias("detail_id"), F.col("critical_user_id").alias("id"),
        "gender", "address", "postcode", "dob", "registered", "phone", "picture")
    joined = d.join(i, "id")
    return joined.select(
        "detail_id", "id", "first_name", "last_name", "email", "username", "gender", "address",
        "postcode", "dob", "registered", "phone", "picture", age_at(F.col("dob"), _as_of(as_of)).alias("age"))


def _silver(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = _setting(spark, "as_of", as_of, DEFAULT_AS_OF)
    return refine(read_table(spark, root, "secret_users"), read_table(spark, root, "user_details"), as_of)


def silver_profiles(spark: SparkSession, root: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Cleaned profiles, written to the lake's silver table."""
    lake = lake or scratch_path(spark, "lake")
    path = f"{lake}/silver/profiles"
    _silver(spark, root, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def summarize(silver: DataFrame) -> DataFrame:
    """Gold counts by gender, age decade and registration month."""
    return silver.groupBy(
        "gender",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_decade"),
        F.trunc(F.col("registered"), "month").alias("registered_month"),
    ).agg(F.count(F.lit(1)).alias("profiles"))


def gold_profile_summary(spark: SparkSession, root: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Gold summary of cleaned profiles, written to the lake."""
    lake = lake or scratch_path(spark, "lake")
    path = f"{lake}/gold/profile_summary"
    summarize(_silver(spark, root, as_of)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_age_quantiles(spark: SparkSession, root: str, as_of=None, accuracy: int = 10000) -> DataFrame:
    """Approximate age quantiles of cleaned profiles."""
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    s = _silver(spark, root, as_of)
    agg = s.agg(F.percentile_approx("age", qs, accuracy).alias("_a"))
    rows = agg.where(F.col("_a").isNotNull()).select(F.posexplode("_a"))
    qcol = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("pos") + 1)
    return rows.select(qcol.alias("q"), F.col("col").cast("int").alias("age"))


def unify(recent: DataFrame, batch: DataFrame, key: str = "email") -> DataFrame:
    """Recent rows, plus batch rows whose key no recent row holds."""
    older = batch.join(recent.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return recent.unionByName(older)


def serving_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One view over the keyed speed store and the batch silver profiles."""
    k = read_table(spark, root, "keyed_users")
    conv = {"email": normalize_key(F.col("email")),
            "dob": utc_wallclock(keyed_text_instant(F.col("dob"))),
            "registered": utc_wallclock(keyed_text_instant(F.col("registered")))}
    recent = k.select(*[conv.get(f, F.col(f)).alias(f) for f in PROFILE_FIELDS], F.lit("speed").alias("source"))
    batch = _silver(spark, root).select(*PROFILE_FIELDS, F.lit("batch").alias("source"))
    return unify(recent, batch)


def speed_batch_differences(spark: SparkSession, root: str) -> DataFrame:
    """Fields on which the keyed store and the batch tables disagree, per email."""
    fields = ["username", "gender", "postcode", "phone", "address", "picture"]
    k = read_table(spark, root, "keyed_users")
    speed = k.select(normalize_key(F.col("email")).alias("_e"), "email", "first_name", "last_name",
                     *[F.col(f).alias(f"s_{f}") for f in fields])
    i = read_table(spark, root, "secret_users").select("id", normalize_key(F.col("email")).alias("_e"), "username")
    d = read_table(spark, root, "user_details").select(
        F.col("id").alias("detail_id"), F.col("critical_user_id").alias("id"),
        *[f for f in fields if f != "username"])
    batch = d.join(i, "id").select("_e", "detail_id", *[F.col(f).alias(f"b_{f}") for f in fields])
    pairs = speed.where(F.col("_e").isNotNull()).join(batch, "_e")
    diffs = F.array(*[F.when(~F.col(f"s_{f}").eqNullSafe(F.col(f"b_{f}")),
                             F.struct(F.lit(f).alias("field"), F.col(f"s_{f}").alias("speed_value"),
                                      F.col(f"b_{f}").alias("batch_value"))) for f in fields])
    return pairs.select("email", "first_name", "last_name", "detail_id",
                        F.explode(F.array_compact(diffs)).alias("d")).select(
        "email", "first_name", "last_name", "detail_id", "d.field", "d.speed_value", "d.batch_value")
