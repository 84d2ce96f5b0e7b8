"""Jobs over the staging table and the identity, attribute and keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import address_country, email_domain, email_problem, normalize_key
from recordflow.functions.timestamps import keyed_text
from recordflow.operators.rules import (absent_children, column_rule_violations as rule_rows,
                                        orphans, primary_key_conflicts)
from recordflow.operators.unique import insert_absent_any_key as absent_any_key
from recordflow.session import read_table
from recordflow.sources.jdbc import parquet_scan
from recordflow.specs import ATTRIBUTE_FIELDS, IDENTITY_FIELDS, PROFILE_LENGTHS, STAGING


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_users")


def scan_staging_parallel(spark: SparkSession, root: str) -> DataFrame:
    """The whole staging table, read in parallel splits; no row lost or repeated."""
    return parquet_scan(spark, f"{root}/staged_users.parquet").select(*STAGING.column_names)


def split_identity_columns(spark: SparkSession, root: str) -> DataFrame:
    """The identifying columns of each staging row, for the protected identity table."""
    return _staged(spark, root).select("id", *IDENTITY_FIELDS)


def split_attribute_columns(spark: SparkSession, root: str) -> DataFrame:
    """The other columns of each staging row, linked to the identity row by the staging id."""
    return _staged(spark, root).select(F.col("id").alias("critical_user_id"), *ATTRIBUTE_FIELDS)


def keyed_text_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Staging timestamps written as the keyed store's text (UTC, milliseconds)."""
    s = _staged(spark, root)
    return s.select("id", keyed_text(F.col("dob")).alias("dob"), keyed_text(F.col("registered")).alias("registered"))


def column_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per staging row and broken required-column or length rule."""
    return rule_rows(_staged(spark, root), "id", list(IDENTITY_FIELDS), PROFILE_LENGTHS)


def email_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Staging emails that differ only in case or surrounding white space."""
    s = _staged(spark, root).select("id", "email", normalize_key(F.col("email")).alias("normalized"))
    s = s.where(F.col("normalized").isNotNull())
    groups = s.groupBy("normalized").agg(F.count(F.lit(1)).alias("group_rows")).where(F.col("group_rows") > 1)
    return s.join(groups, "normalized").select("id", "email", "normalized", "group_rows")


def keyed_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Keyed-store rows whose keys differ only in case or surrounding white space."""
    k = read_table(spark, root, "keyed_users").select("first_name", "last_name", "email")
    norm = [normalize_key(F.col(c)).alias(f"_n_{c}") for c in ("first_name", "last_name", "email")]
    k = k.select("*", *norm)
    nkeys = ["_n_first_name", "_n_last_name", "_n_email"]
    groups = k.groupBy(*nkeys).agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    return k.join(groups, nkeys).select("first_name", "last_name", "email", "variants")


def profiles_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Staging profiles per country, the last part of the one-line address."""
    s = _staged(spark, root)
    return s.groupBy(address_country(F.col("address")).alias("country")).agg(F.count(F.lit(1)).alias("profiles"))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staging profiles per (lower-cased) email domain."""
    s = _staged(spark, root)
    return s.groupBy(email_domain(F.col("email")).alias("domain")).agg(F.count(F.lit(1)).alias("profiles"))


def invalid_email_report(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose email is missing or not plausibly formed, with the first problem."""
    s = _staged(spark, root).select("id", "email", email_problem(F.col("email")).alias("problem"))
    return s.where(F.col("problem").isNotNull())


def reconcile_staging_identity(spark: SparkSession, root: str) -> DataFrame:
    """Ids found in only one of staging and the identity table."""
    s = _staged(spark, root).select("id", "email")
    i = read_table(spark, root, "secret_users").select("id", "email")
    only_s = s.join(i.select("id"), "id", "left_anti").select("id", F.lit("staging_only").alias("side"), "email")
    only_i = i.join(s.select("id"), "id", "left_anti").select("id", F.lit("identity_only").alias("side"), "email")
    return only_s.unionByName(only_i)


def insert_absent_any_key(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose email and username the identity table holds under no row."""
    s = _staged(spark, root).select("id", "email", "username")
    return absent_any_key(s, read_table(spark, root, "secret_users"), ["email", "username"])


def insert_absent_details(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose id has no attribute row yet."""
    return absent_children(_staged(spark, root).select("id"), read_table(spark, root, "user_details"))


def orphan_details(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows whose critical_user_id has no identity row."""
    d = read_table(spark, root, "user_details").select("id", "critical_user_id")
    return orphans(d, read_table(spark, root, "secret_users"), "critical_user_id")


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose id the identity table holds for a different person."""
    s = _staged(spark, root).select("id", "email", "username")
    conflicts = primary_key_conflicts(s, read_table(spark, root, "secret_users"))
    return conflicts.select("id", "email", "username", "held_email", "held_username")
