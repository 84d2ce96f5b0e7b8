"""Jobs over the profile topic (``topic_messages``).

Each job is a function of ``(spark, root)`` where ``root`` is the folder
holding the tables as ``<name>.parquet``; it returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.profile import message_text
from recordflow.functions.text import casefold_rtrim, email_domain, normalize_key
from recordflow.functions.coerce import landing_postcode
from recordflow.functions.timestamps import iso_instant, iso_wallclock, utc_date
from recordflow.operators.graph import connected_components
from recordflow.operators.history import change_history, running_max_before
from recordflow.operators.ordering import dense_ordinals
from recordflow.operators.unique import first_wins
from recordflow.operators.upsert import latest_per_key
from recordflow.operators.skew import dealt_out
from recordflow.session import read_table
from recordflow.sources.topic import MESSAGE_ORDER, classified_messages, distinct_messages, parsed_messages
from recordflow.specs import PROFILE_FIELDS
from recordflow.streaming.pipeline import preview

PROFILE_KEY = ["first_name", "last_name", "email"]


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parsed_messages(_topic(spark, root))


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message values parsed into the eleven nullable profile text fields."""
    return _parsed(spark, root).select("partition", "offset", *PROFILE_FIELDS)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose value is not a JSON object, with the payload and a reason."""
    msgs = classified_messages(_topic(spark, root), keep_value=True)
    return msgs.where(F.col("status") != "ok").select(
        "partition", "offset", F.col("status").alias("reason"), message_text(F.col("value")).alias("payload"))


def parse_profile_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Birth and registration text of parsed messages as instants; bad text gives null."""
    return _parsed(spark, root).select(
        "partition", "offset", iso_instant(F.col("dob")).alias("dob"),
        iso_instant(F.col("registered")).alias("registered"))


def coerce_landing_types(spark: SparkSession, root: str) -> DataFrame:
    """Parsed fields converted to the landing table's types, flagging failed conversions."""
    p = _parsed(spark, root)
    out = p.select(
        "partition", "offset",
        landing_postcode(F.col("postcode")).alias("postcode"),
        iso_wallclock(F.col("dob")).alias("dob"),
        iso_wallclock(F.col("registered")).alias("registered"),
        F.col("postcode").alias("_pc"), F.col("dob").alias("_dob"), F.col("registered").alias("_reg"),
    )
    failed = (
        (F.col("_pc").isNotNull() & F.col("postcode").isNull())
        | (F.col("_dob").isNotNull() & F.col("dob").isNull())
        | (F.col("_reg").isNotNull() & F.col("registered").isNull())
    )
    return out.withColumn("ok", ~failed).drop("_pc", "_dob", "_reg")


def null_rates_per_field(spark: SparkSession, root: str) -> DataFrame:
    """Share of null or missing values per profile field, over all parsed messages."""
    p = _parsed(spark, root)
    agg = p.agg(F.count(F.lit(1)).alias("messages"),
                *[F.count_if(F.col(f).isNull()).alias(f) for f in PROFILE_FIELDS])
    stacked = agg.select(
        "messages",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("nulls"))
                            for f in PROFILE_FIELDS])).alias("s"))
    return stacked.where(F.col("messages") > 0).select(
        "s.field", "messages", F.col("s.nulls").cast("bigint").alias("nulls"),
        (F.col("s.nulls") / F.col("messages")).alias("null_share"))


def latest_profile_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The current record of each person: the latest message per (first_name, last_name, email)."""
    p = _parsed(spark, root).drop("topic")
    latest = latest_per_key(p, PROFILE_KEY, list(MESSAGE_ORDER))
    return latest.select(
        *[iso_instant(F.col(f)).alias(f) if f in ("dob", "registered") else F.col(f) for f in PROFILE_FIELDS])


def busiest_profiles(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The profile keys with the most messages, to watch for skew."""
    p = _parsed(spark, root).select(*PROFILE_KEY)
    # One map-side combined count per key; null-key groups count toward the total only.
    grouped = p.groupBy(*PROFILE_KEY).agg(F.count(F.lit(1)).alias("messages"))
    total = grouped.agg(F.sum("messages").alias("_total"))
    counts = grouped.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                           & F.col("email").isNotNull())
    order = [F.col("messages").desc(), F.col("first_name"), F.col("last_name"), F.col("email")]
    topk = counts.orderBy(*order).limit(top)
    ranked = topk.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # The total is a single row.
    return ranked.crossJoin(F.broadcast(total)).select(
        "rank", *PROFILE_KEY, "messages", (F.col("messages") / F.col("_total")).alias("share"))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages read more than once, and payloads published at more than one offset."""
    t = _topic(spark, root)
    reread = (t.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1)
              .select(F.lit("reread").alias("kind"), "partition", "offset", "copies"))
    present = F.col("value").isNotNull() & (F.octet_length("value") > 0)
    digest = F.sha2(F.col("value"), 256).alias("_digest")
    # Phase 1 moves only digests: payloads of messages sent once never travel
    # through a shuffle.
    ids = distinct_messages(t.where(present).select("topic", "partition", "offset", digest))
    repeated = ids.groupBy("_digest").count().where(F.col("count") > 1).select("_digest")
    # Phase 2 compares the actual bytes of the candidates only.
    cand = t.where(present).select("topic", "partition", "offset", "timestamp", "value", digest)
    cand = distinct_messages(cand.join(repeated, "_digest", "left_semi"))
    first = F.min(F.struct(*[F.col(c) for c in MESSAGE_ORDER]))
    resent = (cand.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
              .where(F.col("copies") > 1)
              .select(F.lit("resent").alias("kind"), F.col("_first.partition").alias("partition"),
                      F.col("_first.offset").alias("offset"), "copies"))
    return reread.unionByName(resent)


def late_message_report(spark: SparkSession, root: str, threshold_minutes: int = 10) -> DataFrame:
    """Messages whose producer time is far behind an earlier offset of the same partition."""
    msgs = distinct_messages(_topic(spark, root).select("topic", "partition", "offset", "timestamp"))
    with_ahead = running_max_before(msgs, "partition", "offset", "timestamp", "ahead")
    lag_us = F.unix_micros("ahead") - F.unix_micros("timestamp")
    return with_ahead.where(lag_us > threshold_minutes * 60 * 1_000_000).select(
        "partition", "offset", "timestamp", F.floor(lag_us / 1000).cast("bigint").alias("lag_ms"))


def batch_preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The first parsed messages in message order, fields as parsed text."""
    return preview(_parsed(spark, root), rows)


def first_wins_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Messages kept by two exact-text unique columns (email, username), first come first kept."""
    p = _parsed(spark, root).select("partition", "offset", "timestamp", "email", "username")
    kept = first_wins(p, ["email", "username"], list(MESSAGE_ORDER))
    return kept.where("kept").select("partition", "offset", "email", "username")


def first_wins_unique_keys_ci(spark: SparkSession, root: str) -> DataFrame:
    """The same first-wins rule, keys compared ignoring case and trailing spaces."""
    p = _parsed(spark, root).select(
        "partition", "offset", "timestamp", "email", "username",
        casefold_rtrim(F.col("email")).alias("_email"), casefold_rtrim(F.col("username")).alias("_user"))
    kept = first_wins(p, ["_email", "_user"], list(MESSAGE_ORDER))
    return kept.where("kept").select("partition", "offset", "email", "username")


def assign_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids for parsed messages in message order, continuing after staging's largest id."""
    p = _parsed(spark, root).select("partition", "offset", "timestamp")
    top = read_table(spark, root, "staged_users").agg(F.max("id").alias("m")).first()["m"] or 0
    return dense_ordinals(p, list(MESSAGE_ORDER), "id", start=int(top) + 1).select("partition", "offset", "id")


def linked_profile_groups(spark: SparkSession, root: str) -> DataFrame:
    """Messages grouped into people by shared (normalised) email or username, transitively."""
    p = _parsed(spark, root).select(
        "partition", "offset", "timestamp",
        normalize_key(F.col("email")).alias("_email"), normalize_key(F.col("username")).alias("_user"))
    nodes = dense_ordinals(p, list(MESSAGE_ORDER), "_node", start=0)
    comp = connected_components(nodes, "_node", ["_email", "_user"], "_group")
    comp = comp.select("partition", "offset", "timestamp", "_group")
    first = F.min(F.struct(*[F.col(c) for c in MESSAGE_ORDER]))
    heads = comp.groupBy("_group").agg(first.alias("_first"), F.count(F.lit(1)).alias("group_size"))
    return comp.join(dealt_out(heads), "_group").select(
        "partition", "offset", F.col("_first.partition").alias("group_partition"),
        F.col("_first.offset").alias("group_offset"), "group_size")


def profile_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity-dated versions of each person's profile, one per change."""
    p = _parsed(spark, root).where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("email").isNotNull())
    p = dense_ordinals(p.drop("topic"), list(MESSAGE_ORDER), "_ord", start=0)
    tracked = ["gender", "address", "postcode", "username", "dob", "registered", "phone", "picture"]
    hist = change_history(p, PROFILE_KEY, "_ord", tracked, valid_from="timestamp")
    return hist.select(*PROFILE_KEY, *tracked, "valid_from", "valid_to", "is_current", "partition", "offset")


def approx_distinct_emails_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (normalised) emails per UTC day, from mergeable sketches."""
    p = _parsed(spark, root).where(F.col("email").isNotNull())
    return p.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct(normalize_key(F.col("email")), rsd).cast("double").alias("distinct_emails"))


def approx_top_domains(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The most frequent email domains of parsed messages.

    Domains are few, so per-domain counts are combined map-side and are
    exact; only the top of the list travels to the final task.
    """
    p = _parsed(spark, root)
    d = p.select(email_domain(F.col("email")).alias("domain")).where(F.col("domain").isNotNull())
    counts = d.groupBy("domain").agg(F.count(F.lit(1)).cast("double").alias("messages"))
    order = [F.col("messages").desc(), F.col("domain")]
    topk = counts.orderBy(*order).limit(top)
    return topk.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "domain", "messages")


def approx_value_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of message value size per topic partition."""
    qs = [0.5, 0.9, 0.99]
    msgs = distinct_messages(_topic(spark, root).select("topic", "partition", "offset", "value"))
    sized = msgs.where(F.col("value").isNotNull()).select("partition", F.octet_length("value").alias("size"))
    agg = sized.groupBy("partition").agg(
        F.percentile_approx("size", qs, accuracy).alias("_q"), F.max("size").alias("max_bytes"))
    rows = agg.select("partition", "max_bytes", F.posexplode(F.array_append("_q", F.col("max_bytes"))))
    qcol = F.element_at(F.array(*[F.lit(q) for q in qs + [1.0]]), F.col("pos") + 1)
    return rows.select("partition", qcol.alias("q"), F.col("col").cast("bigint").alias("bytes"),
                       F.col("max_bytes").cast("bigint").alias("max_bytes"))


def profile_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per person: how many messages, when first and last seen, when the profile last changed.

    ``idle_seconds`` is the time from the person's last message to the
    latest producer time on the topic; many messages with a single
    version point at a producer repeating itself (a monitoring account),
    a long idle time at a person who stopped appearing.
    """
    p = _parsed(spark, root).where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("email").isNotNull())
    p = dense_ordinals(p.drop("topic"), list(MESSAGE_ORDER), "_ord", start=0)
    tracked = ["gender", "address", "postcode", "username", "dob", "registered", "phone", "picture"]
    versions = change_history(p, PROFILE_KEY, "_ord", tracked, valid_from="timestamp")
    per_version = versions.groupBy(*PROFILE_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.max("valid_from").alias("last_change"))
    per_key = p.groupBy(*PROFILE_KEY).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    # The latest producer time over the whole topic is a single row.
    latest = _topic(spark, root).agg(F.max("timestamp").alias("_latest"))
    out = per_key.join(per_version, PROFILE_KEY).crossJoin(F.broadcast(latest))
    idle = (F.unix_micros(F.col("_latest")) - F.unix_micros(F.col("last_seen"))) / F.lit(1_000_000)
    return out.select(*PROFILE_KEY, "messages", "versions", "first_seen", "last_seen", "last_change",
                      idle.cast("double").alias("idle_seconds"))
