"""Jobs over the API fetch log (``api_responses``) and the landing table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.coerce import landing_postcode
from recordflow.functions.profile import encode_profile
from recordflow.functions.timestamps import iso_instant, iso_wallclock, utc_date
from recordflow.operators.history import DEFAULT_BUCKET_ROWS, next_filled
from recordflow.operators.ordering import dense_ordinals
from recordflow.operators.rules import breaks_length
from recordflow.operators.skew import dealt_out
from recordflow.operators.unique import first_wins, held_by_target
from recordflow.session import cut_lineage, read_table, scratch_path
from recordflow.sinks.commit import unused_id
from recordflow.sinks.journal import Journal
from recordflow.sinks.parquet import read_batches, read_or_empty, write_partition
from recordflow.sources.api import complete_profiles, distinct_fetches, fetch_records, is_success
from recordflow.sources.topic import classified_messages, stream_path
from recordflow.specs import LANDING, PROFILE_FIELDS
from recordflow.streaming.runner import run_available

RUN_SECONDS = 60


def _api(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def fetch_profile_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Bodies of successful fetches, copied unchanged; failed fetches give no record."""
    f = distinct_fetches(_api(spark, root))
    return f.where(is_success(F.col("status")) & F.col("body").isNotNull()).select(
        "fetch_id", "run_id", "fetched_at", "body")


def unwrap_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The first profile of each successful envelope as JSON text, and how many more it held."""
    r = fetch_records(_api(spark, root), record_json=True).where(F.col("has_record"))
    return r.select("fetch_id", "record", "extra")


def complete_records(spark: SparkSession, root: str) -> DataFrame:
    """Fetches whose first profile has all fifteen flattened paths (a JSON null leaf passes)."""
    return fetch_records(_api(spark, root)).where(F.col("complete")).select("fetch_id")


def flatten_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each first profile mapped to the eleven flat columns with a one-line address."""
    r = fetch_records(_api(spark, root)).where(F.col("has_record"))
    return r.select("fetch_id", *PROFILE_FIELDS)


def _messages(profiles: DataFrame) -> DataFrame:
    """Flat profiles as keyless UTF-8 JSON messages."""
    return profiles.select("fetch_id", F.lit(None).cast("binary").alias("key"), encode_profile().alias("value"))


def publish_profiles(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Append each complete flat profile to the topic files in ``lake``, once; return the messages there."""
    lake = lake or scratch_path(spark, "publish")
    published = read_or_empty(spark, f"{lake}/topic", INGESTED_SCHEMAS["topic"])
    new = complete_profiles(_api(spark, root)).join(published.select("fetch_id"), "fetch_id", "left_anti")
    write_partition(_messages(new), f"{lake}/topic", "run", uuid.uuid4().hex)
    return read_or_empty(spark, f"{lake}/topic", INGESTED_SCHEMAS["topic"]).select("fetch_id", "key", "value")


def api_daily_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of fetches by outcome, from transport failure to a complete profile."""
    r = fetch_records(_api(spark, root))
    status = F.col("status")
    outcome = (
        F.when(status.isNull(), "transport_errors")
        .when(~is_success(status), "http_errors")
        .when(~F.col("has_record"), "bad_body")
        .when(~F.col("complete"), "incomplete")
        .otherwise("complete")
    )
    r = r.select(utc_date(F.col("fetched_at")).alias("day"), outcome.alias("o"))
    kinds = ["transport_errors", "http_errors", "bad_body", "incomplete", "complete"]
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("fetches"),
        *[F.count_if(F.col("o") == k).alias(k) for k in kinds])


def poll_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per poll run: fetches made, succeeded, failed, and made after the run's time limit."""
    f = distinct_fetches(_api(spark, root))
    limit = F.col("run_started_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(RUN_SECONDS))
    status = F.col("status")
    return f.groupBy("run_id").agg(
        F.min("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(is_success(status) & F.col("body").isNotNull()).alias("ok"),
        F.count_if(status.isNotNull() & ~is_success(status)).alias("http_errors"),
        F.count_if(status.isNull()).alias("transport_errors"),
        F.count_if(F.col("fetched_at") >= limit).alias("overtime"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


# --- landing table -----------------------------------------------------------------

def landing_outcomes(profiles: DataFrame, landing: DataFrame, with_fields: bool = True,
                     narrow_target: bool = False) -> DataFrame:
    """Offer flat profiles (with ``fetch_id``) to the landing table, in fetch_id order.

    Adds ``accepted`` and ``reason`` (first that applies: ``postcode``,
    ``timestamp``, ``length``, ``duplicate``).  A refused row blocks nothing.
    Without ``with_fields`` only ``fetch_id``, ``accepted`` and ``reason``
    are returned.  ``narrow_target`` suits one run's fetches against a large
    landing table (see :func:`recordflow.operators.unique.insert_absent_any_key`).
    """
    pc = F.col("postcode")
    bad_ts = ((F.col("dob").isNotNull() & iso_instant(F.col("dob")).isNull())
              | (F.col("registered").isNotNull() & iso_instant(F.col("registered")).isNull()))
    early = (
        F.when(pc.isNotNull() & landing_postcode(pc).isNull(), F.lit("postcode"))
        .when(bad_ts, F.lit("timestamp"))
        .when(breaks_length(LANDING.lengths), F.lit("length"))
    )
    # The rule steps read these columns several times; store them once.
    marked = cut_lineage(profiles.select("fetch_id", "email", "username", early.alias("_early")))
    cand = marked.where(F.col("_early").isNull()).select("fetch_id", "email", "username")
    held = held_by_target(cand, landing, ["email", "username"], ["fetch_id"], "_held",
                          narrow_target=narrow_target)
    fresh = held.where(~F.col("_held")).select("fetch_id", "email", "username")
    kept = first_wins(fresh, ["email", "username"], ["fetch_id"]).select("fetch_id", "kept")
    out = marked.join(kept, "fetch_id", "left")
    reason = F.coalesce(F.col("_early"), F.when(~F.coalesce(F.col("kept"), F.lit(False)), F.lit("duplicate")))
    out = out.select("fetch_id", reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())
    return profiles.join(out, "fetch_id") if with_fields else out.select("fetch_id", "accepted", "reason")


def landing_rows(accepted: DataFrame) -> DataFrame:
    """Accepted flat profiles in the landing table's types."""
    conv = {"postcode": landing_postcode(F.col("postcode")),
            "dob": iso_wallclock(F.col("dob")), "registered": iso_wallclock(F.col("registered"))}
    return accepted.select(*[conv.get(f, F.col(f)).alias(f) for f in PROFILE_FIELDS])


def landing_tolerant_insert(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Offer each complete API profile to the landing table: accepted, or refused with a reason.

    Accepted rows are appended to ``<lake>/landing``; rows appended by earlier calls
    count as part of the landing table, so a second call adds nothing.
    """
    lake = lake or scratch_path(spark, "landing")
    landed = read_or_empty(spark, f"{lake}/landing", INGESTED_SCHEMAS["landing"]).drop("run")
    target = read_table(spark, root, "landing_users").unionByName(landed)
    outcomes = cut_lineage(landing_outcomes(complete_profiles(_api(spark, root)), target))
    write_partition(landing_rows(outcomes.where("accepted")), f"{lake}/landing", "run", uuid.uuid4().hex)
    return outcomes.select("fetch_id", "accepted", "reason")


def ingest_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fetches counted by how ingest ends for them: no record, landed, or refused with a reason."""
    api = _api(spark, root)
    fetches = distinct_fetches(api).select("fetch_id")
    outcomes = landing_outcomes(complete_profiles(api), read_table(spark, root, "landing_users"),
                                with_fields=False)
    per_fetch = fetches.join(outcomes.select("fetch_id", "accepted", "reason"), "fetch_id", "left")
    outcome = (F.when(F.col("accepted").isNull(), F.lit("no_record"))
               .when(F.col("accepted"), F.lit("landed"))
               .otherwise(F.concat(F.lit("refused_"), F.col("reason"))))
    return per_fetch.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("fetches"))


RUNS_SCHEMA = "landed BIGINT, refused BIGINT, run STRING"
INGESTED_SCHEMAS = {
    "profiles": "fetch_id BIGINT, " + ", ".join(f"`{f}` STRING" for f in PROFILE_FIELDS) + ", run STRING",
    "topic": "fetch_id BIGINT, key BINARY, value BINARY, published_at TIMESTAMP, run STRING",
    "landing": ", ".join(f"`{c}` {t}" for c, t in LANDING.columns) + ", run STRING",
    "landing_rejects": "fetch_id BIGINT, reason STRING, run STRING",
}


def ingested(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The rows of ``profiles``, ``topic``, ``landing`` or ``landing_rejects`` that finished runs wrote."""
    finished = read_or_empty(spark, f"{lake}/_runs", RUNS_SCHEMA).select("run").distinct()
    return read_or_empty(spark, f"{lake}/{name}", INGESTED_SCHEMAS[name]).join(finished, "run", "left_semi")


def ingest(spark: SparkSession, api: DataFrame, landing_base: DataFrame, lake: str, run_id: str,
           publish: Callable[[DataFrame], None] | None = None) -> dict:
    """The ingest job: flatten complete fetches, publish them and insert them into landing.

    Writes under ``lake``: ``profiles/`` (the flat profiles, so that each body is parsed
    once), ``topic/`` (the file form of the topic, with the fetch id kept beside each
    message), ``landing/`` (accepted rows) and ``landing_rejects/``, each with one partition
    per run, and last ``_runs/``, which marks the run as finished.  Fetches of finished runs
    are skipped, so a rerun adds nothing.

    A journal keeps the steps of a run: a retry under its id continues after the last of
    them, and :func:`ingested` never shows what a stopped run left.  If another run has
    finished meanwhile, the retry starts anew.  A finished run is never rewritten; a further
    run under its id gets an id of its own.  ``publish`` also sends the messages elsewhere,
    such as to a broker; only a stop between sending and its journal entry sends them again.
    """
    finished = read_or_empty(spark, f"{lake}/_runs", RUNS_SCHEMA)
    run_id = unused_id(finished, "run", run_id)

    def written(name: str) -> DataFrame:
        return read_or_empty(spark, f"{lake}/{name}", INGESTED_SCHEMAS[name]).where(F.col("run") == run_id)

    def write(name: str, rows: DataFrame) -> None:
        write_partition(rows, f"{lake}/{name}", "run", run_id)

    def land() -> None:
        target = landing_base.unionByName(ingested(spark, lake, "landing").drop("run"))
        outcomes = landing_outcomes(written("profiles").drop("run"), target, narrow_target=True).cache()
        write("landing", landing_rows(outcomes.where("accepted")))
        write("landing_rejects", outcomes.where(~F.col("accepted")).select("fetch_id", "reason"))
        outcomes.unpersist()

    runs = finished.count()
    journal = Journal(spark, f"{lake}/_steps/{run_id}/{runs}")
    if not journal.has("profiles"):
        write("profiles", complete_profiles(api).join(
            ingested(spark, lake, "profiles").select("fetch_id"), "fetch_id", "left_anti"))
        if runs and written("profiles").isEmpty():
            return {"published": 0, "landed": 0, "refused": 0}
        journal.enter("profiles")
    journal.once("topic", lambda: write("topic", _messages(written("profiles")).withColumn(
        "published_at", F.current_timestamp())))
    if publish is not None:
        journal.once("publish", lambda: publish(written("topic").select("fetch_id", "key", "value")))
    journal.once("landing", land)
    landed, refused = written("landing").count(), written("landing_rejects").count()
    write_partition(spark.createDataFrame([(landed, refused)], "landed BIGINT, refused BIGINT"),
                    f"{lake}/_runs", "run", run_id)
    return {"published": landed + refused, "landed": landed, "refused": refused}


def ingest_profiles(spark: SparkSession, root: str, lake: str | None = None, run_id: str = "run-1") -> DataFrame:
    """Run the ingest job into a lake folder and return the flat profiles it produced.

    The landing table is the Parquet folder ``<lake>/landing``, created by
    the first run with the landing types (integer postcode, wall-clock
    timestamps) and one partition per run.
    """
    lake = lake or scratch_path(spark, "ingest")
    ingest(spark, _api(spark, root), read_table(spark, root, "landing_users"), lake, run_id)
    return ingested(spark, lake, "profiles").drop("run")


def poll_api_runs(spark: SparkSession, root: str, checkpoint: str | None = None,
                  out: str | None = None) -> DataFrame:
    """The fetch log read as a stream, keeping per run the fetches made within its duration.

    Each micro-batch drops fetches already seen in earlier batches and
    writes its own partition, so a replayed batch changes nothing.
    """
    base = scratch_path(spark, "poll")
    checkpoint = checkpoint or f"{base}/_checkpoint"
    out = out or f"{base}/runs"
    schema = read_table(spark, root, "api_responses").schema
    stream = spark.readStream.schema(schema).parquet(stream_path(f"{root}/api_responses.parquet"))
    result_schema = "run_id BIGINT, fetch_id BIGINT, fetched_at TIMESTAMP, ok BOOLEAN, batch_id BIGINT"
    limit = F.col("run_started_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(RUN_SECONDS))

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, out, result_schema, before=batch_id).select("fetch_id")
        fresh = distinct_fetches(batch).join(seen, "fetch_id", "left_anti")
        within = fresh.where((F.col("fetched_at") >= F.col("run_started_at")) & (F.col("fetched_at") < limit))
        rows = within.select("run_id", "fetch_id", "fetched_at",
                             F.coalesce(is_success(F.col("status")) & F.col("body").isNotNull(),
                                        F.lit(False)).alias("ok"))
        write_partition(rows, out, "batch_id", batch_id)

    run_available(stream, process, checkpoint)
    return read_batches(spark, out, result_schema).drop("batch_id")


def publication_delay(spark: SparkSession, root: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per complete fetch, the first later message with its username, and how long that took.

    Fetches without such a message have nulls: their profile was lost on the way, or has no
    username.  Only messages with a fetched username are sorted by time.
    """
    fetches = fetch_records(_api(spark, root)).where("complete").select("fetch_id", "fetched_at", "username")
    fetches = cut_lineage(fetches)
    named = fetches.where(F.col("username").isNotNull())
    sent = classified_messages(read_table(spark, root, "topic_messages")).select(
        "username", F.struct("timestamp", "partition", "offset").alias("message"))
    sent = sent.join(dealt_out(named.select("username").distinct()), "username", "left_semi")
    # At the same time the fetch comes first, so that it finds the message.
    events = named.select("username", "fetch_id", F.col("fetched_at").alias("at"), F.lit(0).alias("sent"),
                          F.lit(None).cast(sent.schema["message"].dataType).alias("message")).unionByName(
        sent.select("username", F.lit(None).cast("bigint").alias("fetch_id"), F.col("message.timestamp").alias("at"),
                    F.lit(1).alias("sent"), "message"))
    numbered = dense_ordinals(events, ["at", "sent", "message", "fetch_id"])
    found = next_filled(numbered, ["username"], "ordinal", "message", "next", bucket_rows).where("sent = 0")
    delay = (F.unix_micros("next.timestamp") - F.unix_micros("fetched_at")) / F.lit(1e6)
    return fetches.join(found.select("fetch_id", "next"), "fetch_id", "left").select(
        "fetch_id", F.col("next.partition").alias("message_partition"), F.col("next.offset").alias("message_offset"),
        F.col("next.timestamp").alias("published_at"), delay.alias("delay_seconds"))
