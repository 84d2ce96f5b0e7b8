"""From the API to the target tables in one run.

The ingest job publishes complete profiles and inserts them into landing; the profile
stream reads the messages back into archive, staging and keyed store; the split load takes
new staging rows into the identity and attribute tables.  Every part skips what it has
finished, so a run that stopped anywhere is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans.api import INGESTED_SCHEMAS, ingest, ingested
from recordflow.plans.load import IDENTITY_SCHEMA, run_split_load
from recordflow.session import read_table, scratch_path
from recordflow.sinks.commit import LOADS_SCHEMA, committed
from recordflow.sinks.parquet import read_batches, read_or_empty
from recordflow.specs import PROFILE_FIELDS
from recordflow.streaming.pipeline import STAGING_SCHEMA, ProfileStream
from recordflow.streaming.runner import run_available

TOPIC = "users_created"
STORES = ("landing_users", "staged_users", "keyed_users", "secret_users", "user_details")


def published_stream(spark: SparkSession, lake: str) -> DataFrame:
    """The messages that the ingest job published, as a stream with the columns of a topic.

    The fetch id serves as offset, so messages published together keep the order of their
    fetches, and one that was published twice is the same message.
    """
    # A repeated run replaces its files; the messages of missing ones are in the new files.
    rows = (spark.readStream.schema(INGESTED_SCHEMAS["topic"]).option("ignoreMissingFiles", "true")
            .parquet(f"{lake}/topic"))
    return rows.select("key", "value", F.lit(TOPIC).alias("topic"), F.lit(0).alias("partition"),
                       F.col("fetch_id").alias("offset"), F.col("published_at").alias("timestamp"),
                       F.lit(0).alias("timestampType"))


def load_new_batches(stream: ProfileStream, identity: DataFrame, details: DataFrame, lake: str) -> None:
    """Load the staging rows of all batches after the last loaded one, as one commit in ``lake``."""
    loads = read_or_empty(stream.spark, f"{lake}/_loads", LOADS_SCHEMA)
    batch = F.regexp_extract("load_id", r"^batch-(\d+)", 1).try_cast("bigint")
    loaded = loads.agg(F.max(batch).alias("last")).first()["last"]
    staged = read_batches(stream.spark, stream.path("staging"), STAGING_SCHEMA)
    if loaded is not None:
        staged = staged.where(F.col("batch_id") > loaded)
    last = staged.agg(F.max("batch_id").alias("last")).first()["last"]
    if last is not None:
        run_split_load(staged.select("id", *PROFILE_FIELDS), identity, details, lake, f"batch-{last}")


def carry_profiles(spark: SparkSession, log: DataFrame, stores: dict[str, DataFrame], lake: str, run_id: str,
                   publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Carry the profiles of the fetch log ``log`` into all stores below ``lake``.

    ``stores`` has the tables named in :data:`STORES` as they were before the first run.
    ``publish`` gets the messages too, to send them to a broker.  Returns the complete
    fetches of all runs with ``staged_id`` (null if staging refused the profile) and
    ``loaded`` (whether the identity table took it).

    A retry after a stop, with the same arguments, ends with the rows of one uninterrupted
    run; a later run carries only fetches that are new.
    """
    ingest(spark, log, stores["landing_users"], lake, run_id, publish)
    stream = ProfileStream(spark, f"{lake}/stream", stores["staged_users"], stores["keyed_users"])
    run_available(published_stream(spark, lake), stream, f"{lake}/stream/_checkpoint")
    load_new_batches(stream, stores["secret_users"], stores["user_details"], f"{lake}/warehouse")
    staged = stream.staging().select(F.col("offset").alias("fetch_id"), F.col("id").alias("staged_id"))
    loaded = committed(spark, f"{lake}/warehouse", "identity", IDENTITY_SCHEMA).select(
        F.col("id").alias("staged_id"), F.lit(True).alias("loaded"))
    return (ingested(spark, lake, "profiles").select("fetch_id").join(staged, "fetch_id", "left")
            .join(loaded, "staged_id", "left").select("fetch_id", "staged_id", F.coalesce("loaded", F.lit(False)).alias("loaded")))


def api_to_warehouse(spark: SparkSession, root: str, lake: str | None = None, run_id: str = "run-1") -> DataFrame:
    """Carry all API fetches to the identity and attribute tables; return how far each profile came."""
    lake = lake or scratch_path(spark, "flow")
    stores = {name: read_table(spark, root, name) for name in STORES}
    return carry_profiles(spark, read_table(spark, root, "api_responses"), stores, lake, run_id)
