"""Polling the profile API as a stream, at a limited rate for a limited time.

A ``rate-micro-batch`` source emits ``requests_per_batch`` request numbers
per trigger; each micro-batch fetches them on the executors
(:func:`recordflow.sources.api.http_fetch`) and stores the raw responses as
its own partition before anything else reads them, because the endpoint
returns a new random profile on every call and a recomputed partition would
see different data.  The query stops after ``duration_seconds``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.sinks.parquet import read_batches, write_partition
from recordflow.sources.api import http_fetch
from recordflow.streaming.runner import start

POLL_SCHEMA = ("seq BIGINT, status INT, body STRING, error STRING, run_id STRING, "
               "fetched_at TIMESTAMP, batch_id BIGINT")


def poll_api(spark: SparkSession, url: str, out: str, checkpoint: str, run_id: str,
             duration_seconds: float = 60, interval_seconds: float = 2, requests_per_batch: int = 1,
             fetch: Callable | None = None, timeout: float = 10.0) -> DataFrame:
    """Fetch ``url`` every ``interval_seconds`` for ``duration_seconds``; return the stored fetches."""
    requests = (spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", requests_per_batch).option("numPartitions", 1).load())

    def process(batch: DataFrame, batch_id: int) -> None:
        fetched = http_fetch(batch.select(F.col("value").alias("seq")), url, fetch, timeout)
        rows = fetched.select("*", F.lit(run_id).alias("run_id"), F.current_timestamp().alias("fetched_at"))
        write_partition(rows, out, "batch_id", batch_id)

    query = start(requests, process, checkpoint, interval=f"{interval_seconds} seconds")
    try:
        query.awaitTermination(duration_seconds)
    finally:
        query.stop()
    return read_batches(spark, out, POLL_SCHEMA).drop("batch_id")


def as_fetch_log(polled: DataFrame, run_number: int, run_started_at: str | None = None) -> DataFrame:
    """Stored poll responses in the shape of the fetch log the ingest job reads.

    Fetch ids are unique across runs: ``run_number * 2^32 + seq``.  Without
    ``run_started_at`` the run starts at its first fetch.
    """
    started = (F.lit(run_started_at).cast("timestamp") if run_started_at
               else F.min("fetched_at").over(Window.partitionBy("run_id")))
    return polled.select(
        (F.lit(run_number).cast("bigint") * F.lit(1 << 32) + F.col("seq")).alias("fetch_id"),
        F.lit(run_number).cast("bigint").alias("run_id"),
        started.alias("run_started_at"), "fetched_at", "status", "body", "error")
