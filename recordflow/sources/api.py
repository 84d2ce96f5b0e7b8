"""The profile API: the fetch log and executor-side HTTP fetches.

The fetch log (``api_responses``) has one row per HTTP request made by a
poll run: ``fetch_id``, ``run_id``, ``run_started_at``, ``fetched_at``,
``status`` (null on a transport error), ``body`` and ``error``.  A retried
task may log one fetch twice, as identical rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.profile import envelope, flatten_record, is_complete
from recordflow.specs import PROFILE_FIELDS

FETCH_RESULT_SCHEMA = "seq BIGINT, status INT, body STRING, error STRING"


def distinct_fetches(api: DataFrame) -> DataFrame:
    """One row per fetch; repeated log rows of a fetch are copies."""
    return api.dropDuplicates(["fetch_id"])


def is_success(status: Column) -> Column:
    """HTTP status 200-299 (a null status, a transport error, is not)."""
    return status.between(200, 299)


def allow_repeated_keys(df: DataFrame) -> None:
    """Let the session parse JSON objects that name a key twice; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def fetch_records(api: DataFrame, record_json: bool = False, keep_body: bool = False) -> DataFrame:
    """One row per fetch with its first profile already extracted.

    Adds ``has_record`` (successful fetch whose body holds a non-empty
    ``results`` array), ``extra`` (further results), ``complete`` (all
    fifteen paths present) and the eleven flat profile columns; with
    ``record_json`` also ``record``, the first profile as JSON text.

    The body is parsed in one projection, where Spark evaluates the parse
    once per row, and only then de-duplicated, so that no shuffle carries
    bodies unless ``keep_body`` asks for them.  Filters on the parsed
    columns sit above the aggregate and cannot be pushed down into a
    filter that would parse the body again for every path.
    """
    allow_repeated_keys(api)
    env = F.when(is_success(F.col("status")), envelope(F.col("body")))
    first = env["first"]
    fields = [env.isNotNull().alias("has_record"), env["extra"].alias("extra"),
              F.coalesce(is_complete(first), F.lit(False)).alias("complete"), *flatten_record(first)]
    if record_json:
        fields.append(F.to_json(first).alias("record"))
    base = ["fetch_id", "run_id", "run_started_at", "fetched_at", "status"] + (["body"] if keep_body else [])
    return distinct_fetches(api.select(*base, F.struct(*fields).alias("_rec")).select(*base, "_rec.*"))


def complete_profiles(api: DataFrame) -> DataFrame:
    """One flat profile per fetch with a complete first record, with ``fetch_id``."""
    return fetch_records(api).where(F.col("complete")).select("fetch_id", *PROFILE_FIELDS)


def _urllib_fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, str(exc)
    except Exception as exc:  # transport failure: no status
        return None, None, str(exc)


def http_fetch(requests: DataFrame, url: str, fetch: Callable | None = None,
               timeout: float = 10.0, pause_seconds: float = 0.0) -> DataFrame:
    """Fetch ``url`` once per request row, on the executors.

    ``requests`` has a ``seq`` column; the result has ``seq``, ``status``,
    ``body`` and ``error``.  ``fetch(url, timeout)`` may be injected (for
    tests or another client); failures are paced like successes.  Store the
    result before fanning it out: the endpoint is not repeatable, so a
    recomputed partition could return different bodies.
    """
    fetch_fn = fetch or _urllib_fetch

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for seq in batch["seq"]:
                status, body, error = fetch_fn(url, timeout)
                out.append((int(seq), status, body, error))
                if pause_seconds:
                    time.sleep(pause_seconds)
            yield pd.DataFrame(out, columns=["seq", "status", "body", "error"]).astype(
                {"status": "Int32"})

    return requests.select("seq").mapInPandas(run, FETCH_RESULT_SCHEMA)
