"""Sources and sinks that talk to outside systems, exercised without any server.

The JDBC tests use an in-memory embedded Derby database inside the Spark
JVM; the HTTP test injects a fetch function.  Response bodies below are
made up for the test.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from recordflow.sinks.jdbc import jdbc_append
from recordflow.sources.api import http_fetch
from recordflow.sources.jdbc import jdbc_scan


def _derby_url():
    return f"jdbc:derby:memory:rf{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_append_then_parallel_scan_reads_every_row_once(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    staged = spark.read.parquet(f"{root}/staged_users.parquet").select("id", "username").where(
        F.col("username").isNotNull())
    url = _derby_url()
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc_append(staged.where(F.col("id") % 2 == 0), url, "STAGED", props, batchsize=100)
    jdbc_append(staged.where(F.col("id") % 2 == 1), url, "STAGED", props, num_partitions=2)
    back = jdbc_scan(spark, url, "STAGED", "id", num_partitions=5, properties=props)
    assert back.rdd.getNumPartitions() == 5
    ids = [r[0] for r in back.select("id").collect()]
    assert sorted(ids) == sorted(r.id for r in staged.collect())


def test_http_fetch_runs_an_injected_fetch_per_request(spark):
    calls = []

    def fake_fetch(url, timeout):
        calls.append(url)
        return 200, '{"results": [{"email": "made.up@example.test"}]}', None

    requests = spark.range(0, 12, numPartitions=3).withColumnRenamed("id", "seq")
    got = http_fetch(requests, "http://api.invalid/profile", fetch=fake_fetch).collect()
    assert sorted(r.seq for r in got) == list(range(12))
    assert all(r.status == 200 and r.error is None for r in got)


def test_http_fetch_reports_failures_without_status(spark):
    def failing(url, timeout):
        return None, None, "connection refused"

    got = http_fetch(spark.range(3).withColumnRenamed("id", "seq"), "http://api.invalid", fetch=failing).collect()
    assert all(r.status is None and r.body is None and r.error for r in got)


def test_poll_stream_fetches_at_a_limited_rate_and_stops(spark, lake):
    from recordflow.streaming.poll import poll_api

    def fake_fetch(url, timeout):
        # A made-up envelope; no request leaves the process.
        return 200, '{"results": [{"email": "made.up@example.test"}]}', None

    got = poll_api(spark, "http://api.invalid/profile", f"{lake}/fetches", f"{lake}/ck", "run-1",
                   duration_seconds=6, interval_seconds=1, fetch=fake_fetch)
    rows = got.collect()
    assert 1 <= len(rows) <= 8
    assert len({r.seq for r in rows}) == len(rows)
    assert all(r.status == 200 and r.run_id == "run-1" for r in rows)
    assert not any(q.isActive for q in spark.streams.active)


def test_jdbc_scan_of_an_empty_table(spark):
    url = _derby_url()
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc_append(spark.createDataFrame([], "id BIGINT, email STRING"), url, "EMPTY_T", props)
    assert jdbc_scan(spark, url, "EMPTY_T", "id", num_partitions=4, properties=props).count() == 0


def test_poll_then_ingest_publishes_and_lands(spark, lake):
    import json

    from recordflow.plans.api import ingest
    from recordflow.streaming.poll import as_fetch_log, poll_api

    # A made-up profile in the API's envelope shape.
    profile = {"gender": "female", "name": {"first": "Made", "last": "Up"},
               "location": {"street": {"number": 1, "name": "Test Road"}, "city": "Nowhere",
                            "state": "None State", "country": "Testland", "postcode": "01234"},
               "email": "made.up@example.test", "login": {"username": "madeup"},
               "dob": {"date": "1990-01-01T00:00:00.000Z"}, "registered": {"date": "2020-01-01T00:00:00.000Z"},
               "phone": "555-0100", "picture": {"medium": "https://example.test/m.jpg"}}
    body = json.dumps({"results": [profile]})

    def fake_fetch(url, timeout):
        return 200, body, None

    polled = poll_api(spark, "http://api.invalid/profile", f"{lake}/fetches", f"{lake}/ck", "run-1",
                      duration_seconds=5, interval_seconds=1, fetch=fake_fetch)
    log = as_fetch_log(polled, 1)
    n = log.count()
    assert n >= 1
    landing = spark.createDataFrame([], "first_name STRING, last_name STRING, gender STRING, address STRING, "
                                        "postcode INT, email STRING, username STRING, dob TIMESTAMP_NTZ, "
                                        "registered TIMESTAMP_NTZ, phone STRING, picture STRING")
    result = ingest(spark, log, landing, f"{lake}/ingest", "run-1")
    # Every fetch is published; the same person lands once, the rest are refused as duplicates.
    assert result == {"published": n, "landed": 1, "refused": n - 1}
    landed = spark.read.parquet(f"{lake}/ingest/landing").collect()
    assert landed[0].postcode == 1234 and landed[0].address == "1 Test Road, Nowhere, None State, Testland"
