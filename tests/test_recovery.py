"""Loads that stop, repeat or start from nothing end with the rows of one uninterrupted run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordflow.functions.coerce import landing_postcode
from recordflow.functions.profile import parse_message
from recordflow.functions.timestamps import iso_instant
from recordflow.plans import api, load
from recordflow.session import read_table
from recordflow.sinks.commit import committed
from recordflow.sinks.parquet import write_partition, write_snapshot
from recordflow.sources.api import fetch_records
from tests.compare import normalize


@pytest.fixture(scope="module")
def root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def tables(spark, root):
    return [read_table(spark, root, t) for t in ("staged_users", "secret_users", "user_details")]


def loaded(spark, lake) -> list:
    return [normalize(committed(spark, lake, name, schema).drop("load_id", "id").collect())
            for name, schema in (("identity", load.IDENTITY_SCHEMA), ("attribute", load.ATTRIBUTE_SCHEMA))]


def test_split_loads_add_up_to_one_load(spark, root, tmp_path):
    staged, identity, details = tables(spark, root)
    once, repeated, stopped = (str(tmp_path / n) for n in ("once", "repeated", "stopped"))
    load.run_split_load(staged, identity, details, once, "L1")
    middle = staged.approxQuantile("id", [0.5], 0.0)[0]
    # The same id again, with more input.
    load.run_split_load(staged.where(F.col("id") <= middle), identity, details, repeated, "L1")
    load.run_split_load(staged, identity, details, repeated, "L1")
    assert loaded(spark, repeated) == loaded(spark, once)
    # A stop between the writes, another load, then a retry that finds nothing new.
    with pytest.raises(RuntimeError):
        load.run_split_load(staged, identity, details, stopped, "L1", fail_between=True)
    load.run_split_load(staged, identity, details, stopped, "L2")
    assert load.run_split_load(staged, identity, details, stopped, "L1")["parent_rows"] == 0
    assert loaded(spark, stopped) == loaded(spark, once)


def test_split_load_job_writes_and_finds_nothing_the_second_time(spark, root, lake):
    first = load.split_load(spark, root, lake)
    assert committed(spark, lake, "identity", load.IDENTITY_SCHEMA).count() == first.where(
        "parent_outcome = 'inserted'").count() > 0
    again = load.split_load(spark, root, lake)
    assert again.where("parent_outcome = 'inserted' or child_outcome = 'inserted'").isEmpty()


def test_split_load_job_commits_nothing_for_an_empty_staging_table(spark, root, tmp_path):
    for name in ("staged_users", "secret_users", "user_details"):
        rows = read_table(spark, root, name)
        (rows.limit(0) if name == "staged_users" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert load.split_load(spark, str(tmp_path), f"{tmp_path}/lake").isEmpty()
    assert not os.path.exists(f"{tmp_path}/lake")


@pytest.mark.parametrize("stop_at", [2, 3, 4])
def test_stopped_ingest_loses_nothing(spark, root, tmp_path, monkeypatch, stop_at):
    log, landing = read_table(spark, root, "api_responses"), read_table(spark, root, "landing_users")
    once, stopped = str(tmp_path / "once"), str(tmp_path / "stopped")
    api.ingest(spark, log, landing, once, "r1")
    calls = []

    def stopping(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        write_partition(*args)

    monkeypatch.setattr(api, "write_partition", stopping)
    with pytest.raises(RuntimeError):
        api.ingest(spark, log.where("fetch_id % 2 = 0"), landing, stopped, "r1")
    api.ingest(spark, log.where("fetch_id % 2 = 0"), landing, stopped, "r1")
    sent = []
    api.ingest(spark, log, landing, stopped, "r1", publish=lambda rows: sent.append(rows.count()))
    for name in ("topic", "landing"):
        rows = [api.ingested(spark, lake, name).drop("run") for lake in (once, stopped)]
        assert rows[0].count() == rows[1].count() > 0
    assert 0 < sent[0] < api.ingested(spark, once, "topic").count()


def test_publish_and_landing_jobs_write_each_row_once(spark, root, lake):
    messages = api.publish_profiles(spark, root, lake).count()
    assert api.publish_profiles(spark, root, lake).count() == messages > 0
    accepted = api.landing_tolerant_insert(spark, root, lake).where("accepted").count()
    assert spark.read.parquet(f"{lake}/landing").count() == accepted > 0
    assert api.landing_tolerant_insert(spark, root, lake).where("accepted").isEmpty()


def test_snapshot_ids_stay_text_and_empty_sources_replace(spark, lake):
    rows = spark.range(3)
    for load_id in ("007", "20260701", "2026-07-01"):
        assert {r.load_id for r in write_snapshot(rows, lake, "load_id", load_id).collect()} == {load_id}
    assert write_snapshot(rows.limit(0), lake, "load_id", "007").count() == 0
    assert write_snapshot(rows.limit(0), f"{lake}-new", "load_id", "1").count() == 0


def test_only_complete_json_objects_are_messages(spark):
    # Made-up values, most of them damaged on purpose.
    expected = {'{"email":"x"}': "ok", '{"email":"x","email":"y"}': "ok", '{"email":"x"} junk }': "malformed",
                '{"email":"x"}}': "malformed", '{"email":"x"}{"email":"y"}': "malformed", "{'email':'x'}": "malformed",
                '{"email":NaN}': "malformed", '{"email":"x"},"end of value"] ': "malformed", '["x"]': "not_object",
                '"a" "b"': "malformed", '"a"': "not_object", "": "empty"}
    rows = spark.createDataFrame([(v,) for v in expected], "v string")
    found = {r.v: r.status for r in rows.select("v", parse_message(F.col("v").cast("binary"))["status"].alias("status")).collect()}
    assert found == expected
    values = {'{"results":[{}]}': True, '{"results":[{}]} x': False, '{"results":[{"a":NaN}]}': False,
              '{"results":[{}],"info":1,"info":2}': True}
    fetches = spark.createDataFrame(
        [(i, 1, None, None, 200, b) for i, b in enumerate(values)], "fetch_id bigint, run_id bigint, "
        "run_started_at timestamp, fetched_at timestamp, status int, body string")
    found = {r.fetch_id: r.has_record for r in fetch_records(fetches).collect()}
    assert [found[i] for i in range(len(values))] == list(values.values())


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    row = spark.range(1).select(landing_postcode(F.lit("1234\n")), iso_instant(F.lit("2020-01-01T00:00:00Z\n")),
                                landing_postcode(F.lit("1234"))).first()
    assert tuple(row) == (None, None, 1234)
