"""Replay safety, restarts, atomic commits and reruns."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from recordflow.plans import api, layers, load
from recordflow.sinks.commit import committed
from recordflow.session import read_table
from tests.compare import normalize


def _root(folder="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_bronze_rerun_replaces_its_partition(spark, lake):
    root = _root()
    first = layers.bronze_snapshot(spark, root, lake, "L1").count()
    layers.bronze_snapshot(spark, root, lake, "L1")
    layers.bronze_snapshot(spark, root, lake, "L2")
    stored = spark.read.parquet(f"{lake}/bronze/secret_users")
    counts = {r.load_id: r["count"] for r in stored.groupBy("load_id").count().collect()}
    assert counts == {"L1": first, "L2": first}


def test_split_load_rerun_inserts_nothing(spark, lake):
    root = _root("odd")
    staged, ident, details = (read_table(spark, root, t) for t in ("staged_users", "secret_users", "user_details"))
    first = load.run_split_load(staged, ident, details, lake, "L1")
    assert first["parent_rows"] > 0
    second = load.run_split_load(staged, ident, details, lake, "L2")
    assert second["parent_rows"] == 0 and second["child_rows"] == 0


def test_interrupted_split_load_is_invisible(spark, lake):
    root = _root()
    staged, ident, details = (read_table(spark, root, t) for t in ("staged_users", "secret_users", "user_details"))
    with pytest.raises(RuntimeError):
        load.run_split_load(staged, ident, details, lake, "L1", fail_between=True)
    assert committed(spark, lake, "identity", load.IDENTITY_SCHEMA).count() == 0
    done = load.run_split_load(staged, ident, details, lake, "L1")
    assert committed(spark, lake, "identity", load.IDENTITY_SCHEMA).count() == done["parent_rows"]
    assert committed(spark, lake, "attribute", load.ATTRIBUTE_SCHEMA).count() == done["child_rows"]


def test_empty_staging_skips_the_load(spark, lake):
    root = _root()
    staged, ident, details = (read_table(spark, root, t) for t in ("staged_users", "secret_users", "user_details"))
    assert load.run_split_load(staged.limit(0), ident, details, lake, "L0")["skipped"]


def test_ingest_rerun_publishes_nothing_new(spark, lake):
    root = _root("odd")
    api.ingest_profiles(spark, root, lake, "r1")
    topic1 = spark.read.parquet(f"{lake}/topic").count()
    landed1 = spark.read.parquet(f"{lake}/landing").count()
    api.ingest_profiles(spark, root, lake, "r2")
    assert spark.read.parquet(f"{lake}/topic").count() == topic1
    assert spark.read.parquet(f"{lake}/landing").count() == landed1
    assert topic1 == api.complete_records(spark, root).count()
    types = dict(spark.read.parquet(f"{lake}/landing").dtypes)
    assert types["postcode"] == "int" and types["dob"] == "timestamp_ntz"


def test_published_values_round_trip(spark):
    root = _root("odd")
    flat = {r.fetch_id: r.asDict() for r in api.flatten_profiles(spark, root).collect()}
    for r in api.publish_profiles(spark, root).collect():
        assert r.key is None
        decoded = json.loads(bytes(r.value).decode("utf-8"))
        assert list(decoded) == ["first_name", "last_name", "gender", "address", "postcode", "email",
                                 "username", "dob", "registered", "phone", "picture"]
        want = {k: v for k, v in flat[r.fetch_id].items() if k != "fetch_id"}
        assert decoded == want


def test_unwrapped_record_is_the_first_result(spark):
    root = _root("odd")
    bodies = {r.fetch_id: r.body for r in api.fetch_profile_bodies(spark, root).collect()}
    for r in api.unwrap_envelopes(spark, root).collect():
        doc = json.loads(bodies[r.fetch_id])
        assert json.loads(r.record) == doc["results"][0]
        assert r.extra == len(doc["results"]) - 1


def test_poll_runs_keep_fetches_within_the_limit(spark, lake):
    root = _root("odd")
    got = api.poll_api_runs(spark, root, out=f"{lake}/runs", checkpoint=f"{lake}/ck")
    assert got.count() == got.select("fetch_id").distinct().count()
    late = got.join(read_table(spark, root, "api_responses").select("fetch_id", "run_started_at").distinct(),
                    "fetch_id").where(F.col("fetched_at") >= F.col("run_started_at") + F.expr("INTERVAL 60 SECONDS"))
    assert late.isEmpty()


def test_ensure_tables_creates_once_with_declared_columns(spark, tmp_path):
    from recordflow.sinks.parquet import ensure_tables
    from recordflow.specs import TARGET_TABLES

    location = str(tmp_path / "warehouse")
    names = ensure_tables(spark, location, TARGET_TABLES)
    spark.table(names[0]).limit(0).write.mode("append").saveAsTable(names[0])
    again = ensure_tables(spark, location, TARGET_TABLES)
    assert names == again
    for spec, name in zip(TARGET_TABLES, names):
        table = spark.table(name)
        assert table.columns == spec.column_names
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        assert props["recordflow.primary_key"] == ",".join(spec.primary_key)
    staged = dict((f.name, f.dataType.simpleString()) for f in spark.table("recordflow.staged_users").schema.fields)
    assert staged["id"] == "bigint" and staged["dob"] == "timestamp_ntz"


def test_as_of_and_load_id_from_session_settings(spark, lake):
    root = _root()
    spark.conf.set("recordflow.as_of", "2030-01-01")
    spark.conf.set("recordflow.load_id", "L9")
    try:
        later = {r.detail_id: r.age for r in layers.silver_profiles(spark, root, f"{lake}/a").collect()}
        tagged = {r.load_id for r in layers.bronze_snapshot(spark, root, f"{lake}/b").collect()}
    finally:
        spark.conf.unset("recordflow.as_of")
        spark.conf.unset("recordflow.load_id")
    base = {r.detail_id: r.age for r in layers.silver_profiles(spark, root, f"{lake}/c").collect()}
    assert tagged == {"L9"}
    assert all(later[k] - base[k] in (3, 4) for k in base)
