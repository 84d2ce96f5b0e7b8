"""Erasure from all stores, and messages found for fetches across buckets of rows."""

from __future__ import annotations

import pytest

from recordflow.plans import api, people
from recordflow.session import read_table
from recordflow.sinks.journal import Journal
from tests.compare import normalize


def tables(spark, root) -> dict:
    return {name: read_table(spark, root, name) for name in people.STORES}


def test_an_erasure_that_stopped_is_repeated_and_then_finds_nobody(spark, odd_root, tmp_path, monkeypatch):
    given = tables(spark, odd_root)
    requests = given["staged_users"].where("dob is null").select("email", "username")
    wanted = normalize(people.erase(spark, given, requests, f"{tmp_path}/once", "r").collect())
    assert sum(r.erased for r in people.erase(spark, given, requests, f"{tmp_path}/once", "r").collect()) > 0
    done, enter = [], Journal.enter

    def stopping(journal, step):
        if len(done) == 3:
            raise RuntimeError("stopped")
        done.append(step)
        enter(journal, step)

    monkeypatch.setattr(Journal, "enter", stopping)
    with pytest.raises(RuntimeError):
        people.erase(spark, given, requests, f"{tmp_path}/stopped", "r")
    monkeypatch.undo()
    # Readers go on with the old tables until all new ones are complete.
    assert people.current_tables(spark, given, f"{tmp_path}/stopped", "r") is given
    assert normalize(people.erase(spark, given, requests, f"{tmp_path}/stopped", "r").collect()) == wanted
    left = people.current_tables(spark, given, f"{tmp_path}/stopped", "r")
    for name, rows in left.items():
        kept, before = normalize(rows.collect()), normalize(given[name].collect())
        assert kept <= before and rows.schema == given[name].schema, name
    again = people.erase(spark, left, requests, f"{tmp_path}/again", "r").collect()
    assert len(again) == 7 and all(r.erased == 0 for r in again)


def test_second_person_of_a_body_and_null_keys(spark, small_root, tmp_path):
    given = tables(spark, small_root)
    # Made-up people.
    bodies = ['{"results":[{"email":"a@x"},{"email":" B@X ","login":{"username":"u"}}]}', '{"results":[{"email":null}]}',
              '{"results":[]}', "cut off", None, '{"results":[{"login":{"username":"U"}}]}', '{"results":[{"email":" "}]}']
    fetches = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "fetch_id bigint, body string")
    given["api_responses"] = fetches.union(fetches)
    requests = spark.createDataFrame([("b@x", None), (None, None), (" ", "U")], "email string, username string")
    people.erase(spark, given, requests, str(tmp_path), "r")
    left = people.current_tables(spark, given, str(tmp_path), "r")["api_responses"]
    assert sorted(r.fetch_id for r in left.collect()) == [1, 1, 2, 2, 3, 3, 4, 4, 6, 6]


def test_delays_do_not_depend_on_the_size_of_buckets(spark, odd_root):
    wanted = normalize(api.publication_delay(spark, odd_root).collect())
    assert normalize(api.publication_delay(spark, odd_root, bucket_rows=3).collect()) == wanted
