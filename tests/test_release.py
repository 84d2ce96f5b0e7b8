"""The star schema over several loads, and the release without personal data."""

from __future__ import annotations

import pytest

from recordflow.plans import release
from recordflow.session import read_table
from recordflow.sinks import commit
from tests.compare import diff, duckdb_rows, normalize, spark_rows


def inputs(spark, root):
    return read_table(spark, root, "secret_users"), read_table(spark, root, "user_details")


def stored(spark, lake, name, schema) -> list:
    return sorted(map(str, commit.committed(spark, lake, name, schema).drop("load_id").collect()))


def test_star_schema_holds_every_profile(spark, odd_root, lake):
    found = release.warehouse_star_schema(spark, odd_root, lake)
    got, want = spark_rows(found.drop("place_id")), duckdb_rows(odd_root, release.REGISTRATIONS_SQL)
    assert normalize(got) == normalize(want), diff(got, want)
    places = found.where("place_id is not null").select("place_id", *release.PLACE).distinct()
    assert places.count() == places.select("place_id").distinct().count() == places.select(release.PLACE).distinct().count()
    again = release.warehouse_star_schema(spark, odd_root, lake, "load-2")
    assert normalize(again.collect()) == normalize(found.collect())


def test_later_loads_keep_the_keys_of_places(spark, odd_root, lake, monkeypatch):
    identity, details = inputs(spark, odd_root)
    release.load_star(identity, details.where("id % 3 = 0"), lake, "a")
    first = stored(spark, lake, "places", release.PLACES_SCHEMA)
    write = commit.write_partition

    def stopping(rows, path, *partition):
        if path.endswith("registrations"):
            raise RuntimeError("stopped")
        write(rows, path, *partition)

    monkeypatch.setattr(commit, "write_partition", stopping)
    with pytest.raises(RuntimeError):
        release.load_star(identity, details.where("id % 3 < 2"), lake, "b")
    monkeypatch.undo()
    assert stored(spark, lake, "places", release.PLACES_SCHEMA) == first
    release.load_star(identity, details, lake, "c")
    places = stored(spark, lake, "places", release.PLACES_SCHEMA)
    assert set(first) < set(places) and len(places) == len(set(places))
    facts = commit.committed(spark, lake, "registrations", release.REGISTRATIONS_SCHEMA)
    assert facts.count() == facts.select("detail_id").distinct().count() == len(duckdb_rows(odd_root, release.REGISTRATIONS_SQL))


def test_release_has_large_groups_only_and_hides_the_secret(spark, odd_root, lake, capsys):
    got = release.deidentified_profiles(spark, odd_root, lake, b"made-up secret")
    rows, want = spark_rows(got.drop("pseudonym")), duckdb_rows(odd_root, release.RELEASED_SQL)
    assert normalize(rows) == normalize(want), diff(rows, want)
    same = release.deidentify(*inputs(spark, odd_root), b"made-up secret")
    same.explain(True)
    assert "made-up" not in capsys.readouterr().out
    assert normalize(same.collect()) == normalize(got.collect())
    names = {r.pseudonym for r in got.collect()}
    others = {r.pseudonym for r in release.deidentify(*inputs(spark, odd_root), b"other").collect()}
    assert len(names) == len(others) and not names & others
