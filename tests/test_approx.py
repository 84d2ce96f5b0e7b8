"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest

from recordflow.plans import layers, topic
from tests.compare import duckdb_rows

FOLDERS = ["sf0.01", "odd"]

MSG = """WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") *, try(decode(value)) AS t FROM topic_messages),
p AS (SELECT *, CASE WHEN json_valid(t) THEN t->>'$.email' END AS email FROM m
      WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END)
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_emails_within_five_percent(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = dict(duckdb_rows(root, MSG + """SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE),
        count(DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) FROM p WHERE email IS NOT NULL GROUP BY 1"""))
    got = {r.day: r.distinct_emails for r in topic.approx_distinct_emails_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_domains_within_bounds(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    true = dict(duckdb_rows(root, MSG + """SELECT lower(regexp_replace(string_split(email, '@')[-1], '^\\s+|\\s+$', '', 'g')) d,
        count(*) FROM p WHERE contains(email, '@') GROUP BY 1"""))
    n = sum(true.values())
    ranked = sorted(true.values(), reverse=True)
    tenth = ranked[min(9, len(ranked) - 1)]
    got = topic.approx_top_domains(spark, root).collect()
    assert len(got) == min(10, len(true))
    listed = {r.domain for r in got}
    for r in got:
        assert abs(r.messages - true[r.domain]) <= 0.01 * n
        assert true[r.domain] >= tenth - 0.02 * n
    for d, c in true.items():
        if c > tenth + 0.02 * n:
            assert d in listed
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_value_size_quantiles_within_rank_error(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sizes = {}
    for p, s in duckdb_rows(root, """SELECT "partition", octet_length(value) FROM
            (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) WHERE value IS NOT NULL"""):
        sizes.setdefault(p, []).append(s)
    for r in topic.approx_value_size_quantiles(spark, root).collect():
        vals = sorted(sizes[r.partition])
        n = len(vals)
        assert r.max_bytes == vals[-1]
        if r.q == 1.0:
            assert r.bytes == vals[-1]
        assert r.bytes in vals
        lo = sum(v < r.bytes for v in vals)
        hi = sum(v <= r.bytes for v in vals)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_age_quantiles_within_rank_error(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ages = sorted(r.age for r in layers.silver_profiles(spark, root).collect())
    n = len(ages)
    got = layers.approx_age_quantiles(spark, root).collect()
    assert sorted(r.q for r in got) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for r in got:
        lo = sum(a < r.age for a in ages)
        hi = sum(a <= r.age for a in ages)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
