"""Order-dependent jobs against row-at-a-time models, on whole tables."""

from __future__ import annotations

import os
import re

import pytest

from recordflow.operators.unique import first_wins
from recordflow.plans import api, load, topic
from recordflow.sources.topic import classify_messages, distinct_messages
from tests.models import iso_ok, serial_first_wins, union_find_groups

FOLDERS = ["sf0.001", "odd"]
LIMITS = {"first_name": 50, "last_name": 50, "gender": 10, "email": 100, "username": 50, "postcode": 50, "phone": 20}


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _messages(spark, root):
    msgs = classify_messages(distinct_messages(spark.read.parquet(f"{root}/topic_messages.parquet")))
    rows = msgs.drop("key", "value").collect()
    return sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))


def test_first_wins_small_cases(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, None, "y"), (5, None, None),
            (6, "c", None), (7, "c", "z"), (8, "d", "z"), (9, "e", "w"), (10, "d", "w")]
    df = spark.createDataFrame(rows, "n INT, email STRING, username STRING")
    kept = {r.n for r in first_wins(df, ["email", "username"], ["n"]).where("kept").collect()}
    assert kept == {1, 3, 5, 6, 8, 9}


def test_first_wins_long_chain(spark):
    # Each row conflicts with the next one; serial insertion keeps every other row.
    rows = [(i, f"e{(i + 1) // 2}", f"u{i // 2}") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "n INT, email STRING, username STRING")
    kept = {r.n for r in first_wins(df, ["email", "username"], ["n"]).where("kept").collect()}
    want = {rows[i][0] for i in serial_first_wins(rows, [lambda r: r[1], lambda r: r[2]])}
    assert kept == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_wins_jobs_match_serial_walk(spark, folder):
    root = _root(folder)
    ok = [r for r in _messages(spark, root) if r.status == "ok"]
    exact = {(ok[i].partition, ok[i].offset) for i in serial_first_wins(ok, [lambda r: r.email, lambda r: r.username])}
    got = {(r.partition, r.offset) for r in topic.first_wins_unique_keys(spark, root).collect()}
    assert got == exact

    def ci(v):
        return None if v is None else v.rstrip(" ").lower()

    loose = {(ok[i].partition, ok[i].offset)
             for i in serial_first_wins(ok, [lambda r: ci(r.email), lambda r: ci(r.username)])}
    got_ci = {(r.partition, r.offset) for r in topic.first_wins_unique_keys_ci(spark, root).collect()}
    assert got_ci == loose


def _stream_model(spark, root):
    msgs = _messages(spark, root)
    staged = spark.read.parquet(f"{root}/staged_users.parquet").select("id", "email", "username").collect()
    taken = [{r.email for r in staged if r.email is not None}, {r.username for r in staged if r.username is not None}]
    outcome, cands = {}, []
    for r in msgs:
        key = (r.partition, r.offset)
        if r.status != "ok":
            outcome[key] = "unparseable"
        elif any(getattr(r, c) is not None and len(getattr(r, c)) > n for c, n in LIMITS.items()):
            outcome[key] = "too_long"
        else:
            cands.append(r)
    kept = set(serial_first_wins(cands, [lambda r: r.email, lambda r: r.username], taken))
    top = max([r.id for r in staged], default=0)
    ids = {}
    for i, r in enumerate(cands):
        key = (r.partition, r.offset)
        if i in kept:
            top += 1
            ids[key] = top
            outcome[key] = "accepted"
        else:
            outcome[key] = "duplicate"
    return outcome, ids, cands


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_outcomes_match_model(spark, folder):
    root = _root(folder)
    offered = sorted(api.flatten_profiles(spark, root).join(api.complete_records(spark, root), "fetch_id")
                     .collect(), key=lambda r: r.fetch_id)
    landing = spark.read.parquet(f"{root}/landing_users.parquet").collect()
    taken = [{r.email for r in landing if r.email is not None}, {r.username for r in landing if r.username is not None}]
    reason, cands = {}, []
    lim = {k: v for k, v in LIMITS.items() if k != "postcode"}
    for r in offered:
        pc = r.postcode
        if pc is not None and not (re.fullmatch(r"[0-9]+", pc) and int(pc) <= 2147483647):
            reason[r.fetch_id] = "postcode"
        elif not (iso_ok(r.dob) and iso_ok(r.registered)):
            reason[r.fetch_id] = "timestamp"
        elif any(getattr(r, c) is not None and len(getattr(r, c)) > n for c, n in lim.items()):
            reason[r.fetch_id] = "length"
        else:
            cands.append(r)
    kept = set(serial_first_wins(cands, [lambda r: r.email, lambda r: r.username], taken))
    for i, r in enumerate(cands):
        reason[r.fetch_id] = None if i in kept else "duplicate"
    got = {r.fetch_id: r.reason for r in api.landing_tolerant_insert(spark, root).collect()}
    assert got == reason
    acc = {r.fetch_id: r.accepted for r in api.landing_tolerant_insert(spark, root).collect()}
    assert all(acc[k] == (v is None) for k, v in reason.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_load_matches_model(spark, folder):
    root = _root(folder)
    staged = sorted(spark.read.parquet(f"{root}/staged_users.parquet").collect(), key=lambda r: r.id)
    ident = spark.read.parquet(f"{root}/secret_users.parquet").collect()
    details = spark.read.parquet(f"{root}/user_details.parquet").collect()
    emails = {r.email for r in ident}
    users = {r.username for r in ident}
    held = {r.id: r.email for r in ident}
    has_child = {r.critical_user_id for r in details}
    lim = {"first_name": 50, "last_name": 50, "email": 100, "username": 50}
    parent, rest = {}, []
    for r in staged:
        if any(getattr(r, c) is None or len(getattr(r, c)) > n for c, n in lim.items()):
            parent[r.id] = "rejected"
        elif r.email in emails or r.username in users:
            parent[r.id] = "skipped"
        elif r.id in held:
            parent[r.id] = "rejected"
        else:
            rest.append(r)
    kept = set(serial_first_wins(rest, [lambda r: r.email, lambda r: r.username]))
    for i, r in enumerate(rest):
        parent[r.id] = "inserted" if i in kept else "skipped"
    top = max([r.id for r in details], default=0)
    want = {}
    for r in staged:
        exists = parent[r.id] == "inserted" or (r.id in held and r.email is not None and held[r.id] == r.email)
        child = "inserted" if exists and r.id not in has_child else ("skipped" if exists else "rejected")
        detail = None
        if child == "inserted":
            top += 1
            detail = top
        want[r.id] = (parent[r.id], child, detail)
    got = {r.id: (r.parent_outcome, r.child_outcome, r.detail_id) for r in load.split_load(spark, root).collect()}
    assert got == want
    counts = {r.target: r for r in load.load_counts(spark, root).collect()}
    for target in ("identity", "attribute"):
        c = counts[target]
        assert c.offered == len(staged) == c.inserted + c.skipped + c.rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_linked_groups_match_union_find(spark, folder):
    root = _root(folder)
    ok = [r for r in _messages(spark, root) if r.status == "ok"]

    def norm(v):
        return None if v is None else v.strip().lower()

    roots = union_find_groups(ok, [lambda r: norm(r.email), lambda r: norm(r.username)])
    sizes = {}
    for g in roots:
        sizes[g] = sizes.get(g, 0) + 1
    first = {}
    for i, g in enumerate(roots):
        first.setdefault(g, i)  # nodes are in message order
    want = {(r.partition, r.offset): (ok[first[g]].partition, ok[first[g]].offset, sizes[g]) for r, g in zip(ok, roots)}
    got = {(r.partition, r.offset): (r.group_partition, r.group_offset, r.group_size)
           for r in topic.linked_profile_groups(spark, root).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    from recordflow.operators.graph import connected_components

    # Record i shares its email with i+1 when i is even, its username when i is odd.
    rows = [(i, f"e{(i + 1) // 2}", f"u{i // 2}") for i in range(60)] + [(100, None, None), (101, "x", None)]
    df = spark.createDataFrame(rows, "n BIGINT, email STRING, username STRING")
    got = {r.n: r.component for r in connected_components(df, "n", ["email", "username"]).collect()}
    roots = union_find_groups(rows, [lambda r: r[1], lambda r: r[2]])
    want = {rows[i][0]: rows[roots[i]][0] for i in range(len(rows))}
    assert got == want


def test_records_without_links_take_no_part_in_rounds(spark, monkeypatch):
    from recordflow.operators import graph

    sizes = []
    for name in ("cut_lineage", "stored"):
        def counted(df, *more, keep=getattr(graph, name, None)):
            kept = keep(df, *more)
            sizes.append(kept.count())
            return kept
        monkeypatch.setattr(graph, name, counted, raising=False)
    rows = [(i, f"e{i}", f"u{i}") for i in range(500)] + [(500, "e0", "u1"), (501, None, "u500"), (502, "e7", "u500")]
    df = spark.createDataFrame(rows, "n BIGINT, email STRING, username STRING")
    found = {r.n: r.component for r in graph.connected_components(df, "n", ["email", "username"]).collect()}
    assert found == {i: i for i in range(500)} | {1: 0, 500: 0, 501: 7, 502: 7}
    assert sizes[0] == len(rows) and max(sizes[1:]) <= 6


@pytest.mark.parametrize("folder", FOLDERS)
def test_narrowed_target_gives_the_same_rows(spark, folder):
    from recordflow.operators.unique import insert_absent_any_key

    root = _root(folder)
    rows = spark.read.parquet(f"{root}/staged_users.parquet").select("id", "email", "username")
    target = spark.read.parquet(f"{root}/secret_users.parquet")
    plain = {r.id for r in insert_absent_any_key(rows, target, ["email", "username"]).collect()}
    narrow = {r.id for r in insert_absent_any_key(rows, target, ["email", "username"], narrow_target=True).collect()}
    assert plain == narrow
