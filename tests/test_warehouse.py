"""The run from the API to the target tables, uninterrupted and stopped between any two writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordflow.plans import api, warehouse
from recordflow.plans.load import ATTRIBUTE_SCHEMA
from recordflow.session import read_table
from recordflow.sinks.commit import committed
from recordflow.specs import PROFILE_LENGTHS


def stores(spark, root):
    return {name: read_table(spark, root, name) for name in warehouse.STORES}


def serial(spark, root) -> set:
    """Profiles staged and loaded one after another."""
    staged, identity = read_table(spark, root, "staged_users").collect(), read_table(spark, root, "secret_users").collect()
    held = {(c, r[c]) for r in staged for c in ("email", "username")}
    loaded = {(c, r[c]) for r in identity for c in ("id", "email", "username")}
    last, found = max((r.id for r in staged), default=0), set()
    complete = api.complete_records(spark, root)
    for p in sorted(api.flatten_profiles(spark, root).join(complete, "fetch_id").collect(), key=lambda r: r.fetch_id):
        keys = {(c, p[c]) for c in ("email", "username") if p[c] is not None}
        if keys & held or any(len(p[c] or "") > most for c, most in PROFILE_LENGTHS.items()):
            found.add((p.fetch_id, None, False))
            continue
        last, held = last + 1, held | keys
        whole = None not in (p.first_name, p.last_name, p.email, p.username)
        found.add((p.fetch_id, last, whole and not (keys | {("id", last)}) & loaded))
    return found


def test_flow_equals_loading_one_profile_after_another(spark, odd_root, lake):
    found = warehouse.api_to_warehouse(spark, odd_root, lake)
    assert {tuple(r) for r in found.collect()} == serial(spark, odd_root)
    again = warehouse.api_to_warehouse(spark, odd_root, lake)
    assert {tuple(r) for r in again.collect()} == serial(spark, odd_root)


def test_later_fetches_continue_the_ids(spark, small_root, lake):
    log, given = read_table(spark, small_root, "api_responses"), stores(spark, small_root)
    middle = log.approxQuantile("fetch_id", [0.5], 0.0)[0]
    first = {r.fetch_id: r for r in warehouse.carry_profiles(spark, log.where(F.col("fetch_id") <= middle), given, lake, "r1").collect()}
    both = warehouse.carry_profiles(spark, log, given, lake, "r2").collect()
    assert {tuple(r) for r in both} == serial(spark, small_root)
    assert len(both) > len(first) and all(r == first[r.fetch_id] for r in both if r.fetch_id in first)
