"""Set-based operators on random small tables equal their row-at-a-time models."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.operators.unique import first_wins
from tests.models import serial_first_wins

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "A", "a "]))
rows = st.lists(st.tuples(keys, keys), min_size=0, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows)
def test_first_wins_equals_serial_insertion(spark, rows):
    data = [(i, e, u) for i, (e, u) in enumerate(rows)]
    df = spark.createDataFrame(data, "n INT, email STRING, username STRING")
    got = {r.n for r in first_wins(df, ["email", "username"], ["n"]).where("kept").collect()}
    want = {data[i][0] for i in serial_first_wins(data, [lambda r: r[1], lambda r: r[2]])}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows)
def test_components_equal_union_find(spark, rows):
    from recordflow.operators.graph import connected_components
    from tests.models import union_find_groups

    data = [(i, e, u) for i, (e, u) in enumerate(rows)]
    df = spark.createDataFrame(data, "n BIGINT, email STRING, username STRING")
    got = {r.n: r.component for r in connected_components(df, "n", ["email", "username"]).collect()}
    roots = union_find_groups(data, [lambda r: r[1], lambda r: r[2]])
    assert got == {data[i][0]: data[roots[i]][0] for i in range(len(data))}


loose = st.one_of(st.none(), st.sampled_from(["a", "A", "a ", " a", "A  ", "É", "é ", "b", "B"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(loose, loose), min_size=1, max_size=20))
def test_case_insensitive_keys_follow_lower_and_rtrim(spark, rows):
    from pyspark.sql import functions as F

    from recordflow.functions.text import casefold_rtrim

    data = [(i, e, u) for i, (e, u) in enumerate(rows)]
    df = spark.createDataFrame(data, "n INT, email STRING, username STRING").select(
        "n", casefold_rtrim(F.col("email")).alias("e"), casefold_rtrim(F.col("username")).alias("u"))
    got = {r.n for r in first_wins(df, ["e", "u"], ["n"]).where("kept").collect()}

    def norm(v):
        return None if v is None else v.rstrip(" ").lower()

    want = {data[i][0] for i in serial_first_wins(data, [lambda r: norm(r[1]), lambda r: norm(r[2])])}
    assert got == want
