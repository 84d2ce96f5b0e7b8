"""Frequent keys and long chains of conflicts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from recordflow.operators.skew import dealt_out
from recordflow.operators.unique import first_wins


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_a_key_of_half_the_rows_is_split_over_tasks(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
        least = rows.groupBy("k").agg(F.min("id").alias("m"))
        assert "skew=true" not in final_plan(rows.join(least, "k"))
        assert "skew=true" in final_plan(rows.join(dealt_out(least), "k"))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def chain(spark, length: int):
    """Rows of which each shares a key with the next."""
    return spark.createDataFrame([(i, f"e{(i + 1) // 2}", f"u{i // 2}", "other") for i in range(length)],
                                 "seq int, email string, username string, more string")


@pytest.mark.parametrize("length", [4, 14])
def test_plans_do_not_grow_with_a_chain(spark, length):
    found = first_wins(chain(spark, length), ["email", "username"], ["seq"])
    assert {r.seq for r in found.where("kept").collect()} == set(range(0, length, 2))
    assert len(re.findall(r"Join", final_plan(found))) == 1
