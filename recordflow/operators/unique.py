"""Unique keys enforced row by row, expressed as set-based rounds.

A database table with two ``UNIQUE`` columns accepts inserted rows one at a
time: a row is refused when an earlier **accepted** row holds its email or
its username, and a refused row blocks nothing.  With ``(a,x), (a,y), (b,y)``
the first and third are kept.  Neither ``dropDuplicates`` on the pair nor
one key after the other gives that answer.

:func:`first_wins` computes it in rounds:

0. Rows whose every non-null key value occurs once are accepted at once;
   only rows in a conflict take part in the rounds.
1. A remaining row is accepted when it is the earliest remaining row for
   each of its non-null keys.
2. Accepted rows, and remaining rows sharing a key value with them, leave.
   Repeat until no row remains.

The earliest remaining row overall is accepted in every round, so the loop
ends; a chain of n conflicts takes about n/2 rounds.  Per-key minima are
partial aggregates, so a key held by a third of all rows costs one combined
row per task.  Joins by key leave both sides free to be shuffled, so that adaptive
execution can split a frequent key.  Each round is checkpointed to cut lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.skew import dealt_out
from recordflow.session import cut_lineage

ORDER = "_order"


def insert_absent_any_key(rows: DataFrame, target: DataFrame, keys: list[str],
                          target_keys: list[str] | None = None, narrow_target: bool = False) -> DataFrame:
    """Rows whose key values appear in none of the target's key columns.

    One anti-join per key (an ``OR`` of keys would plan as a nested loop);
    a null key matches nothing.  With ``narrow_target`` (for a small batch
    against a large table) the target's key column is first semi-joined
    with the batch's own key values; once adaptive execution has measured
    that side as small it is broadcast, so the large table is filtered
    where it is read and never shuffled.
    """
    tkeys = target_keys or keys
    out = rows
    for k, tk in zip(keys, tkeys):
        t = target.select(F.col(tk).alias("_tk")).where(F.col("_tk").isNotNull())
        if narrow_target:
            wanted = rows.select(F.col(k).alias("_tk")).where(F.col("_tk").isNotNull()).distinct()
            t = t.join(wanted, "_tk", "left_semi")
        out = out.join(t, out[k] == t["_tk"], "left_anti")
    return out


def held_by_target(rows: DataFrame, target: DataFrame, keys: list[str], row_id: list[str],
                   flag: str, target_keys: list[str] | None = None, narrow_target: bool = False) -> DataFrame:
    """Add boolean ``flag``: some key value of the row appears in the target.

    ``row_id`` names columns that identify a row of ``rows``.
    """
    absent = insert_absent_any_key(rows.select(*row_id, *keys), target, keys, target_keys, narrow_target)
    marked = absent.select(*row_id, F.lit(False).alias(flag))
    return rows.join(marked, row_id, "left").fillna(True, [flag])


def _order_struct(order: list[str]) -> Column:
    # A single order column is used as it is: minima over a number combine in
    # a hash aggregate, minima over a struct need a sort aggregate.
    if len(order) == 1:
        return F.col(order[0])
    return F.struct(*[F.col(c) for c in order])


def _order_fields(order: list[str]) -> list[Column]:
    if len(order) == 1:
        return [F.col(ORDER).alias(order[0])]
    return [F.col(f"{ORDER}.{c}").alias(c) for c in order]


def first_wins(rows: DataFrame, keys: list[str], order: list[str], kept: str = "kept") -> DataFrame:
    """Add boolean ``kept``: the row survives serial insertion under unique ``keys``.

    ``order`` must identify rows uniquely; rows are offered in that order.
    Keys are compared as given (normalise them beforehand for loose matching).
    """
    with_order = rows.withColumn(ORDER, _order_struct(order))
    # Order and keys are all the rounds need; store them once so the input
    # (often a parse of raw text) is computed once for all branches.
    slim = cut_lineage(with_order.select(ORDER, *keys))

    # Round 0: rows without any shared key value.
    shared = []
    for k in keys:
        dup = (slim.where(F.col(k).isNotNull()).groupBy(k).count()
               .where(F.col("count") > 1).select(k, F.lit(True).alias(f"_dup_{k}")))
        shared.append(dup)
    flagged = slim
    for k, dup in zip(keys, shared):
        flagged = flagged.join(dealt_out(dup), k, "left")
    conflict = reduce(lambda a, b: a | b, [F.col(f"_dup_{k}").isNotNull() for k in keys])
    flagged = cut_lineage(flagged.withColumn("_conflict", conflict))
    accepted_parts = [flagged.where(~F.col("_conflict")).select(ORDER)]
    remaining = flagged.where(F.col("_conflict")).select(ORDER, *keys)

    while not remaining.isEmpty():
        cand = remaining
        for k in keys:
            mins = (remaining.where(F.col(k).isNotNull()).groupBy(k)
                    .agg(F.min(ORDER).alias(ORDER)).select(ORDER, F.lit(True).alias(f"_min_{k}")))
            cand = cand.join(mins, ORDER, "left")
        ok = reduce(lambda a, b: a & b,
                    [F.col(k).isNull() | F.col(f"_min_{k}").isNotNull() for k in keys])
        # Stored, so that no later plan repeats this round.
        marked = cut_lineage(cand.select(ORDER, *keys, ok.alias(kept)))
        accepted = marked.where(F.col(kept))
        accepted_parts.append(accepted.select(ORDER))
        left = marked.where(~F.col(kept)).select(ORDER, *keys)
        for k in keys:
            left = left.join(dealt_out(accepted.select(k).where(F.col(k).isNotNull())), k, "left_anti")
        remaining = cut_lineage(left)

    accepted_all = reduce(DataFrame.unionByName, accepted_parts).withColumn(kept, F.lit(True))
    if set(rows.columns) <= set(order) | set(keys):
        # The stored copy already holds every column asked for; no need to
        # recompute the caller's input.
        base = slim.select(*_order_fields(order), *[k for k in keys if k not in order], ORDER)
        return base.join(accepted_all, ORDER, "left").fillna(False, [kept]).select(*rows.columns, kept)
    return (with_order.join(accepted_all, ORDER, "left")
            .fillna(False, [kept]).drop(ORDER))
