"""Column rules, primary keys and foreign keys of the target tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.specs import TableSpec


def rule_breaks(required: tuple[str, ...] | list[str], lengths: dict[str, int]) -> Column:
    """Array of broken rules: ``<column>:null`` and ``<column>:too_long``.

    Length is counted in characters, white space included; a null value never
    breaks a length rule.
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}:null")) for c in required]
    checks += [F.when(F.length(c) > n, F.lit(f"{c}:too_long")) for c, n in lengths.items()]
    return F.array_compact(F.array(*checks))


def breaks_length(lengths: dict[str, int]) -> Column:
    """True when any column is longer than its limit (nulls pass)."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in lengths.items()])


def column_rule_violations(rows: DataFrame, id_col: str, required: list[str],
                           lengths: dict[str, int]) -> DataFrame:
    """One row per row and broken rule: ``(id, rule)``."""
    return rows.select(id_col, F.explode(rule_breaks(required, lengths)).alias("rule"))


def split_by_rules(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Rows meeting ``spec``'s required and length rules, and the others with ``reasons``."""
    marked = rows.withColumn("reasons", rule_breaks(spec.required, spec.lengths))
    ok = marked.where(F.size("reasons") == 0).drop("reasons")
    bad = marked.where(F.size("reasons") > 0)
    return ok, bad


def primary_key_conflicts(rows: DataFrame, target: DataFrame, id_col: str = "id",
                          same: list[str] = ("email", "username")) -> DataFrame:
    """Rows whose id the target already holds for a different person.

    A row differs when any of ``same`` differs as exact text, null-safe on
    the row's side (a null row value differs).  Adds ``held_<col>`` columns.
    """
    held = target.select(F.col(id_col), *[F.col(c).alias(f"held_{c}") for c in same])
    joined = rows.join(held, id_col, "inner")
    differs = reduce(lambda a, b: a | b,
                     [~F.coalesce(F.col(c) == F.col(f"held_{c}"), F.lit(False)) for c in same])
    return joined.where(differs)


def orphans(children: DataFrame, parents: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Children whose foreign key matches no parent (a null key is an orphan)."""
    return children.join(parents.select(F.col(pk).alias("_pk")), F.col(fk) == F.col("_pk"), "left_anti")


def with_parent(children: DataFrame, parents: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Children whose foreign key matches a parent."""
    return children.join(parents.select(F.col(pk).alias("_pk")), F.col(fk) == F.col("_pk"), "left_semi")


def absent_children(parents: DataFrame, children: DataFrame, pk: str = "id",
                    fk: str = "critical_user_id") -> DataFrame:
    """Parents without any child row: a child would be inserted, never updated."""
    return parents.join(children.select(F.col(fk).alias("_fk")), F.col(pk) == F.col("_fk"), "left_anti")
