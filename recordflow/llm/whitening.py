"""Whitening of embeddings, with each distinct vector computed once.

Entries are counted in steps of 1/64, as whole numbers, so that sums are exact and equal
vectors can be grouped.  A SHA-256 digest identifies a vector of whole numbers.

1. Distinct vectors are found, with their number of copies.
2. Their mean comes from exact sums, and their covariance from one weighted matrix
   product of centred vectors per batch.  Weights are one or the number of copies.
3. The eigenvectors of the covariance give the components; each distinct vector is
   projected once, and the result is joined back to all rows that have the vector.

Only sums and matrices, whose size depends on the length of a vector alone, reach the
driver.  Vectors of different lengths are whitened separately.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.columns import add_columns, batch_of
from recordflow.session import stored

STEPS, OFFSET = 64, 1_000_000
LARGEST = 2.0**30  # of an entry, so that whole numbers and their sums stay exact
COMPONENTS = 16


@dataclass(frozen=True)
class Space:
    """The fitted vectors of one length: total weight, exact sums, and components by falling variance."""

    weight: int
    sums: np.ndarray
    variances: np.ndarray | None = None
    directions: np.ndarray | None = None
    explained: np.ndarray | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the whole part of the mean is taken off exactly."""
        whole, rest = np.divmod(self.sums, self.weight)
        return (x - whole) - rest / self.weight

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The squared length of ``weight * x - sums``, exact; ``None`` if it needs more than 64 bits."""
        kind = np.int64
        if np.abs(self.centred(x)).max() * self.weight >= 2**31 / x.shape[1] ** 0.5:
            kind = object  # whole numbers of any size
        whole, rest = np.divmod(self.sums, self.weight)
        found = (((x - whole).astype(kind) * self.weight - rest) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in found]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The components of ``x`` with variance 1; not a number where there is no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, self.centred(x) @ self.directions / np.sqrt(self.variances), np.nan)


def whole_numbers(values: list | None) -> np.ndarray | None:
    """The entries in steps; ``None`` if there is none, or one is null, not finite or beyond ``LARGEST``."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    return (np.floor(STEPS * vector) + OFFSET).astype(np.int64) if (np.abs(vector) <= LARGEST).all() else None


def summed(rows: DataFrame, column: str, part: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> dict:
    """The sum of ``part(length, vectors, weights)``, a matrix, over all batches, by length of vectors.

    ``rows`` has ``length``, ``weight`` and the arrays ``column``.  Each task adds up its
    batches; then every row of the matrix is added up over all tasks by itself.
    """
    def by_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length in batch.column("length").unique().to_pylist():
                alike = batch.filter(pc.equal(batch.column("length"), length))
                vectors = alike.column(column).flatten().to_numpy().reshape(len(alike), -1)
                made = part(length, vectors, alike.column("weight").to_numpy())
                totals[length] = totals[length] + made if length in totals else made
        for length, total in totals.items():
            yield batch_of(columns, [[length] * len(total), range(len(total)), [r.tobytes() for r in total],
                                     [total.dtype.str] * len(total)])

    def over_tasks(parts: pa.Table) -> pa.Table:
        kind = parts.column("kind")[0].as_py()
        total = sum(np.frombuffer(p, kind) for p in parts.column("cells").to_pylist())
        return pa.Table.from_batches([batch_of(columns, [
            [parts.column(c)[0].as_py()] for c in ("length", "line")] + [[total.tobytes()], [kind]])])

    columns = {"length": "bigint", "line": "bigint", "cells": "binary", "kind": "string"}
    schema = ", ".join(f"{n} {t}" for n, t in columns.items())
    lines = (rows.select("length", "weight", column).mapInArrow(by_task, schema)
             .groupBy("length", "line").applyInArrow(over_tasks, schema).collect())
    found: dict[int, list] = {}
    for line in sorted(lines, key=lambda r: (r.length, r.line)):
        found.setdefault(line.length, []).append(np.frombuffer(line.cells, line.kind))
    return {length: np.stack(matrix) for length, matrix in found.items()}


def fit(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Space]:
    """The space of each length of vectors in ``distinct`` (``length``, ``weight``, ``x``)."""
    sums = summed(distinct, "x", lambda length, x, weights: np.stack(
        [np.full(length, weights.sum()), (x * weights[:, None]).sum(axis=0)]))
    spaces = {length: Space(int(total[0, 0]), total[1]) for length, total in sums.items()}

    def products(length: int, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = spaces[length].centred(x)
        return (centred * weights[:, None]).T @ centred

    fitted = {}
    for length, total in summed(distinct, "x", products).items():
        covariance = total / spaces[length].weight
        variances, directions = (a[..., ::-1] for a in np.linalg.eigh(covariance))
        # Where the vectors have no extent, rounding leaves a tiny variance.
        variances = np.where(variances > length * np.finfo(float).eps * variances[0], variances, 0.0)
        whole = np.trace(covariance)
        fitted[length] = replace(
            spaces[length], variances=variances[:components], directions=directions[:, :components].copy(),
            explained=variances[:components] / whole if whole > 0 else np.full(len(variances[:components]), np.nan))
    return fitted


def identity_errors(whitened: DataFrame, spaces: dict[int, Space]) -> dict[int, float]:
    """The largest entry of the whitened vectors' covariance less the identity, by length of vectors."""
    used = {length: space.variances > 0 for length, space in spaces.items()}
    sums = summed(whitened, "whitened", lambda length, w, weights: (w * weights[:, None]).sum(axis=0)[None])

    def products(length: int, w: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = w - sums[length][0] / spaces[length].weight
        return (centred * weights[:, None]).T @ centred

    return {length: float(np.abs((total / spaces[length].weight - np.eye(len(total)))[used[length]][:, used[length]])
                          .max(initial=0)) for length, total in summed(whitened, "whitened", products).items()}


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """The first ``components`` whitened components of every vector, one row for each.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Entries are
    rounded down to steps of 1/64.  The fit takes each distinct vector once, or with
    ``weigh_copies`` as often as it occurs.  Returns ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors in the fit), ``deviation`` (the squared distance from
    the mean in steps, times n squared; null if it needs more than 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far
    the covariance of all whitened vectors is from the identity).

    Rows whose vector is null or empty, or has an entry that is null, not finite or beyond
    2**30, are left out.  Repeated rows, and rows with a null id, give rows of their own.
    A component without variance (all vectors are equal, or fewer than their entries) has
    null as ``whitened``.  Vectors of each length are whitened among themselves.  An empty
    table gives an empty one.
    """
    def steps(values: list) -> tuple:
        found = [whole_numbers(v) for v in values]
        return found, [None if x is None else hashlib.sha256(x.tobytes()).digest() for x in found]

    rows = stored(add_columns(vectors.select("vec_id", "embedding"), {"x": "array<bigint>", "key": "binary"},
                                steps, "embedding").where("x is not null").select("vec_id", "key", "x"), "steps")
    weight = F.count("*") if weigh_copies else F.lit(1).cast("bigint")
    distinct = stored(rows.groupBy("key").agg(F.first("x").alias("x"), weight.alias("weight"))
                      .withColumn("length", F.size("x").cast("bigint")), "distinct-steps")
    spaces = fit(distinct, components)

    def project(values: list) -> tuple:
        deviations, made = [None] * len(values), [None] * len(values)
        for length in {len(v) for v in values}:
            at = [i for i, v in enumerate(values) if len(v) == length]
            x = np.array([values[i] for i in at])
            for i, deviation, whitened in zip(at, spaces[length].deviations(x), spaces[length].whitened(x)):
                deviations[i], made[i] = deviation, whitened
        return deviations, made

    whitened = stored(add_columns(distinct, {"deviation": "bigint", "whitened": "array<double>"}, project, "x")
                      .drop("x"), "whitened")
    errors = identity_errors(whitened, spaces)
    facts = vectors.sparkSession.createDataFrame(
        [(length, s.weight, s.explained.tolist(), errors[length]) for length, s in spaces.items()],
        "length bigint, n bigint, explained array<double>, identity_error double")
    made = whitened.join(F.broadcast(facts), "length").select(
        "key", "n", "deviation", "identity_error", F.arrays_zip("whitened", "explained").alias("parts"))
    return rows.select("vec_id", "key").join(made, "key").select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode("parts").alias("at", "part")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", *(
            F.when(~F.isnan(f"part.{c}"), F.col(f"part.{c}")).alias(c) for c in ("whitened", "explained")),
        "identity_error")
