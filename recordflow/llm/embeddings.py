"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors are normalised, so that a cosine limit is a limit on Euclidean distance.
Each of several hash tables projects a vector on a few random directions and cuts
every projection into equal steps; the step numbers together are its bucket.
Near vectors share a bucket in some table with a probability that grows with the
number of tables.  Pairs in a bucket are checked by their exact cosine.

Equal vectors are reduced to one before hashing and counted.  A pair that meets
in several tables counts in the first of them only, so pairs are never listed or
compared across tasks: a tile gives each of its vectors a number of links, and
the first vector of the tile that it hangs together with.  Large buckets are cut into tiles of bounded size
which meet two at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.columns import batch_of
from recordflow.llm.tiles import by_tile, in_tiles
from recordflow.operators.graph import components
from recordflow.session import stored

TABLES, PROJECTIONS, STEP = 50, 20, 2.5
TILE = 1_000


class StableHash:
    """Quantised random projections: ``tables`` keys of ``projections`` steps of width ``step``.

    The projections follow a normal distribution, which is stable for Euclidean
    distance.  With the default values two unit vectors with a cosine of 0.93
    share a key in some table with a probability of 0.98, and with 0.95 of 0.998.
    """

    def __init__(self, size: int, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP):
        random = np.random.default_rng(size)
        self.shape, self.step = (tables, projections), step
        self.directions = random.normal(size=(size, tables * projections))
        self.shift = random.uniform(0, step, tables * projections)
        self.places = random.integers(1, 2**63, projections, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(self, units: np.ndarray) -> np.ndarray:
        """One 32-bit key per row and table."""
        steps = np.floor((units @ self.directions + self.shift) / self.step).astype(np.int64)
        steps = steps.astype(np.uint64).reshape(len(units), *self.shape)
        return ((steps * self.places).sum(axis=2, dtype=np.uint64) >> np.uint64(32)).astype(np.uint32)


def unit_vectors(embeddings: list) -> list[np.ndarray | None]:
    """The vectors in double precision and of length 1; ``None`` where that is undefined."""
    found = []
    for values in embeddings:
        unit = None
        if values and None not in values:
            vector = np.array(values, np.float64)
            largest = np.abs(vector).max()
            if np.isfinite(largest) and largest > 0:
                vector /= largest  # keeps squares of very large and very small values in range
                unit = vector / np.linalg.norm(vector)
        found.append(unit)
    return found


def _linked(limit: float):
    """The function that finds the links in a tile."""

    def run(tile: pa.Table) -> pa.Table:
        table = tile.column("table")[0].as_py()
        units = np.frombuffer(b"".join(tile.column("unit").to_pylist()), np.float64).reshape(len(tile), -1)
        keys = np.frombuffer(b"".join(tile.column("keys").to_pylist()), np.uint32).reshape(len(tile), -1)
        part, copies = tile.column("part").to_numpy(), tile.column("copies").to_numpy()
        links, roots = np.zeros(len(tile), np.int64), np.arange(len(tile))
        across = tile.column("low")[0].as_py() != tile.column("high")[0].as_py()
        for i in range(len(tile) - 1):
            near = i + 1 + np.flatnonzero(units[i + 1:] @ units[i] >= limit)
            if across:
                near = near[part[near] != part[i]]
            near = near[~(keys[near, :table] == keys[i, :table]).any(axis=1)]  # met in an earlier table
            if len(near):
                links[i] += copies[near].sum()
                links[near] += copies[i]
                joined = np.unique(roots[[i, *near]])
                roots[np.isin(roots, joined)] = joined[0]
        found, nodes = np.flatnonzero(links), tile.column("node").to_pylist()
        return pa.Table.from_batches([batch_of({"a": "bigint", "b": "bigint", "links": "bigint"}, [
            [nodes[i] for i in found], [nodes[roots[i]] for i in found], links[found]])])

    return run


def near_vectors(vectors: DataFrame, limit: float = 0.93) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``limit``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Returns one row per input row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (least ``vec_id`` reachable by links, itself
    included) and ``kept`` (whether the row has that id).

    Vectors that are null, empty or zero, or hold null or non-finite components,
    and rows with a null label or a null id are linked with nothing.  Repeated rows
    are vectors of their own, linked with each other.  Vectors of different lengths
    are never linked.
    """
    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_vectors(batch.column("embedding").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([None if u is None else u.tobytes() for u in units], pa.binary())],
                names=["vec_id", "label", "unit"])

    label = vectors.schema["label"].dataType.simpleString()
    rows = stored(vectors.select("vec_id", "label", "embedding").mapInArrow(
        prepare, f"vec_id bigint, label {label}, unit binary"), "vectors")
    usable = rows.where("vec_id is not null and label is not null and unit is not null")
    distinct = stored(usable.groupBy("label", "unit").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[int, StableHash] = {}
        for batch in batches:
            keys = []
            for unit in batch.column("unit").to_pylist():
                size = len(unit) // 8
                if size not in hashes:
                    hashes[size] = StableHash(size)
                keys.append(hashes[size].keys(np.frombuffer(unit, np.float64)[None])[0].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())],
                                             names=[*batch.schema.names, "keys"])

    keyed = stored(distinct.mapInArrow(hashed, f"label {label}, unit binary, node bigint, copies bigint, keys binary"),
                   "keyed-vectors")
    buckets = keyed.select("label", "node", F.length("unit").alias("size"), F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TABLES - 1)), lambda t: F.substring("keys", t * 4 + 1, 4))).alias("table", "key"))
    buckets = buckets.withColumn("one", F.lit(1))
    tiles = in_tiles(buckets, ["label", "size", "table", "key"], "node", "one", TILE)
    tiles = tiles.join(keyed.select("label", "node", "unit", "keys", "copies"), ["label", "node"])
    links = stored(by_tile(tiles, ["label", "size", "table", "key"]).applyInArrow(
        _linked(limit), "a bigint, b bigint, links bigint"), "vector-links")
    counts = links.groupBy("a").agg(F.sum("links").alias("others"))
    found = (distinct.join(counts, F.col("node") == F.col("a"), "left").drop("a")
             .join(components(links.select("a", "b")), "node", "left")
             .select("label", "unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("component_id")))
    found = stored(found, "linked-vectors")
    named = rows.alias("r").join(
        found.alias("f"), (F.col("r.label") == F.col("f.label")) & (F.col("r.unit") == F.col("f.unit"))
        & F.col("r.vec_id").isNotNull(), "left")
    component = F.coalesce("f.component_id", "r.vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
