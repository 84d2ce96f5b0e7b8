"""Join of documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

Documents with equal sets are one class; only classes are compared.

1. **Tiles.**  Classes meet in a tile when they share one of 40 keys, each made of
   five minimum hashes of the set, and their sizes lie in the same or in
   neighbouring bands (a set can only be similar to one at least 0.8 times its
   size).  Two sets at exactly 0.8 share no key with a probability of about 1e-7.
2. **Bitmaps.**  Every class has a bitmap with one hashed bit per n-gram.  Each bit
   that only one of two bitmaps has stands for at least one n-gram that only one
   set has, so bit counts bound the overlap from above.  Pairs whose bound is too
   low are dropped; the rest joins classes into candidate groups.
3. **Exact overlap.**  Within a candidate group, pairs that pass the bound again
   (with longer bitmaps) are settled by intersecting the sorted sets.

Tiles report which classes hang together, never lists of pairs, so their output
grows with the number of documents and not with the square of a group.  A pair
whose members already hang together is not compared again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.columns import add_columns, batch_of, fresh_name
from recordflow.llm.tiles import by_tile, in_tiles
from recordflow.operators.graph import components
from recordflow.operators.skew import dealt_out
from recordflow.session import stored

WORDS = 5
BANDS, ROWS = 40, 5
BITS, LONG_BITS = 1024, 4096
TILE_SETS, TILE_SHINGLES = 2_000, 4_000_000

_random = np.random.default_rng(20)
_MULTIPLIERS = _random.integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_PLACES = _random.integers(1, 2**63, max(ROWS, WORDS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes with every bit depending on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of the distinct word n-grams of a text.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text with fewer than five words has its whole sequence as one n-gram.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for place in range(width):
        total += hashes[place:place + count] * _PLACES[place]
    return np.unique(mixed(total))


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band from the minimum hashes of a set."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (_MULTIPLIERS[:, None] * short[None, at:at + 2048]).min(axis=1), out=least)
    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def bitmap(found: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap with one bit per n-gram, as 64-bit words."""
    flags = np.zeros(bits, np.uint8)
    flags[(found % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def hang_together(sizes: np.ndarray, bitmaps: np.ndarray, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """For each set, the position of the first set that it hangs together with.

    Without ``sets``, two sets are linked when their bitmaps allow a similarity of
    0.8; with them, when the sets have it.
    """
    def joined_to(i: int, others: np.ndarray) -> set[int]:
        """The groups that set ``i`` is linked to by one of the sets ``others``."""
        needed = 4 * (sizes[i] + sizes[others])  # 9 times the least overlap for 0.8
        likely = 9 * np.minimum(sizes[i], sizes[others]) >= needed
        others, needed = others[likely], needed[likely]
        mine, theirs = bitmaps[i], bitmaps[others]
        bound = np.minimum(sizes[i] - np.bitwise_count(mine & ~theirs).sum(axis=1, dtype=np.int64),
                           sizes[others] - np.bitwise_count(theirs & ~mine).sum(axis=1, dtype=np.int64))
        allowed = 9 * bound >= needed
        if sets is None:
            return set(roots[others[allowed]].tolist())
        found: set[int] = set()
        for at in np.flatnonzero(allowed)[np.argsort(-bound[allowed], kind="stable")]:
            root = int(roots[others[at]])
            if root not in found and 9 * len(np.intersect1d(
                    sets[i], sets[others[at]], assume_unique=True)) >= needed[at]:
                found.add(root)
        return found

    roots = np.arange(len(sizes))
    for i in range(1, len(sizes)):
        # One set of each group comes first; a group that it links needs no more comparisons.
        first = roots[:i] == np.arange(i)
        joined = joined_to(i, np.flatnonzero(first))
        joined |= joined_to(i, np.flatnonzero(~first & ~np.isin(roots[:i], list(joined))))
        if joined:
            roots[np.isin(roots, list(joined))] = roots[i] = min(joined)
    return roots


def _links(nodes: list, roots: np.ndarray) -> pa.Table:
    """Links from each node to the first one it hangs together with."""
    at = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.Table.from_batches([batch_of({"a": "binary", "b": "binary"}, [
        [nodes[i] for i in at], [nodes[roots[i]] for i in at]])])


def _candidates(tile: pa.Table) -> pa.Table:
    """Links between classes of a tile that their bitmaps allow."""
    words = np.frombuffer(b"".join(tile.column("bits").to_pylist()), np.uint64).reshape(len(tile), -1)
    return _links(tile.column("set").to_pylist(), hang_together(tile.column("n").to_numpy(), words))


def _exact(tile: pa.Table) -> pa.Table:
    """Links between classes of a tile with the similarity itself."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("shingles")]  # not copied
    words = np.stack([bitmap(x, LONG_BITS) for x in sets])
    return _links(tile.column("set").to_pylist(), hang_together(tile.column("n").to_numpy(), words, sets))


def digest(found: np.ndarray) -> bytes | None:
    """The digest that identifies a set; null for an empty one."""
    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their sets, and the group of each set.

    A group has its least digest as ``root`` and its least id, null if it has none, as
    ``component_id``.
    """
    def sketch(texts: list) -> tuple:
        found = [shingles(t) for t in texts]
        return ([len(s) for s in found],
                [digest(s) for s in found],
                [band_keys(s) if len(s) else None for s in found],
                [bitmap(s, BITS).tobytes() if len(s) else None for s in found])

    rows = stored(add_columns(docs.select("doc_id", "text"), {
        "n": "bigint", "set": "binary", "keys": "array<bigint>", "bits": "binary"}, sketch).drop("text"), "sketches")
    classes = rows.where("n > 0").groupBy("set").agg(
        F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n", "keys", "bits")))
    classes = stored(classes, "classes")

    # A band spans sizes up to 1/0.8 times its least; each class joins its own band and the one below.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1.25)))
    keyed = classes.select("set", band.alias("band"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key")
    members = (stored(keyed.join(dealt_out(shared), "key"), "members")
               .withColumn("band", F.explode(F.array("band", F.col("band") - 1))).withColumn("one", F.lit(1)))
    tiles = in_tiles(members, ["key", "band"], "set", "one", TILE_SETS).select("key", "band", "low", "high", "set")
    tiles = by_tile(tiles.join(classes.select("set", "n", "bits"), "set"), ["key", "band"])
    groups = stored(components(tiles.applyInArrow(_candidates, "a binary, b binary")), "groups")

    def whole(texts: list) -> tuple:
        sets = [shingles(t) for t in texts]
        return [s.tobytes() for s in sets], [digest(s) for s in sets]

    chosen = classes.join(groups, F.col("set") == F.col("node")).select(
        F.col("first_id").alias("doc_id"), "set", "n", "root")
    new = {"shingles": "binary", "digest": "binary"}
    texts = add_columns(docs.select("doc_id", "text").join(chosen, "doc_id"), new, whole)
    # An id may also stand on rows with other texts.
    texts = texts.where("digest = set").select("root", "set", "n", "shingles")
    # Sets that only rows without an id have are found by their digests.
    unnamed = add_columns(docs.where("doc_id is null").select("text"), new, whole).join(
        chosen.where("doc_id is null").drop("doc_id"), F.col("digest") == F.col("set")).dropDuplicates(["set"])
    texts = stored(texts.unionByName(unnamed.select("root", "set", "n", "shingles")), "sets")
    weighed = texts.withColumn("weight", F.col("n") + TILE_SHINGLES // TILE_SETS)
    tiles = in_tiles(weighed, ["root"], "set", "weight", TILE_SHINGLES)
    linked = components(by_tile(tiles, ["root"]).applyInArrow(_exact, "a binary, b binary"))

    named = (classes.select("set", "first_id").join(linked, F.col("set") == F.col("node"), "left")
             .select("set", "first_id", F.coalesce("root", "set").alias("root")))
    named = stored(named, "named")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows, stored(named.join(dealt_out(least), "root").select("set", "root", "component_id"), "found")


def _with_groups(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.select("doc_id", F.col("n").alias("n_shingles"), "set").join(
        found.select("set", "component_id"), "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by links of similarity 0.8 or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (the least ``doc_id`` reachable by links, itself included).

    A null, empty or blank text has no n-grams and is linked with nothing.
    Repeated rows and equal texts are linked.  Rows with a null id are linked like
    others; the ``component_id`` of a group without any id is null.
    """
    return _with_groups(*_grouped(docs))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the least id of every group of similar documents.

    Of rows with equal id and text one stays, and of a group without any id one row.
    Blank texts are similar to nothing, so all that have no id stay.
    """
    rows, found = _grouped(docs)
    first = stored(_with_groups(rows, found).where("doc_id = component_id").groupBy("doc_id").agg(
        F.count("*").alias("times")), "first-of-each")
    named = docs.join(first, "doc_id", "left_semi")
    repeated = first.where("times > 1").select("doc_id")
    if not repeated.isEmpty():  # only these rows are shuffled to find equal ones
        by_text = fresh_name(docs.columns)
        once = (docs.join(repeated, "doc_id", "left_semi").withColumn(by_text, F.sha2("text", 256))
                .dropDuplicates(["doc_id", by_text]))
        named = named.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))
    by_set = fresh_name(docs.columns, "set")
    unnamed = add_columns(docs.where("doc_id is null"), {by_set: "binary"},
                          lambda texts: ([digest(shingles(t)) for t in texts],))
    roots = found.where("component_id is null and set = root").select(F.col("set").alias(by_set))
    least = F.min_by(F.struct(*docs.columns), F.struct("text", F.xxhash64(*docs.columns)))
    single = unnamed.join(roots, by_set, "left_semi").groupBy(by_set).agg(least.alias("row")).select("row.*")
    return named.select(docs.columns).unionByName(single).unionByName(
        unnamed.where(F.col(by_set).isNull()).select(docs.columns))
