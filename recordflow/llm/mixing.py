"""Mixing sources to target weights by apportionment of equal blocks of words.

The documents of a source, in a seeded order, form one stream of words that is cut
into blocks of equal length.  The total number of blocks to take is apportioned to
the sources by the Sainte-Laguë method: a source's successive blocks have the
quotients target/1, target/3, target/5, ..., and the highest quotients win.  Each
source's blocks are grouped into shards, which get equal integer quotas, and a
seeded permutation picks the blocks inside a shard.  A quota above the number of
blocks takes every block once and the picked ones twice.

Everything is built from DataFrame functions.  No window covers a whole source:
streams are summed in buckets first, and positions follow from the bucket totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.columns import fresh_name
from recordflow.session import stored

# Words are runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
SHARD = 1024
# Primes above the shard size: stepping by one of them visits every block of any shard.
STRIDES = [1031, 1033, 1039, 1049, 1051, 1061, 1063, 1069, 1087, 1091, 1093, 1097]


def source_targets(sizes: DataFrame, weights: list[int], total_percent: int, most_repeats: int) -> DataFrame:
    """Target words for each source of ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, have the repeating ``weights`` and
    share ``total_percent`` of all words.  No target exceeds ``most_repeats`` times
    the source's size; what a source can't take goes to the others by weight.  So
    each target is the lesser of that limit and weight times one common level; the
    sources are ranked by the level at which they reach their limit to find it.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("rank", F.row_number().over(
        everything.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, len(weights)) + 1).cast("int"))
    limits = (ranked.withColumn("weight", weight.cast("double"))
              .withColumn("limit", (F.col("source_size") * most_repeats).cast("double")))
    reached = everything.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    rest = everything.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * total_percent / 100.0
    # The level if exactly the sources before this one have reached their limits.
    level = (wanted - F.coalesce(F.sum("limit").over(reached), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = limits.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (levels.withColumn("common", F.max(fits).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")))
            .select("source", "source_size", "target"))


def apportioned(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``quota``, the number of blocks taken of each source, by highest quotients.

    ``share`` is a source's target in blocks.  Blocks that are sure to be won are
    counted directly; only those near the deciding quotient, at most two per source
    on average, are listed and ranked.
    """
    everything = Window.partitionBy(F.lit(0))
    count, total = F.count("*").over(everything), F.sum("share").over(everything)
    seats = sources.withColumns({"sources": count, "total": total}).withColumn("seats", F.round("total"))
    # Won at this divisor or a larger one by all, and by no more than there are seats.
    few = F.col("total") / F.greatest(F.col("seats") - F.col("sources") / 2, F.lit(0.1))
    many = F.col("total") / (F.col("seats") + F.col("sources") / 2)

    def won(divisor: Column) -> Column:
        return F.floor(F.col("share") / divisor + 0.5)

    bounds = seats.where("share > 0").withColumns({
        "sure": F.when(F.col("seats") > F.col("sources") / 2, won(few)).otherwise(F.lit(0)).cast("bigint"),
        "possible": won(many).cast("bigint") + 1})
    bounds = bounds.withColumn("open", F.col("seats") - F.sum("sure").over(everything))
    ranked = (bounds.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("possible") + 1)))
              .withColumn("place", F.row_number().over(everything.orderBy(
                  (F.col("share") / (2 * F.col("seat") - 1)).desc(), F.col("source").asc_nulls_last(), "seat"))))
    extra = ranked.groupBy("source", "sure").agg(
        F.sum(F.when(F.col("place") <= F.col("open"), 1).otherwise(0)).alias("extra"))
    quotas = extra.select(F.col("source").alias("_source"), (F.col("sure") + F.col("extra")).alias("quota"))
    return (sources.join(quotas, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("quota", F.least(F.coalesce("quota", F.lit(0)), F.col("blocks") * most_repeats)))


def mix(docs: DataFrame, weights: list[int], total_percent: int = 150, most_repeats: int = 2,
        block: int = 128, seed: int = 17) -> DataFrame:
    """Choose the words of each document that a mix of sources takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted of the source), ``taken`` (words taken,
    repeats counted), ``spans``: runs of words as (``first``, ``words``,
    ``repeats``), the first word of a document being 0, and ``order``, a hash of id
    and text that orders the documents of a source.

    A null or empty text has no words.  A null source is a source of its own.
    Repeated rows count each time.  Equal input gives equal results.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("bigint").alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"))
                   .withColumn("bucket", F.pmod("order", F.lit(BUCKETS))), "sizes")
    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "buckets")
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = (stored(source_targets(sizes, weights, total_percent, most_repeats), "targets")
               .withColumn("blocks", F.ceil(F.col("source_size") / block))
               .withColumn("share", F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks")
                                           / F.col("source_size")).otherwise(0.0)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quotas = stored(apportioned(sources, most_repeats), "quotas")
    offsets = (buckets.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
               .join(quotas.withColumnRenamed("source", "_s"),
                     F.col("source").eqNullSafe(F.col("_s")))
               .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "before",
                       "source_size", "target", "blocks", "quota"))
    earlier = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (sized.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
              .withColumn("start", F.col("before") + F.col("inside")))

    def repeats(number: Column) -> Column:
        """How often the mix takes a block of the source."""
        shard = F.floor(number / SHARD)
        in_shard = F.least(F.lit(SHARD), F.col("blocks") - shard * SHARD)

        def quota_before(blocks: Column) -> Column:
            return F.floor(blocks.cast("decimal(38,0)") * F.col("quota") / F.col("blocks")).cast("bigint")

        quota = quota_before(shard * SHARD + in_shard) - quota_before(shard * SHARD)
        random = F.xxhash64(F.lit(seed), "source", shard)
        stride = F.element_at(F.array(*map(F.lit, STRIDES)), (F.pmod(random, F.lit(len(STRIDES))) + 1).cast("int"))
        place = F.pmod((number - shard * SHARD) * stride + F.pmod(random, F.lit(SHARD)), in_shard)
        return F.floor(quota / in_shard) + F.when(place < F.pmod(quota, in_shard), 1).otherwise(0)

    def span(number: Column) -> Column:
        first = F.greatest(number * block, F.col("start"))
        last = F.least((number + 1) * block, F.col("start") + F.col("size"))
        return F.struct((first - F.col("start")).alias("first"), (last - first).alias("words"),
                        repeats(number).cast("bigint").alias("repeats"))

    numbers = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    spans = F.when(F.col("size") > 0, F.filter(F.transform(numbers, span), lambda s: s.repeats > 0))
    taken = F.aggregate(F.col("spans"), F.lit(0).cast("bigint"), lambda t, s: t + s.words * s.repeats)
    return (placed.withColumn("spans", F.coalesce(spans, F.array().cast("array<struct<first:bigint,words:bigint,repeats:bigint>>")))
            .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "spans", "order"))


def take_texts(docs: DataFrame, mixed: DataFrame, seed: int = 17) -> DataFrame:
    """The texts that a mix takes: ``docs`` with ``text`` cut to the words taken.

    ``mixed`` is the result of :func:`mix` for ``docs`` and ``seed``.  A document that
    the mix takes twice, wholly or in part, gives two rows; one that it leaves out gives
    none.  Words keep the white space before them.  Of rows with equal id and text only
    one set of other columns is used.
    """
    order, spans, words, named = (fresh_name(docs.columns, n) for n in ("_order", "_spans", "_words", "_named"))
    chosen = (mixed.where("taken > 0").groupBy(F.col("order").alias(order), F.col("doc_id").alias(named))
              .agg(F.flatten(F.collect_list("spans")).alias(spans)))
    found = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    copies = F.sequence(F.lit(1).cast("bigint"), F.array_max(F.transform(spans, lambda s: s.repeats)))

    def parts(copy: Column) -> Column:
        wanted = F.filter(spans, lambda s: s.repeats >= copy)
        return F.array_join(F.flatten(F.transform(wanted, lambda s: F.slice(
            words, (s["first"] + 1).cast("int"), s["words"].cast("int")))), "")

    # The hash alone could take one document for another.
    once = docs.withColumn(order, F.xxhash64(F.lit(seed), "doc_id", "text")).dropDuplicates([order, "doc_id"])
    return (once.join(chosen, [order]).where(F.col("doc_id").eqNullSafe(F.col(named)))
            .withColumn(words, found).withColumn("text", F.explode(F.transform(copies, parts)))
            .select(docs.columns))
