"""URL filtering by host rules and a list of blocked URLs.

The list may be far larger than a task's memory.  A blocked Bloom filter of it, a
table of 64-bit blocks of fixed total size, tells for every page whether its URL may
be listed; each URL sets and tests a few bits of one block.  Only pages that may be
listed are then joined with the list itself, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.skew import dealt_out

LARGE, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKS = 1 << 18
BITS = 6
# Query parameters that only track visits.
TRACKING = r"^(?:utm_[^=]*|ref|fbclid|gclid)="
# Scripts, styles, comments and tags; what is not closed reaches to the end.
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
# The end of a word that closes with a run of symbols, as in ``word###``.
SYMBOLS = r"(?:[*#$%@]|&(?:amp;)?){3}(?!\S)"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark, hash or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), LARGE, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page: no scheme, ``www.``, fragment, tracking
    parameters, closing slash or ``.html``, and the other parameters in order.

    Null for a null URL and for one without a host.
    """
    query = F.array_sort(F.filter(F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""),
                    F.regexp_replace(path_of(url), r"(?:/|\.html?)+\z", ""))
    joined = F.when(F.size(query) > 0, F.concat(page, F.lit("?"), F.array_join(query, "&"))).otherwise(page)
    return F.when(host_of(url) != "", joined)


def is_junk(html: Column) -> Column:
    """Whether at least a tenth of the words of a page close with a run of symbols; false for a null page."""
    text = F.regexp_replace(html, MARKUP, " ")
    junk, words = F.regexp_count(text, F.lit(SYMBOLS)), F.regexp_count(text, F.lit(r"\S+"))
    return F.coalesce((junk > 0) & (10 * junk >= words), F.lit(False))


def _block_and_bits(url: Column) -> tuple[Column, Column]:
    """The block of a URL in the filter, and the bits that it sets there."""
    block, bits = F.pmod(F.xxhash64(url), F.lit(BLOCKS)), F.lit(0).cast("bigint")
    second = F.xxhash64(F.lit(1), url)
    for i in range(BITS):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63).cast("bigint")).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return block, bits


def bloom_blocks(listed: DataFrame) -> DataFrame:
    """The filter of the canonical URLs in ``listed`` (``listed_url``): at most :data:`BLOCKS` rows."""
    block, bits = _block_and_bits(F.col("listed_url"))
    return listed.where("listed_url is not null").select(block.alias("block"), bits.alias("bits")).groupBy(
        "block").agg(F.bit_or("bits").alias("bits"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """Judge the URL of every page.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  ``rules`` are
    (``allow`` or ``block``, host, path beginning); a rule fits its host and all
    subdomains, and the longest one that fits decides.  Without a rule, a URL is
    blocked if its canonical form is in ``listed`` (``listed_url``), which may hold
    nulls and repeated URLs, and allowed otherwise.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and
    path of the deciding rule, or null), ``verdict`` and ``listed``.  A null URL, or one
    without ``://``, has an empty host and path and is allowed.
    """
    rule = verdict = F.lit(None).cast("string")
    for action, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path))
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                         canonical(url).alias("canonical"))
    block, bits = _block_and_bits(F.col("canonical"))
    tested = parts.withColumns({"rule": rule, "by_rule": verdict, "block": block, "own": bits})
    # The filter has a fixed greatest size (4 MB), so it is safe to broadcast.
    tested = tested.join(F.broadcast(bloom_blocks(listed)), "block", "left")
    possible = F.coalesce(F.col("bits").bitwiseAND(F.col("own")) == F.col("own"), F.lit(False))
    # Pages that can't be listed get a null key, which the join passes over.
    tested = tested.withColumn("key", F.when(possible, F.col("canonical")))
    exact = dealt_out(listed.where("listed_url is not null").select("listed_url").distinct())
    sure = tested.where("key is null").withColumn("listed", F.lit(False))
    checked = tested.where("key is not null").join(exact, F.col("key") == F.col("listed_url"), "left").withColumn(
        "listed", F.col("listed_url").isNotNull()).drop("listed_url")
    return sure.unionByName(checked).select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
