"""URL filtering by rules and by a list of blocked URLs, in Spark's own functions throughout.

Rules name a host and a path: they fit the host, its subdomains and every path that starts with
theirs. A URL that no rule fits is looked up in the list. A list may be as long as the crawl, so a
blocked Bloom filter goes first: one small broadcast table whose rows are blocks of eight 32-bit
words. A URL hashes to one block and sets one bit in each of its words. URLs whose bits are not all
set are not listed; the few others meet the list in an exact join, which removes false positives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter at most: 2**18 blocks are 8 MB of bits, broadcast as a table of that many rows.
MOST_BLOCKS = 1 << 18
WORDS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"


class Rule(NamedTuple):
    """``allow`` or ``block`` everything under a host and a path."""

    verdict: str
    host: str
    path: str


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII letters lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(url: str | Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, last slash, tracking parameters or fragment."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), r"[?&]+$", "")
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""), query)


def _masks(key: Column) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    bits = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1), F.shiftright(bits, 5 * i).bitwiseAND(F.lit(31)).cast("int")) for i in range(WORDS)]


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """``block`` and its words ``w0`` to ``w7``; blocks without a key have no row."""
    hashed = keys.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"),
                         *[m.alias(f"w{i}") for i, m in enumerate(_masks(F.col(key)))])
    return hashed.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.host + r.path)):  # the longest is asked first
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], listed: DataFrame, *, page_id: str = "page_id", url: str = "url",
    listed_url: str = "url", bits_per_url: int = 16,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``, repeated rows included.

    ``listed`` holds blocked URLs in any spelling; null ones are ignored. The verdict is that of the
    longest fitting rule; without one it is ``block`` if the URL is listed and else ``allow``. Null URLs
    and those without ``://`` have an empty host and path, and are allowed. With a very long list the
    filter stays at its largest size and lets more URLs through to the exact join.
    """
    blocked = listed.where(F.col(listed_url).contains("://")).select(canonical(listed_url).alias("_listed")).distinct()
    size = blocked.select(F.approx_count_distinct("_listed")).first()[0]
    blocks = min(MOST_BLOCKS, 1 << max(0, math.ceil(math.log2(max(1, size) * bits_per_url / (32 * WORDS)))))
    rows = pages.select(F.col(page_id).alias("_id"), host_of(url).alias("host"), path_of(url).alias("path"),
                        F.when(F.col(url).contains("://"), canonical(url)).alias("_key"))
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    seen = F.broadcast(bloom_filter(blocked, "_listed", blocks))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_key"), F.lit(blocks))).join(seen, F.col("_block") == F.col("block"), "left")
    hit = F.col("_rule").isNull() & F.col("_key").isNotNull() & F.col("block").isNotNull()
    for i, mask in enumerate(_masks(F.col("_key"))):
        hit = hit & (F.coalesce(F.col(f"w{i}"), F.lit(0)).bitwiseAND(mask) != 0)
    rows = rows.withColumn("_possible", hit)
    sure = rows.where(~F.col("_possible")).withColumn("_listed", F.lit(None).cast("string"))
    checked = rows.where("_possible").join(blocked, F.col("_key") == F.col("_listed"), "left")
    return sure.unionByName(checked).select(
        F.col("_id").alias(page_id), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.when(F.col("_listed").isNotNull(), "block"), F.lit("allow")).alias("verdict"))
