"""URL filtering with a blocked Bloom filter before an exact join.

Rules for hosts and paths decide first. All other URLs are blocked if their
canonical form is on a list. The list may be long, and nearly no URL is on it,
so a Bloom filter of fixed size is sent to every task: it never misses a listed
URL, and only the URLs that it lets through are shuffled to an exact join with
the list, which removes its false positives. The filter is blocked: all bits of
a URL lie in one block of 256 bits, so one lookup answers.

A longer list makes the filter less selective, never wrong. Null URLs and URLs
without ``://`` have empty host and path and match no rule; the list covers URLs
without a scheme, too. Repeated rows are judged alike; listed duplicates, nulls
and URLs without any host or path have no effect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter: 32 bytes each, 2 MB in all. This bounds what is broadcast.
BLOCKS = 1 << 16
#: (host, path, verdict); a rule covers the host, its subdomains and all paths that start like its own.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
#: A ``://`` further on belongs to a path or query.
_SCHEME = r"^[^/?#]*://"
#: Query parameters that only track the visitor.
_TRACKING = r"(?<=[?&])(?:utm_[^=&]*|ref|gclid|fbclid)=[^&]*(?:&|$)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """Host, path and lasting query parameters: no scheme, ``www.``, default port, final slash or fragment.

    A URL without a scheme begins with its host. Null if nothing is left.
    """
    url = F.when(url.rlike(_SCHEME), url).otherwise(F.concat(F.lit("://"), F.regexp_replace(url, "^//", "")))
    host = F.regexp_replace(host_of(url), r"^www\.|:(?:80|443)$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, _PARTS, 3), _TRACKING, ""), r"[?&]$", "")
    return F.nullif(F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), query), F.lit(""))


def _rule(host: Column, path: Column, rules: tuple) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else null."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return name, verdict


def block_of(url: Column) -> Column:
    """The filter's block for a value."""
    return F.pmod(F.xxhash64(url, F.lit(1)), F.lit(BLOCKS)).cast("int")


def _bits(url: Column) -> list[Column]:
    """One bit in each of the block's four numbers."""
    spread = F.xxhash64(url, F.lit(2))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
            for k in range(4)]


def may_be_in(url: Column) -> Column:
    """Are all bits of a value set in its block, whose numbers are ``__bits0`` to ``__bits3``?"""
    return reduce(Column.__and__, (F.col(f"__bits{k}").bitwiseAND(bit) != 0 for k, bit in enumerate(_bits(url))))


def bloom_filter(urls: DataFrame) -> DataFrame:
    """The filter of canonical ``url`` values: at most ``BLOCKS`` rows of a block number and four numbers of bits."""
    url = F.col("url")
    return urls.where(url.isNotNull()).select(block_of(url).alias("__block"), *(b.alias(f"__bits{k}") for k, b in enumerate(_bits(url)))).groupBy(
        "__block").agg(*(F.bit_or(f"__bits{k}").alias(f"__bits{k}") for k in range(4)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``pages`` with host, path, ``rule`` and ``verdict`` (allow or block) of their ``url``.

    ``listed`` has blocked URLs in its column ``url``, in any form.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in added]
    blocked = listed.select(canonical(F.col("url")).alias("url")).where("url IS NOT NULL").distinct()
    blocks = bloom_filter(blocked)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select(*kept, host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("__url"))
    name, verdict = _rule(F.col("host"), F.col("path"), rules)
    ruled = parsed.withColumns({"rule": name, "verdict": verdict})
    tested = ruled.join(F.broadcast(blocks), block_of(F.col("__url")) == F.col("__block"), "left")
    possible = F.col("verdict").isNull() & F.col("__url").isNotNull() & F.coalesce(may_be_in(F.col("__url")), F.lit(False))
    clear = tested.where(~possible).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    exact = tested.where(possible).join(blocked.select(F.col("url").alias("__listed")), F.col("__url") == F.col("__listed"), "left")
    exact = exact.withColumn("verdict", F.when(F.col("__listed").isNotNull(), "block").otherwise("allow"))
    return clear.select(*kept, *added).union(exact.select(*kept, *added))
