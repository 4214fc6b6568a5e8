"""URL splitting with column expressions: path and query parameters.

Parsing is done with regular expressions and array functions rather than a
strict URI parser, so a malformed tracking parameter yields null for that
parameter instead of failing the row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_path(col="page_url") -> Column:
    """The part after ``scheme://host`` and before ``?`` ('' when there is none)."""
    return F.regexp_extract(F.col(col), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?]*)", 1)


def query_pairs(col="page_url") -> Column:
    """The query string split into ``name=value`` items (empty array when no query)."""
    query = F.regexp_extract(F.col(col), r"^[^?]*\?(.*)$", 1)
    return F.filter(F.split(query, "&"), lambda item: item != "")


def _name(item: Column) -> Column:
    return F.substring_index(item, "=", 1)


def param_raw(pairs: Column, name: str) -> Column:
    """Raw (still encoded) value of the first parameter called ``name``; null when absent."""
    hits = F.filter(pairs, lambda item: _name(item) == F.lit(name))
    first = F.try_element_at(hits, F.lit(1))
    value = F.substring(first, len(name) + 2, 1 << 30)
    return F.when(first.isNull(), F.lit(None)).when(first.contains("="), value).otherwise(F.lit(""))


def percent_decode(col: Column) -> Column:
    """Decode %XX escapes only ('+' stays '+'); malformed escapes give null."""
    return F.try_url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def param(pairs: Column, name: str) -> Column:
    return percent_decode(param_raw(pairs, name))


def has_param(pairs: Column, name: str) -> Column:
    return F.exists(pairs, lambda item: _name(item) == F.lit(name))


def url_host(col) -> Column:
    """Host of an absolute URL (``android-app://shop`` gives ``shop``); null otherwise."""
    host = F.regexp_extract(F.col(col) if isinstance(col, str) else col,
                            r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)", 1)
    return F.when(host == "", F.lit(None)).otherwise(F.lower(host))
