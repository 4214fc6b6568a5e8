"""String normalization helpers, all built from JVM-side column expressions."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine clickstream event types the shop's site and apps emit.
EVENT_TYPES = [
    "page_view", "search", "product_view", "add_to_cart", "remove_from_cart",
    "begin_checkout", "purchase", "signup", "login",
]


def strip_ws(col) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def norm_lower(col) -> Column:
    """Trimmed and lower-cased, so case and surrounding spaces don't matter."""
    return F.lower(strip_ws(col))


def norm_upper(col) -> Column:
    return F.upper(strip_ws(col))


def null_if_empty(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def norm_event_type(col="event_type") -> Column:
    return norm_lower(col)


def is_known_event_type(col="event_type") -> Column:
    return norm_event_type(col).isin(EVENT_TYPES)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode normal form NFC (Spark has no built-in for it); Arrow-batched."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def norm_search_term(col) -> Column:
    """Search term key: NFC form, trimmed, inner white space collapsed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    nfc_form = nfc(c)
    collapsed = F.regexp_replace(strip_ws(nfc_form), r"\s+", " ")
    return null_if_empty(F.lower(collapsed))
