"""What a word is for every text operator, on columns and inside Python tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, A-Z lower-cased.

    ``bytes.split`` and ``bytes.lower`` know ASCII only, which is exactly the
    definition above: other letters and other blanks stay as they are.
    """
    return text.lower().split() if text else []
