"""Typed access to the JSON ``props`` text of clickstream events.

The text is parsed once into a VARIANT (``try_parse_json``), which is null for
text that is not JSON at all. A field is returned only when it has the
expected JSON type; a number where a string is expected (or the reverse) gives
null instead of a silently converted value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parsed(col="props") -> Column:
    """The text as a VARIANT; null when it is not one JSON value and nothing else.

    The parser ignores what follows a value. So the text is read as the only
    element of an array and as the only field of an object: whatever follows a
    value breaks at least one of them.
    """
    text = F.col(col) if isinstance(col, str) else col
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(element.isNotNull(), F.try_variant_get(field, "$.v", "variant"))


def is_object(variant: Column) -> Column:
    """True when the parsed value is a JSON object (false for null/invalid)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def _field(variant: Column, name: str) -> Column:
    return F.try_variant_get(variant, f"$.{name}", "variant")


def _type_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def string_field(variant: Column, name: str) -> Column:
    v = _field(variant, name)
    return F.when(is_object(variant) & (_type_of(v) == "STRING"), F.try_variant_get(v, "$", "string"))


def int_field(variant: Column, name: str) -> Column:
    v = _field(variant, name)
    return F.when(is_object(variant) & _type_of(v).isin(_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def number_field(variant: Column, name: str, to: str = "decimal(10,2)") -> Column:
    """A JSON number (integer, decimal or float), cast to ``to`` (half-up for decimals)."""
    v = _field(variant, name)
    t = _type_of(v)
    is_number = t.isin(_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(is_object(variant) & is_number, F.try_variant_get(v, "$", to))
