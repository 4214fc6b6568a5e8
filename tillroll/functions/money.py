"""Money arithmetic on decimals: exact products, half-up rounding to cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column, precision: int = 18) -> Column:
    """Round half up to two places and fix the decimal type.

    Spark's ``round`` on decimals is HALF_UP, which is what the shop's books use.
    """
    return F.round(col, 2).cast(f"decimal({precision},2)")


def line_amount(quantity="quantity", unit_price="unit_price", discount_pct="discount_pct") -> Column:
    """quantity x unit_price x (100 - discount) / 100, 0 for non-positive quantity."""
    q = F.col(quantity)
    gross = q.cast("decimal(10,0)") * F.col(unit_price)
    net = gross * (F.lit(100).cast("decimal(5,2)") - F.coalesce(F.col(discount_pct), F.lit(0).cast("decimal(5,2)")))
    amount = cents(net * F.lit("0.01").cast("decimal(3,2)"), 14)
    return F.when(q <= 0, F.lit(0).cast("decimal(14,2)")).otherwise(amount)


def zero(precision: int = 28) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")
