"""Declared schemas of the shop's raw feeds.

Jobs read with these schemas instead of inferring them, so a feed that drifts
(a renamed or retyped column) fails at the scan instead of silently changing
results. Timestamps are UTC instants; money is decimal with two places.
"""

from pyspark.sql import types as T

_ts = T.TimestampType()
_str = T.StringType()
_long = T.LongType()
_int = T.IntegerType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(
    ("category_id", _int), ("parent_id", _int), ("name", _str), ("level", _int))

CURRENCY_RATES = _schema(
    ("currency", _str), ("rate_date", T.DateType()), ("usd_per_unit", T.DecimalType(18, 8)))

SHOPPERS = _schema(
    ("shopper_id", _long), ("email", _str), ("full_name", _str), ("country_code", _str),
    ("city", _str), ("segment", _str), ("signup_ts", _ts), ("birth_year", _int),
    ("marketing_opt_in", T.BooleanType()), ("updated_at", _ts))

SHOPPER_UPDATES = _schema(
    ("change_id", _long), ("shopper_id", _long), ("op", _str), ("changed_at", _ts),
    ("email", _str), ("country_code", _str), ("segment", _str), ("source", _str))

PRODUCTS = _schema(
    ("product_id", _long), ("sku", _str), ("title", _str), ("category_id", _int),
    ("brand", _str), ("list_price", T.DecimalType(10, 2)), ("currency", _str),
    ("created_at", _ts), ("is_active", T.BooleanType()), ("tags", T.ArrayType(_str)))

SHIP_TO = _schema(("country", _str), ("city", _str), ("postcode", _str))

PURCHASES = _schema(
    ("purchase_id", _long), ("shopper_id", _long), ("placed_at", _ts), ("status", _str),
    ("updated_at", _ts), ("ingested_at", _ts), ("channel", _str), ("currency", _str),
    ("coupon_code", _str), ("shipping_fee", T.DecimalType(10, 2)), ("ship_to", SHIP_TO))

PURCHASE_LINES = _schema(
    ("purchase_id", _long), ("line_no", _int), ("product_id", _long), ("quantity", _int),
    ("unit_price", T.DecimalType(10, 2)), ("discount_pct", T.DecimalType(5, 2)))

PAYMENTS = _schema(
    ("payment_id", _long), ("purchase_id", _long), ("paid_at", _ts),
    ("amount", T.DecimalType(12, 2)), ("currency", _str), ("method", _str), ("status", _str))

SHIPMENTS = _schema(
    ("shipment_id", _long), ("purchase_id", _long), ("carrier", _str), ("shipped_at", _ts),
    ("promised_on", T.DateType()), ("delivered_at", _ts))

APP_EVENT = _schema(
    ("seq", _long), ("at", _ts), ("type", _str), ("product_id", _long), ("purchase_id", _long), ("search_text", _str))

APP_UPLOADS = _schema(
    ("upload_id", _long), ("install_id", _str), ("shopper_id", _long), ("sent_at", _ts), ("received_at", _ts),
    ("platform", _str), ("events", T.ArrayType(APP_EVENT)))

AB_ASSIGNMENTS = _schema(
    ("assignment_id", _long), ("experiment_key", _str), ("shopper_id", _long),
    ("variant", _str), ("assigned_at", _ts))

WEB_EVENTS = _schema(
    ("event_id", _long), ("event_ts", _ts), ("received_ts", _ts), ("shopper_id", _long),
    ("device_id", _str), ("event_type", _str), ("page_url", _str), ("referrer", _str),
    ("product_id", _long), ("purchase_id", _long), ("props", _str))

SCHEMAS = {
    "categories": CATEGORIES,
    "currency_rates": CURRENCY_RATES,
    "shoppers": SHOPPERS,
    "shopper_updates": SHOPPER_UPDATES,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "payments": PAYMENTS,
    "ab_assignments": AB_ASSIGNMENTS,
    "web_events": WEB_EVENTS,
}

# The shop's own tables in the order reports list them.
SHOP_TABLES = list(SCHEMAS)

# Feeds that partners and phones deliver.
SCHEMAS["shipments"] = SHIPMENTS
SCHEMAS["app_uploads"] = APP_UPLOADS
