"""Raw shop feeds: declared schemas and readers (batch and stream)."""

from .schemas import SCHEMAS, SHOP_TABLES
from .tables import ShopTables, read_stream

__all__ = ["SCHEMAS", "SHOP_TABLES", "ShopTables", "read_stream"]
