"""Raw-table schemas, readers and the validating loader."""

from ordertrail.sources.raw import RawTables, read_raw, read_table, table_path
from ordertrail.sources.schemas import DIMENSION_TABLES, RAW_SCHEMAS

__all__ = ["DIMENSION_TABLES", "RAW_SCHEMAS", "RawTables", "read_raw", "read_table", "table_path"]
