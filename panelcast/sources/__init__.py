"""Readers and writers with declared schemas."""
from .tables import RAW_TABLES, TABLE_SCHEMAS, bind_by_position, read_raw, table_path

__all__ = [
    
    "RAW_TABLES", "TABLE_SCHEMAS", "bind_by_position", "read_raw", "table_path",
]
