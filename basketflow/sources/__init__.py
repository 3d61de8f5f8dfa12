"""Readers and writers: typed Parquet tables and headerless text lines."""

from basketflow.sources.tables import (
    DEPARTMENTS_SCHEMA,
    ORDER_HEADERS_SCHEMA,
    ORDER_LINES_RAW_SCHEMA,
    ORDER_PRODUCTS_SCHEMA,
    PRODUCTS_SCHEMA,
    Tables,
    check_schema,
)

__all__ = [
    "DEPARTMENTS_SCHEMA",
    "ORDER_HEADERS_SCHEMA",
    "ORDER_LINES_RAW_SCHEMA",
    "ORDER_PRODUCTS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "Tables",
    "check_schema",
]
