"""Typed Parquet inputs of the grocery data model.

Each table lives at ``<root>/<name>.parquet``.  Readers select only the
declared columns, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_PRODUCTS_SCHEMA = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("add_to_cart_order", IntegerType()),
    ("reordered", IntegerType()),
    ("loaded_at", TimestampType()),
)
ORDER_HEADERS_SCHEMA = _schema(
    ("order_id", LongType()),
    ("version", IntegerType()),
    ("status", StringType()),
    ("shopper_id", LongType()),
    ("store_id", IntegerType()),
    ("placed_at", TimestampType()),
    ("updated_at", TimestampType()),
)
ORDER_LINES_RAW_SCHEMA = _schema(("value", StringType()), ("file_name", StringType()), ("line_no", LongType()))
PRODUCTS_SCHEMA = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("aisle", StringType()),
    ("department_id", IntegerType()),
)
DEPARTMENTS_SCHEMA = _schema(("department_id", IntegerType()), ("department", StringType()))

_SCHEMAS = {
    "order_products": ORDER_PRODUCTS_SCHEMA,
    "order_headers": ORDER_HEADERS_SCHEMA,
    "order_lines_raw": ORDER_LINES_RAW_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}


def check_schema(df: DataFrame, expected: StructType, exact: bool = False) -> DataFrame:
    """Fail unless ``df`` has every expected column with the expected type.

    Extra columns are dropped, or fail as well if the schema must be ``exact``.
    A missing column or a different type raises ``ValueError`` before any data
    is read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if exact:
        problems += [f"unexpected column {name}" for name in actual if name not in expected.fieldNames()]
    if problems:
        raise ValueError("schema mismatch: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


class Tables:
    """Access to the grocery tables under one root folder or URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, exact: bool = False) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        schema = _SCHEMAS.get(name)
        return check_schema(df, schema, exact) if schema is not None else df

    def order_products(self) -> DataFrame:
        return self.read("order_products")

    def order_headers(self) -> DataFrame:
        return self.read("order_headers")

    def order_lines_raw(self) -> DataFrame:
        return self.read("order_lines_raw")

    def products(self) -> DataFrame:
        return self.read("products")

    def departments(self) -> DataFrame:
        return self.read("departments")
