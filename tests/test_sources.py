"""Text scanning and table schema checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from basketflow.sources.tables import ORDER_PRODUCTS_SCHEMA, check_schema


def test_exact_schema_refuses_further_columns(spark):
    more = spark.createDataFrame([], ORDER_PRODUCTS_SCHEMA).withColumn("coupon", F.lit(1))
    with pytest.raises(ValueError, match="unexpected column coupon"):
        check_schema(more, ORDER_PRODUCTS_SCHEMA, exact=True)


def test_check_schema(spark):
    wider = StructType([*ORDER_PRODUCTS_SCHEMA.fields, StructField("extra", StringType())])
    ok = spark.createDataFrame([], wider)
    assert check_schema(ok, ORDER_PRODUCTS_SCHEMA).columns == [f.name for f in ORDER_PRODUCTS_SCHEMA.fields]
    missing = spark.createDataFrame([], StructType([StructField("order_id", LongType())]))
    with pytest.raises(ValueError, match="missing column product_id"):
        check_schema(missing, ORDER_PRODUCTS_SCHEMA)
    narrowed = spark.createDataFrame(
        [], StructType([StructField(f.name, IntegerType() if f.name == "order_id" else f.dataType) for f in ORDER_PRODUCTS_SCHEMA.fields])
    )
    with pytest.raises(ValueError, match="order_id is int"):
        check_schema(narrowed, ORDER_PRODUCTS_SCHEMA)
    assert "extra" not in [f.name for f in ORDER_PRODUCTS_SCHEMA.fields]
