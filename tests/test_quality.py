"""Data-quality reports on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from conftest import rows

from basketflow.functions.names import _key
from basketflow.operators import quality as Q


def test_name_key():
    assert _key("  Cr\u00e8me\tBr\u00fbl\u00e9e ") == _key("CR\u00c8ME BR\u00dbL\u00c9E") == "cr\u00e8me br\u00fbl\u00e9e"
    assert _key("Cre\u0300me") == _key("Cr\u00e8me")
    assert _key("Straße") == "strasse"
    assert _key("Oat-Milk") != _key("Oat Milk")


def test_duplicate_product_names(spark):
    # Made-up catalogue rows.
    df = spark.createDataFrame(
        [(1, "Oat Milk"), (2, " oat  milk"), (3, "Oat-Milk"), (4, "Café"), (5, "CAFÉ"), (6, "Tea")],
        "product_id bigint, product_name string",
    )
    got = rows(Q.duplicate_product_names(df), "name_key", "product_ids", "n")
    assert got == [("café", [4, 5], 2), ("oat milk", [1, 2], 2)]


def test_line_quality_summary(spark):
    # Made-up lines of two files.
    df = spark.createDataFrame(
        [("1,2", "a", 1), ("1,2\r", "a", 2), ("x", "a", 3), ("x", "a", 4), ("3,4", "b", 1)],
        "value string, file_name string, line_no bigint",
    )
    got = rows(Q.line_quality_summary(df), "file_name", "n_lines", "n_bad", "n_repeated", "first_bad_line")
    assert got == [("a", 4, 2, 2, 3), ("b", 1, 0, 0, None)]


def test_late_lines_and_orphans(spark):
    t = dt.datetime(2026, 3, 1, 12)
    lines = spark.createDataFrame(
        [(1, 5, t), (1, 6, t + dt.timedelta(hours=30)), (1, None, t + dt.timedelta(hours=24)), (2, 5, t)],
        "order_id bigint, product_id bigint, loaded_at timestamp",
    )
    got = rows(Q.late_line_summary(lines), "load_day", "n_rows", "n_late", "n_orders_touched")
    assert got == [(dt.date(2026, 3, 1), 2, 0, 0), (dt.date(2026, 3, 2), 2, 1, 1)]
    headers = spark.createDataFrame([(2,), (3,), (3,)], "order_id bigint")
    assert rows(Q.orphan_order_lines(lines, headers)) == [(1, "lines_only", 3), (3, "header_only", 2)]
    products = spark.createDataFrame([(5,)], "product_id bigint")
    assert rows(Q.unknown_product_lines(lines, products)) == [(6, 1, 1)]
