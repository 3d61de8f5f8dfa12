"""Shared Spark session and helpers for the test suite.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read those tables need it set.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ck = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("basketflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ck))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def items_df(spark, pairs):
    """``order_id, product_id`` DataFrame from Python tuples (ids may be None)."""
    return spark.createDataFrame(pairs, "order_id bigint, product_id bigint")


def lines_from_text(text: str) -> list[tuple[int, int]]:
    """Parse the space-separated ``o,p`` notation used by the fixtures."""
    out = []
    for tok in text.split():
        o, p = tok.split(",")
        out.append((int(o), int(p)))
    return out


def rows(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
