"""Shared helpers: which row a decision is about, and keeping the chosen rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """A 64-bit key of the text; with ``doc_id`` it tells rows apart that reuse an id."""
    return F.xxhash64(text_of(column))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``doc_id`` and ``text_key``, one row for each.

    Columns come back as they were.  Where rows repeat an id together with its
    text, one of them is returned.
    """
    plain = [f.name for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    who = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64(F.coalesce("row.text", F.lit(""))).alias("text_key"))
    rows = docs.select(F.struct("*").alias("row")).select("row", who.alias("who"))
    chosen = rows.join(kept.select(F.struct("doc_id", "text_key").alias("who")), "who", "left_semi")
    order = F.xxhash64(*[F.col("row").getField(c) for c in plain])
    one = chosen.withColumn("seat", F.row_number().over(Window.partitionBy("who").orderBy(order)))
    return one.where("seat = 1").select("row.*")
