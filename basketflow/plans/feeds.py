"""Pair counts over text exports, alone or together with the typed order lines.

One job accepts or rejects each export file as a whole; the other takes every
good line of both feeds and sets bad ones aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.names import name_key
from basketflow.operators.baskets import order_items
from basketflow.operators.formatting import format_counts
from basketflow.operators.pairs import co_purchase_counts
from basketflow.operators.parsing import bad_lines, check_lines, good_lines
from basketflow.plans.storage import SnapshotTable
from basketflow.plans.tablejobs import GOOD_LINES_SQL
from basketflow.plans.textjob import read_counts
from basketflow.session import scratch_folder
from basketflow.sources.tables import Tables
from basketflow.sources.text import write_lines

ACCEPTED_FILES_SQL = f"""
WITH good AS ({GOOD_LINES_SQL}),
accepted AS (
  SELECT file_name FROM order_lines_raw GROUP BY 1
  HAVING count(*) = (SELECT count(*) FROM good WHERE good.file_name = order_lines_raw.file_name)
),
uniq AS (SELECT DISTINCT order_id, product_id FROM good JOIN accepted USING (file_name))
SELECT a.product_id AS x, b.product_id AS y, count(*) AS n
FROM uniq a JOIN uniq b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
"""


def co_purchase_accepted_files(
    spark: SparkSession, root: str, label: str = "accepted", output_root: str | None = None, rejected_root: str | None = None
) -> DataFrame:
    """Pair counts over the export files without a bad line, written to ``output_<label>`` as one text file.

    Files with a bad line go to a table of rejected files: ``file_name, n_bad``.
    If ``output_<label>`` exists, the job fails and leaves it as it is.
    """
    checked = check_lines(Tables(spark, root).order_lines_raw())
    bad = checked.where("reason is not null").groupBy("file_name").agg(F.count(F.lit(1)).alias("n_bad"))
    rejected = SnapshotTable(spark, rejected_root or scratch_folder(spark, "rejected-files"))
    rejected.write(bad)
    accepted = checked.join(rejected.read(), "file_name", "left_anti")
    lines = format_counts(co_purchase_counts(order_items(accepted)))
    return read_counts(spark, write_lines(lines, output_root or scratch_folder(spark, "accepted-files"), label))


def articles(products: DataFrame) -> DataFrame:
    """``product_id, article_id``: products of the same name are one article, known by its smallest id.

    Case, Unicode form and white space make no difference to a name.
    """
    named = products.select("product_id", name_key(F.col("product_name")).alias("name"))
    first = named.where("name is not null").groupBy("name").agg(F.min("product_id").alias("article_id"))
    return named.join(first, "name").select("product_id", "article_id")


def co_purchase_all_feeds(
    spark: SparkSession, root: str, table_root: str | None = None, quarantine_root: str | None = None
) -> DataFrame:
    """Pair counts of articles over text exports and typed order lines, published as a table.

    Bad text lines go to a quarantine table with their file, number and text.
    The counts replace an earlier result once they are complete.
    """
    t = Tables(spark, root)
    checked = check_lines(t.order_lines_raw())
    SnapshotTable(spark, quarantine_root or scratch_folder(spark, "all-feeds-quarantine")).write(bad_lines(checked))
    items = order_items(t.order_products()).unionByName(order_items(good_lines(checked)))
    named = items.join(articles(t.products()), "product_id", "left")
    counts = co_purchase_counts(named.select("order_id", F.coalesce("article_id", "product_id").alias("product_id")))
    table = SnapshotTable(spark, table_root or scratch_folder(spark, "all-feeds"))
    table.write(counts)
    return table.read()
