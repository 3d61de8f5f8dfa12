"""Table-writing jobs over the grocery tables, one function per job.

Each takes a session and the folder holding the tables, writes its result as
a versioned table (under ``table_root``, or a new folder below the session's
shared checkpoint folder) and returns the published table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.parsing import bad_lines, check_lines, good_lines
from basketflow.plans import merges as M
from basketflow.plans.storage import SnapshotTable
from basketflow.session import scratch_folder
from basketflow.sources.tables import Tables

DEFAULT_CUTOFF = "2026-07-01T00:00:00Z"


def _instant(text: str):
    return F.to_timestamp(F.lit(text.replace("Z", "+00:00")))


def _root(spark: SparkSession, table_root: str | None, name: str) -> str:
    return table_root or scratch_folder(spark, name)


INGEST_ORDER_PRODUCTS_SQL = "SELECT DISTINCT * FROM order_products WHERE product_id IS NOT NULL"

CURRENT_HEADERS_SQL = """
SELECT order_id, h.version AS version,
       CASE WHEN lower(trim(h.status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(h.status)) END AS status,
       h.shopper_id AS shopper_id, h.store_id AS store_id, h.placed_at AS placed_at, h.updated_at AS updated_at
FROM (SELECT order_id, arg_max(order_headers, version) AS h FROM order_headers GROUP BY order_id)
"""

GOOD_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS v FROM order_lines_raw),
c AS (SELECT file_name, line_no, v,
             TRY_CAST(split_part(v, ',', 1) AS BIGINT) AS o, TRY_CAST(split_part(v, ',', 2) AS BIGINT) AS p
      FROM l)
SELECT file_name, line_no, o AS order_id, p AS product_id FROM c
WHERE regexp_full_match(v, '[+-]?[0-9]+,[+-]?[0-9]+(,.*)?', 's') AND o IS NOT NULL AND p IS NOT NULL
"""


def co_purchase_table(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Pair counts of the order-line table, published as a table."""
    out = _root(spark, table_root, "co-purchase-table")
    M.write_pair_count_table(Tables(spark, root).order_products(), out)
    return SnapshotTable(spark, out).read()


def ingest_order_products(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Deduplicated order lines with a product, published as a table.

    Fails if the feed's columns or types differ from the declared schema in any
    way, extra columns included.
    """
    out = _root(spark, table_root, "order-products-clean")
    M.ingest_order_products(Tables(spark, root).read("order_products", exact=True), out)
    return SnapshotTable(spark, out).read()


def merge_order_headers(
    spark: SparkSession,
    root: str,
    cutoffs: Sequence[str] = ("2026-04-01T00:00:00Z", DEFAULT_CUTOFF, "2026-10-01T00:00:00Z"),
    table_root: str | None = None,
) -> DataFrame:
    """Current header per order, built by upserting header batches split by ``updated_at``."""
    out = _root(spark, table_root, "current-headers")
    headers = Tables(spark, root).order_headers()
    bounds = [None, *cutoffs, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("updated_at") >= _instant(lo))
        if hi is not None:
            cond = cond & (F.col("updated_at") < _instant(hi))
        M.merge_order_headers(headers.where(cond), out)
    return SnapshotTable(spark, out).read()


def _two_batches(spark: SparkSession, root: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    lines = Tables(spark, root).order_products()
    cut = _instant(cutoff)
    return lines.where(F.col("loaded_at") < cut), lines.where(F.col("loaded_at") >= cut)


def merge_baskets(
    spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, table_root: str | None = None
) -> DataFrame:
    """Basket table kept current as late lines arrive: two load batches merged."""
    out = _root(spark, table_root, "baskets")
    first, second = _two_batches(spark, root, cutoff)
    M.merge_baskets(first, out)
    M.merge_baskets(second, out)
    return SnapshotTable(spark, out).read()


def merge_pair_counts(
    spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, table_root: str | None = None
) -> DataFrame:
    """Pair count table from the first load batch, then the second merged into it."""
    out = _root(spark, table_root, "pair-counts")
    first, second = _two_batches(spark, root, cutoff)
    table = M.PairCountTable(spark, out)
    table.merge(first)
    table.merge(second)
    return table.counts()


def quarantine_order_lines(
    spark: SparkSession,
    root: str,
    good_root: str | None = None,
    bad_root: str | None = None,
) -> DataFrame:
    """Typed good lines; bad lines go to a quarantine table with their location and text.

    The check runs once: the checked lines are persisted and both tables are
    written from them, so the two outputs always partition the input.
    """
    good_out = _root(spark, good_root, "order-lines")
    bad_out = _root(spark, bad_root, "order-lines-quarantine")
    checked = check_lines(Tables(spark, root).order_lines_raw()).persist()
    SnapshotTable(spark, good_out).write(good_lines(checked))
    SnapshotTable(spark, bad_out).write(bad_lines(checked))
    checked.unpersist()
    return SnapshotTable(spark, good_out).read()
