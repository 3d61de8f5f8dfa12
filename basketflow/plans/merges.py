"""Table-producing jobs: clean ingest, pair count tables and incremental merges.

Tables are :class:`~basketflow.plans.storage.SnapshotTable` folders, so every
write replaces the previous result only once it is complete.

Merged tables hold one row for each order and are cut into parts by ranges of
order ids.  As ids grow over time, a batch meets few parts: only those are read,
and only those in which an order changes are written again.  Applying the same
batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.baskets import distinct_baskets, order_items
from basketflow.operators.headers import HEADER_COLUMNS, normalise_status
from basketflow.operators.pairs import basket_pairs, co_purchase_counts, pair_counts
from basketflow.plans.storage import SnapshotTable
from basketflow.sources.tables import ORDER_PRODUCTS_SCHEMA, check_schema

# Order ids in one part of a merged table; a part is written as one file.
PART_IDS = 1_000_000
# Batches of gained pair counts that are kept side by side before they are summed.
COUNT_BATCHES = 16
COUNTS = "x bigint, y bigint, n bigint"


def write_pair_count_table(items: DataFrame, table_root: str) -> str:
    """Compute pair counts of ``(order_id, product_id)`` lines and publish them as a table."""
    counts = co_purchase_counts(order_items(items))
    return SnapshotTable(items.sparkSession, table_root).write(counts)


def ingest_order_products(lines: DataFrame, table_root: str) -> str:
    """Publish a clean copy of the order-line feed.

    The declared schema is checked first (a different type fails before any
    data is read); rows without a product are dropped and rows equal in every
    column kept once.  The distinct runs as a partial aggregation, so copies of
    one row are folded before the shuffle.
    """
    clean = check_schema(lines, ORDER_PRODUCTS_SCHEMA).where(F.col("product_id").isNotNull()).distinct()
    return SnapshotTable(lines.sparkSession, table_root).write(clean)


# --- parts of a table by order id ------------------------------------------------

def _with_part(rows: DataFrame, part_ids: int) -> DataFrame:
    return rows.withColumn("part", F.expr(f"cast(order_id div {int(part_ids)} as string)"))


def _parts(rows: DataFrame, part_ids: int) -> set[str]:
    """The parts that orders of ``rows`` fall into, found in one job however many partitions there are."""
    return {r.part for r in _with_part(rows.select("order_id"), part_ids).select("part").distinct().collect()}


def _changed_parts(table: SnapshotTable, name: str, rows: DataFrame, part_ids: int) -> DataFrame:
    """The parts that hold orders of ``rows``, with ``rows`` in place of what they held of those orders."""
    known = table.read_parts(name, rows.schema, _parts(rows, part_ids))
    kept = known.join(rows.select("order_id"), "order_id", "left_anti")
    return _with_part(kept.unionByName(rows), part_ids).repartition("part")


def _publish(table: SnapshotTable, name: str, rows: DataFrame, part_ids: int) -> str:
    """Put ``rows`` into the table; without rows its newest version stays."""
    rows = rows.persist()
    try:
        cur = table.latest()
        if cur is not None and rows.isEmpty():
            return cur[1]
        return table.write_parts({name: _changed_parts(table, name, rows, part_ids)}, {"part_ids": part_ids})
    finally:
        rows.unpersist()


def _part_ids(table: SnapshotTable, part_ids: int) -> int:
    """The range width a table was begun with, else the given one."""
    return table.meta().get("part_ids", part_ids)


# --- current headers ---------------------------------------------------------

def merge_order_headers(batch: DataFrame, table_root: str, part_ids: int = PART_IDS) -> str:
    """Upsert a batch of header versions into the current-header table.

    Of each order the highest version stays, so the order of batches and
    repeated batches do not change the result.  Rows without an order are
    ignored.  ``part_ids`` applies to a new table.
    """
    table = SnapshotTable(batch.sparkSession, table_root)
    part_ids = _part_ids(table, part_ids)
    header = F.struct(*[F.col(c) for c in HEADER_COLUMNS])
    rows = batch.where(F.col("order_id").isNotNull()).withColumn("status", normalise_status(F.col("status")))
    incoming = rows.groupBy("order_id").agg(F.max(header).alias("header")).persist()
    columns = ["order_id", *[F.col(f"header.{c}").alias(c) for c in HEADER_COLUMNS]]
    known = table.read_parts("headers", incoming.select(*columns).schema, _parts(incoming, part_ids))
    newer = incoming.join(known.select("order_id", header.alias("known")), "order_id", "left").where(
        F.col("known").isNull() | (F.col("header") > F.col("known"))
    )
    path = _publish(table, "headers", newer.select(*columns), part_ids)
    incoming.unpersist()
    return path


# --- baskets -------------------------------------------------------------------

def merge_baskets(batch_items: DataFrame, table_root: str, part_ids: int = PART_IDS) -> str:
    """Upsert the distinct products of a batch of lines into the basket table.

    ``part_ids`` applies to a new table.
    """
    table = SnapshotTable(batch_items.sparkSession, table_root)
    part_ids = _part_ids(table, part_ids)
    incoming = distinct_baskets(order_items(batch_items)).persist()
    path = _publish(table, "baskets", _grown(_new_products(table, incoming, part_ids)), part_ids)
    incoming.unpersist()
    return path


def _new_products(table: SnapshotTable, incoming: DataFrame, part_ids: int) -> DataFrame:
    """``order_id, added, held`` of the orders to which ``incoming`` adds products."""
    known = table.read_parts("baskets", incoming.schema, _parts(incoming, part_ids))
    return basket_deltas(known, incoming).where(F.size("added") > 0)


def _grown(deltas: DataFrame) -> DataFrame:
    return deltas.select("order_id", F.array_sort(F.concat("held", "added")).alias("products"))


# --- pair counts kept current by merging batches ----------------------------------

def basket_deltas(baskets: DataFrame, incoming: DataFrame) -> DataFrame:
    """``order_id, added, held``: new products of each touched order and those it held.

    ``incoming`` holds ``order_id, products`` of a batch; ``baskets`` the known
    basket of each order.  Only touched orders are read back.
    """
    old = baskets.select("order_id", F.col("products").alias("held"))
    joined = incoming.join(old, "order_id", "left")
    held = F.coalesce(F.col("held"), F.array().cast("array<bigint>"))
    return joined.select(
        "order_id",
        F.array_sort(F.array_except("products", held)).alias("added"),
        held.alias("held"),
    )


def delta_pairs(deltas: DataFrame, keep: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """``keep..., x, y`` pairs an order gains: added x held, and within added."""
    keep = list(keep)
    cross = (
        deltas.select(*keep, "held", F.explode("added").alias("a"))
        .select(*keep, "a", F.explode("held").alias("h"))
        .select(*keep, F.least("a", "h").alias("x"), F.greatest("a", "h").alias("y"))
    )
    within = basket_pairs(deltas.select(*keep, F.col("added").alias("products")), keep=keep, clean=False)
    return cross.unionByName(within)


class PairCountTable:
    """Pair counts plus the basket of every counted order, merged batch by batch.

    A batch only touches its own orders: for each, the products it adds to the
    known basket yield exactly the pairs the order gains.  Those counts are
    stored beside the earlier ones and summed on reading; after
    ``COUNT_BATCHES`` batches they are summed into one.  Untouched orders are
    never recounted, and a batch merged twice adds no product, hence no pair.
    """

    def __init__(self, spark: SparkSession, root: str, part_ids: int = PART_IDS):
        self.spark = spark
        self.table = SnapshotTable(spark, root)
        self.part_ids = _part_ids(self.table, part_ids)

    def counts(self) -> DataFrame:
        """Pair counts so far; none before the first batch."""
        return _summed(self.table.read_parts("counts", COUNTS))

    def newest_pairs(self) -> DataFrame:
        """The pairs whose counts the newest batch with new pairs has raised, perhaps with others."""
        newest = max(self.table.folders("counts"), key=int, default="")
        return self.table.read_parts("counts", COUNTS, {newest}).select("x", "y")

    def baskets(self) -> DataFrame:
        return self.table.read("baskets")

    def merge(self, batch_items: DataFrame) -> str:
        cur = self.table.latest()
        incoming = distinct_baskets(order_items(batch_items)).persist()
        deltas = _new_products(self.table, incoming, self.part_ids).persist()
        try:
            if cur is not None and deltas.isEmpty():
                return cur[1]
            counts, whole = pair_counts(delta_pairs(deltas)), []
            if len(self.table.folders("counts")) >= COUNT_BATCHES:
                counts, whole = _summed(self.counts().unionByName(counts)), ["counts"]
            tables = {
                "baskets": _changed_parts(self.table, "baskets", _grown(deltas), self.part_ids),
                "counts": counts.withColumn("part", F.lit(str(cur[0] + 1 if cur else 1))),
            }
            return self.table.write_parts(tables, {"part_ids": self.part_ids}, whole)
        finally:
            deltas.unpersist()
            incoming.unpersist()


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("x", "y").agg(F.sum("n").cast("bigint").alias("n"))
