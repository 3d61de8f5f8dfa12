"""One current row for each order, from a stream of headers and a stream of order lines.

Either stream may run ahead of the other.  Their rows are brought into one form
and aggregated by order.  All aggregates ignore repeats and order of arrival,
so it makes no difference how the streams interleave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.operators.headers import normalise_status
from basketflow.plans.storage import SnapshotTable
from basketflow.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_PRODUCTS_SCHEMA


def order_status(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, status, store_id, placed_at, n_products, last_loaded_at`` of batch or streaming inputs."""
    header = F.struct("version", normalise_status(F.col("status")).alias("status"), "store_id", "placed_at")
    heads = headers.select("order_id", header.alias("header"))
    rows = heads.unionByName(lines.select("order_id", "product_id", "loaded_at"), allowMissingColumns=True)
    latest = rows.groupBy("order_id").agg(
        F.max("header").alias("header"), F.collect_set("product_id").alias("products"), F.max("loaded_at").alias("last_loaded_at")
    )
    return latest.select(
        "order_id", "header.status", "header.store_id", "header.placed_at",
        F.size("products").cast("long").alias("n_products"), "last_loaded_at",
    )


def start_order_status(
    spark: SparkSession, headers: str, lines: str, table_root: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Keep the table under ``table_root`` current while files arrive in the folders ``headers`` and ``lines``.

    Each micro-batch replaces the rows of the orders it touched.  The
    checkpoint holds progress and what is known of each order.  A batch that is
    replayed after a restart brings the same rows again and changes nothing.
    """
    def arriving(folder, schema):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    table = SnapshotTable(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        if table.latest() is None:
            table.write(changed)
        else:
            table.write(table.read().join(changed, "order_id", "left_anti").unionByName(changed))
        changed.unpersist()

    status = order_status(arriving(headers, ORDER_HEADERS_SCHEMA), arriving(lines, ORDER_PRODUCTS_SCHEMA))
    writer = status.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
