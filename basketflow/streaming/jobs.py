"""Structured Streaming jobs: pair counts, a live top list, windowed counts, text ingest.

Every job reads arriving files with a checkpointed file source and writes
through ``foreachBatch``.  Spark's checkpoint holds source progress and state.
Pair counts are merged into a table in which a repeated batch changes nothing;
the other jobs write :class:`~basketflow.plans.storage.AppendLog` folders keyed
by the batch id, where a replayed batch finds its id committed.  So no line
counts twice after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from basketflow.operators.headers import order_context
from basketflow.operators.pairs import co_purchase_counts, top_pairs
from basketflow.operators.parsing import bad_lines, check_lines, good_lines
from basketflow.plans.merges import PairCountTable
from basketflow.plans.storage import AppendLog, SnapshotTable
from basketflow.sources.tables import ORDER_PRODUCTS_SCHEMA

# Text that one micro-batch takes in; it holds at least one file.
TEXT_BATCH_BYTES = 256 * 1024 * 1024
# Keeps state in local files of the executors, with little of it in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows would look each one up once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
WINDOW_LINE_SCHEMA = StructType(
    [StructField("window_start", TimestampType()), StructField("order_id", LongType()), StructField("product_id", LongType())]
)
WINDOW_COUNT_SCHEMA = StructType(
    [StructField("window_start", TimestampType()), *(StructField(c, LongType()) for c in ("x", "y", "n"))]
)
GOOD_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
    ]
)


def read_line_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Order-line Parquet files arriving in ``source``, as a stream of typed rows."""
    return (
        spark.readStream.schema(ORDER_PRODUCTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _materialised(fn):
    """Run the micro-batch plan once over every partition before ``fn`` sees it.

    Stateful operators commit their state only when all their partitions have
    run; the sinks may skip a batch they already committed, so the batch is
    evaluated (and cached for ``fn``) first either way.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        cached.write.format("noop").mode("overwrite").save()
        try:
            fn(cached, batch_id)
        finally:
            cached.unpersist()

    return run


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(_materialised(fn)).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk; the session's own settings come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# --- pair counts ---------------------------------------------------------------

def _new_products(stream: DataFrame) -> DataFrame:
    """Each product of an order once, in the micro-batch that brings it first."""
    lines = stream.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return lines.select("order_id", "product_id").dropDuplicates(["order_id", "product_id"])


def _start_merging(
    spark: SparkSession, source: str, fn, checkpoint: str, files_per_batch: int, available_now: bool
) -> StreamingQuery:
    """Hand the new products of each micro-batch to ``fn``.

    The products seen are kept for the life of the query, since a line of any
    order may still arrive; so they are held on disk.
    """
    with _state_on_disk(spark):
        return _start(_new_products(read_line_stream(spark, source, files_per_batch)), fn, checkpoint, available_now)


def start_pair_counts(
    spark: SparkSession, source: str, table_root: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Keep pair counts current while order-line files arrive.

    Each micro-batch is merged into the :class:`~basketflow.plans.merges.PairCountTable`
    under ``table_root``.  A batch replayed after a restart adds no product to
    any order there, so it changes nothing.
    """
    table = PairCountTable(spark, table_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    return _start_merging(spark, source, write, checkpoint, files_per_batch, available_now)


def current_pair_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Pair counts so far."""
    return PairCountTable(spark, table_root).counts()


def start_top_pairs(
    spark: SparkSession, source: str, table_root: str, top_root: str, checkpoint: str,
    k: int = 5, files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Pair counts as in :func:`start_pair_counts`, plus a top-``k`` list after every batch.

    Counts only grow, so the new top list lies within the previous list and
    the pairs this batch touched; only those candidates are totalled and ranked.
    """
    table = PairCountTable(spark, table_root)
    top_table = SnapshotTable(spark, top_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)
        if top_table.latest() is None or top_table.meta().get("batch_id", -1) < batch_id:
            candidates = table.newest_pairs()
            if top_table.latest() is not None:
                candidates = candidates.unionByName(top_table.read().select("x", "y"))
            totals = table.counts().join(candidates, ["x", "y"], "left_semi")
            ranked = top_pairs(totals, k).select(F.col("rank").cast("int").alias("rank"), "x", "y", "n")
            top_table.write(ranked, {"batch_id": batch_id})

    return _start_merging(spark, source, write, checkpoint, files_per_batch, available_now)


# --- windowed pair counts ------------------------------------------------------------

def start_windowed_pair_counts(
    spark: SparkSession, source: str, headers: DataFrame, line_root: str, out_root: str,
    checkpoint: str, lateness_hours: int = 48, files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Pair counts per UTC day of order placement, emitted once each day closes.

    A line counts only if it loaded before its day's end plus ``lateness``; the
    rule is applied per row, so the counts do not depend on batch boundaries.
    Repeats within the lateness are dropped by the stream's state, and each
    micro-batch keeps its lines under ``line_root``.  A day closes when the
    stream has reached its end plus the lateness; its baskets are then put
    together from those lines and counted once into ``out_root``.
    """
    ctx = order_context(headers).select("order_id", "window_start")
    lateness = f"{int(lateness_hours)} hours"
    lines = (
        read_line_stream(spark, source, files_per_batch)
        .where(F.col("order_id").isNotNull())
        .withWatermark("loaded_at", lateness)
    )
    closes = F.col("window_start") + F.expr(f"INTERVAL {24 + int(lateness_hours)} HOURS")
    # Lines that do not count still show how far the stream has come.
    counted = F.when(F.col("loaded_at") < closes, F.col("product_id"))
    tagged = lines.join(ctx, "order_id").select("window_start", "order_id", counted.alias("product_id"), "loaded_at")
    new = tagged.dropDuplicatesWithinWatermark(["window_start", "order_id", "product_id"])
    line_log = AppendLog(spark, line_root)
    progress = WindowProgress.load(spark, line_root, out_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("product_id").isNotNull())
        seen = batch.agg(F.max("loaded_at").alias("m")).collect()[0]["m"]
        days = [r["window_start"] for r in kept.select("window_start").distinct().collect()]
        meta = {
            "max_loaded_at": seen.isoformat() if seen else None,
            "windows": sorted(d.isoformat() for d in days),
        }
        line_log.append(batch_id, kept.select(*WINDOW_LINE_SCHEMA.names), meta)
        progress.observe(batch_id, meta)
        progress.emit(spark, line_root, out_root, lateness_hours)

    return _start(new, write, checkpoint, available_now)


class WindowProgress:
    """How far a windowed stream has read, which days it saw in which batches and which it emitted.

    Loaded once from the logs' metadata when a query starts (so a restart
    resumes where the last run stopped) and then kept up to date per batch,
    so deciding which days closed costs no file reads.
    """

    def __init__(self):
        self.horizon = None
        self.days: dict[str, set[int]] = {}
        self.emitted: set[str] = set()

    @classmethod
    def load(cls, spark: SparkSession, line_root: str, out_root: str) -> "WindowProgress":
        found = cls()
        for batch_id, meta in AppendLog(spark, line_root).meta().items():
            found.observe(batch_id, meta)
        found.emitted = {w for m in AppendLog(spark, out_root).meta().values() for w in m.get("windows", [])}
        return found

    def observe(self, batch_id: int, meta: dict) -> None:
        import datetime as dt

        if meta.get("max_loaded_at"):
            t = dt.datetime.fromisoformat(meta["max_loaded_at"])
            self.horizon = t if self.horizon is None or _aware(t) > _aware(self.horizon) else self.horizon
        for day in meta.get("windows", []):
            self.days.setdefault(day, set()).add(batch_id)

    def ready(self, lateness_hours: int, flush: bool = False) -> list[str]:
        import datetime as dt

        span = dt.timedelta(hours=24 + lateness_hours)
        return sorted(
            d for d in self.days.keys() - self.emitted
            if flush or (self.horizon is not None and _aware(dt.datetime.fromisoformat(d)) + span <= _aware(self.horizon))
        )

    def emit(
        self, spark: SparkSession, line_root: str, out_root: str, lateness_hours: int, flush: bool = False
    ) -> None:
        """Write the counts of every closed day not yet emitted (all days with ``flush``)."""
        import datetime as dt

        ready = self.ready(lateness_hours, flush)
        if not ready:
            return
        stamps_ready = [dt.datetime.fromisoformat(d) for d in ready]
        batches = set().union(*(self.days[d] for d in ready))
        lines = AppendLog(spark, line_root).read(WINDOW_LINE_SCHEMA, batches).where(F.col("window_start").isin(stamps_ready))
        out = co_purchase_counts(lines, by=["window_start"])
        out_log = AppendLog(spark, out_root)
        committed = out_log.committed()
        out_log.append((max(committed) + 1) if committed else 0, out, {"windows": ready})
        self.emitted.update(ready)


def close_windows(
    spark: SparkSession, line_root: str, out_root: str, lateness_hours: int = 48, flush: bool = False,
) -> None:
    """Emit the counts of every day that has closed and was not emitted yet.

    With ``flush`` every remaining day is closed (the source is complete).
    Only batches with lines of the closing days are read.
    """
    WindowProgress.load(spark, line_root, out_root).emit(spark, line_root, out_root, lateness_hours, flush)


def _aware(t):
    import datetime as dt

    return t if t.tzinfo is not None else t.replace(tzinfo=dt.timezone.utc)


def emitted_window_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """All window counts emitted so far."""
    return AppendLog(spark, out_root).read(WINDOW_COUNT_SCHEMA)


# --- text ingest ---------------------------------------------------------------

def read_text_file_stream(spark: SparkSession, landing: str, bytes_per_batch: int = TEXT_BATCH_BYTES) -> DataFrame:
    """Arriving text files as ``file_name, line_no, value`` rows.

    Each file is read whole so its lines can be numbered; a file is one
    export, and its numbering needs the file in order.  Files that wait
    together are taken together, up to ``bytes_per_batch``, so a backlog of
    many small exports needs few micro-batches.
    """
    # Spark gives names as part of an address; a plus sign stands for itself there.
    coded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(landing)
        .select(F.url_decode(coded).alias("file_name"), "value")
    )
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = files.select(
        "file_name",
        F.when(F.col("value") == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, "\n", -1))
        .alias("_lines"),
    )
    return lines.select("file_name", F.posexplode("_lines").alias("_pos", "value")).select(
        "file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value"
    )


def start_text_ingest(
    spark: SparkSession, landing: str, good_root: str, bad_root: str, checkpoint: str,
    bytes_per_batch: int = TEXT_BATCH_BYTES, available_now: bool = True,
) -> StreamingQuery:
    """Append good lines of arriving files to a typed log and bad ones to a quarantine log."""
    good_log = AppendLog(spark, good_root)
    bad_log = AppendLog(spark, bad_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_lines(batch).persist()
        good_log.append(batch_id, good_lines(checked))
        bad_log.append(batch_id, bad_lines(checked))
        checked.unpersist()

    return _start(read_text_file_stream(spark, landing, bytes_per_batch), write, checkpoint, available_now)


def ingested_lines(spark: SparkSession, good_root: str) -> DataFrame:
    """Typed good lines ingested so far."""
    return AppendLog(spark, good_root).read(GOOD_LINE_SCHEMA)
