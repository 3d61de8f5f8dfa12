"""Exact duplicates by sorting documents on their content.

Texts are equal when they are identical without their white space.  Rows are
range-partitioned by content at sampled split points and sorted, so equal texts
become neighbours, and each row is compared in full with the one before it.  A
group of copies of any size may run over several partitions: the sort carries
the document id as its last key, and the runs that meet at a partition's edge
are put together afterwards.  That takes one small row for each partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.rows import SPACES, keep_rows, read_table, text_key, text_of
from basketflow.session import cut_lineage

# Row numbers of a partition fit below its number in a 64-bit seat.
SEAT_BITS = 40


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every row the seat and the id of the first row of its run of equal texts."""
    seat = TaskContext.get().partitionId() << SEAT_BITS
    last = head = head_id = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        content, ids = batch.column("content"), batch.column("doc_id")
        new = np.ones(n, dtype=bool)
        new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or content[0].as_py() != last
        at = np.maximum.accumulate(np.where(new, np.arange(n), -1))
        heads = np.where(at >= 0, seat + at, -1 if head is None else head)
        head_ids = ids.take(pa.array(np.maximum(at, 0)))
        if not new[0]:
            first = pa.array([head_id], ids.type).take(pa.array(np.zeros(n, dtype=np.int64)))
            head_ids = pc.if_else(pa.array(at < 0), first, head_ids)
        seats = np.arange(seat, seat + n)
        yield pa.RecordBatch.from_arrays(
            [ids, batch.column("text_key"), batch.column("digest"), pa.array(seats), pa.array(heads), head_ids],
            names=["doc_id", "text_key", "digest", "seat", "head", "keep_id"],
        )
        seat += n
        last, head, head_id = content[n - 1].as_py(), int(heads[-1]), head_ids[n - 1].as_py()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), with the row that stays of its group.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, text_key``.  The
    row with the longest original text stays, then the one with the smallest
    ``doc_id``; a null id comes last.  Null texts count as empty, and all texts
    without a visible character form one group.  Exactly one row of a group has
    ``kept`` true, also where rows repeat an id.  No rows give no rows.
    """
    content = F.translate(text_of(), SPACES, "")
    keyed = docs.select(
        "doc_id",
        content.alias("content"),
        text_key().alias("text_key"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.length(text_of()).alias("length"),
    )
    order = [
        F.substring("content", 1, 32), F.col("digest"), F.desc("length"), F.asc_nulls_last("doc_id"), F.col("text_key"),
    ]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = cut_lineage(
        ranged.mapInArrow(
            _runs, f"doc_id {id_type}, text_key long, digest binary, seat long, head long, keep_id {id_type}"
        )
    )
    # The first run of a partition may go on from an earlier one: one row for each partition.
    edge = F.shiftleft(F.shiftright("seat", SEAT_BITS), SEAT_BITS)
    first = runs.where(F.col("seat") == edge).select("digest", "head", "keep_id")
    start = runs.where(F.col("seat") == F.col("head")).join(F.broadcast(first.select("digest").distinct()), "digest")
    joined = start.groupBy("digest").agg(F.min(F.struct("head", "keep_id")).alias("whole"))
    stitched = (
        runs.join(F.broadcast(joined), "digest", "left")
        .withColumn("group", F.coalesce("whole.head", "head"))
        .withColumn("keep_id", F.when(F.col("whole").isNotNull(), F.col("whole.keep_id")).otherwise(F.col("keep_id")))
    )
    sizes = stitched.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stitched.join(sizes, "group", "left").select(
        "doc_id",
        "keep_id",
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("seat") == F.col("group")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts."""
    return keep_rows(docs, exact_duplicates(docs).where("kept").select("doc_id", "text_key"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, root, "documents")).drop("text_key")


DOCUMENT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, coalesce(text, '') AS text,
         regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g') AS content
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id NULLS LAST) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM t
"""
