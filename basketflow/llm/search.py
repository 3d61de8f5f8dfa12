"""Ranked lexical search: the documents that match each of many queries best.

Documents are reduced to bags, the counts of those terms that the queries use.
Documents with the same bag and the same length measure score alike for every
query, so they form a class that is scored once.  Each task scores its classes and
keeps the best of each query; the winners are expanded to their documents, smallest
``doc_id`` first, of which a ranking needs no more than its length from any class.

Queries are taken in blocks of bounded size, and all documents answer each block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.rows import read_table
from basketflow.session import cut_lineage

TOP = 50
# Query text that goes to the tasks at once.
BLOCK_BYTES = 8 << 20
# Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str) -> list[bytes]:
    """The terms of a text, in order."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _bags(vocabulary):
    """Number of terms of each text, and its bag: pairs of term number and count, by term number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                known = np.array([i for i in map(number.get, found) if i is not None], dtype=np.int32)
                sizes.append(len(found))
                bags.append(np.stack(np.unique(known, return_counts=True), axis=1).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], names=["doc_id", "n", "bag"]
            )

    return run


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of all entries of some bags."""
    sizes = np.array([len(b.as_buffer()) // 8 for b in bags], dtype=np.int64)
    entries = np.frombuffer(b"".join(bags.to_pylist()), dtype="<i4").reshape(-1, 2)
    return np.repeat(np.arange(len(bags)), sizes), entries[:, 0], entries[:, 1]


def _document_counts(size: int):
    """In how many documents each term occurs, summed over a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            row, term, _ = _entries(batch.column("bag"))
            np.add.at(total, term, batch.column("members").to_numpy()[row])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "df"])

    return run


def _score(queries, weight: np.ndarray, top: int):
    """The best classes of a task for each query.

    Classes come by their smallest ``doc_id``, so of equal scores the first ones stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        best = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in asked]
        for batch in batches:
            row, term, times = _entries(batch.column("bag"))
            measure, names = (batch.column(c).to_numpy() for c in ("m", "class"))
            order = np.argsort(term, kind="stable")
            row, term, times = row[order], term[order], times[order].astype(np.int64)
            # Below 2**53, so sums of doubles are exact.
            points = (weight[term] * (1_000_000_000 * times // (1000 * times + 20 * measure[row]))).astype(np.float64)
            ends = np.searchsorted(term, np.arange(len(weight) + 1))
            for q, wanted in enumerate(asked):
                if not len(wanted):
                    continue
                at = np.concatenate([np.arange(ends[t], ends[t + 1]) for t in wanted])
                scores = np.bincount(row[at], points[at], minlength=len(names)).astype(np.int64)
                old, old_names = best[q]
                new = np.flatnonzero(scores > (old[-1] if len(old) == top else 0))
                if len(new):
                    both = np.r_[old, scores[new]]
                    first = np.argsort(-both, kind="stable")[:top]
                    best[q] = both[first], np.r_[old_names, names[new]][first]
        query = np.repeat(np.arange(len(asked)), [len(s) for s, _ in best])
        scores, names = (np.concatenate([b[k] for b in best]) if best else np.empty(0, dtype=np.int64) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, names, scores)], names=["query", "class", "score"])

    return run


def _answer(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """``query`` (the place in ``texts``), ``rank``, ``doc_id`` and ``score`` of the best documents."""
    sc = docs.sparkSession.sparkContext
    asked = [sorted(set(terms(t))) for t in texts]
    number = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = cut_lineage(read.mapInArrow(_bags(sc.broadcast(number)), f"doc_id {id_type}, n long, bag binary").where("n > 0"))
    total, length = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    # The length measure: 50 for no terms, 100 for a text of mean length.
    measure = F.expr(f"50 + (50 * n * {total}L) div {max(length, 1)}L").alias("m")
    rows = rows.where(F.length("bag") > 0).select("doc_id", measure, "bag")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("first")
    classes = rows.groupBy("m", "bag").agg(smallest, F.count(F.lit(1)).alias("members"))
    classes = cut_lineage(classes.withColumn("class", F.monotonically_increasing_id()))
    weight = np.zeros(len(number), dtype=np.int64)
    counts = classes.select("bag", "members").mapInArrow(_document_counts(len(number)), "term long, df long")
    for term, df in counts.groupBy("term").agg(F.sum("df")).collect():  # no more rows than the queries have terms
        weight[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))

    queries = sc.broadcast([np.array([number[t] for t in a], dtype=np.int64) for a in asked])
    scored = classes.sortWithinPartitions("first").select("class", "m", "bag").mapInArrow(
        _score(queries, weight, top), "query long, class long, score long"
    )
    scored = scored.join(classes.select("class", "first"), "class")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first"))
    winners = cut_lineage(scored.withColumn("place", place).where(F.col("place") <= top).select("query", "class", "score"))

    chosen = cut_lineage(classes.join(winners.select("class").distinct(), "class").select("class", "m", "bag"))
    seat = F.row_number().over(Window.partitionBy("class").orderBy(F.asc_nulls_last("doc_id")))
    members = cut_lineage(rows.join(chosen, ["m", "bag"]).select("class", "doc_id").withColumn("seat", seat).where(F.col("seat") <= top))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return winners.join(members, "class").select("query", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of ``docs`` (``doc_id``, ``text``) for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores above
    0 only; equal scores go by ascending ``doc_id``, null last.  A term scores by how
    rare it is, and less with each further occurrence and in longer documents.

    Null texts have no terms and are neither found nor find anything.  Very long
    texts are read whole.  Rows that repeat are ranked one by one, items that repeat
    are answered each.  Other columns are ignored, and no rows on either side give
    none.
    """
    spark = docs.sparkSession
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    results = []
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], f"query long, {schema.split(',')[0]}")
        found = _answer(docs, [r.text for r in asked], top) if asked else None
        if found is not None:
            results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], schema)
    answer = results[0]
    for more in results[1:]:
        answer = answer.unionByName(cut_lineage(more))
    return answer


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark passage best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


BENCHMARK_MATCHES_SQL = """
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM documents
),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM lengths),
measures AS (SELECT doc_id, 100 - 50 + (50 * n * docs) // length AS m FROM lengths, totals),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM benchmark
),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term
),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN measures USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
