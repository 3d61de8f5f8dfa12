"""Mix sources to target weights, with weights that change over the training run.

Every source has a weight schedule.  Its integral over the run is the source's
share of the words, and its cumulative integral says how many words of the
source training has asked for at any moment.  Documents of a source stand in a
fixed random order; the running sum of their words, put through the inverse of
that demand, gives each document its position in training.  Sorting by position
yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.rows import WORD, read_table, text_of
from basketflow.session import cut_lineage

# Mean weights of the sources in the order of their names, repeated as needed.
WEIGHTS = (3.0, 1.0, 2.0)
# How far each source's weight rises (or falls) from its mean until the end of
# the run, as a share of the mean; it starts as far on the other side.
DRIFTS = (-0.5, 0.5, 0.0)
# Words of the mix as a share of all words, and most passes over a source.
TOTAL, PASSES = 1.5, 2
# Running sums are taken in this many slices of each source, or of the whole mix, at once.
SLICES = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS,
    total: float = TOTAL, passes: int = PASSES,
) -> DataFrame:
    """``source, source_size, target, drift`` from one row per source (``source, source_size``).

    Targets follow the weights, stop at ``passes`` times the source's size, and
    what is cut off there goes to the other sources by weight.  A target is
    thus ``min(limit, level * weight)`` with one level for all: sources are
    ordered by the level at which they reach their limit, and those that reach
    it before the mix is full are capped.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1

    def cycle(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))

    ranked = sizes.select("source", "source_size", cycle(weights).alias("weight"), cycle(drifts).alias("drift"))
    limit = (F.col("source_size") * passes).cast("double")
    up_to = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    words = F.sum("source_size").over(whole) * F.lit(float(total))
    filled = F.sum(limit).over(up_to) + limit / F.col("weight") * (F.sum("weight").over(whole) - F.sum("weight").over(up_to))
    capped = ranked.withColumn("words", words).withColumn("capped", filled <= words).withColumn("limit", limit)
    level = (F.col("words") - F.sum(F.when(F.col("capped"), F.col("limit")).otherwise(0.0)).over(whole)) / F.sum(
        F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))
    ).over(whole)
    target = F.when(F.col("capped"), F.col("limit")).otherwise(F.least("limit", level * F.col("weight")))
    return capped.select("source", "source_size", target.alias("target"), "drift")


def demand_moment(share: Column, drift: Column) -> Column:
    """When, between 0 and 1, a source has supplied ``share`` of its words.

    Its weight runs from ``1 - drift`` to ``1 + drift`` times the mean, so the
    share asked for by moment ``t`` is ``(1 - drift) t + drift t^2``.
    """
    start = 1 - drift
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / (start + F.sqrt(start * start + 4 * drift * share)))


def supplied_share(moment: Column, drift: Column) -> Column:
    """The share of its words that a source, or the whole mix, has supplied by ``moment``."""
    return (1 - drift) * moment + drift * moment * moment


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS,
    total: float = TOTAL, passes: int = PASSES, carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source``) with what the mix takes from it.

    Returns ``row`` (the columns to ``carry``), ``size`` in words, ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``uses``: for each pass
    that takes the document, ``position``, the share of the mix that training
    has read by then, and ``words``, the leading words taken.  That is all of
    them, except for the document at which its source reaches the target.  The
    order within a source depends on ids and texts alone, so reruns agree.  A null source is a source of its own;
    null and empty texts have no words and no uses.
    """
    sized = docs.select(
        F.struct(*[F.col(c) for c in carry]).alias("row"),
        "source",
        F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"),
    ).withColumn("slice", F.pmod(F.shiftright("draw", 32), F.lit(SLICES)))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    every = Window.partitionBy()
    targets = source_targets(sources, weights, drifts, total, passes).withColumn(
        "mix_drift", F.sum(F.col("target") * F.col("drift")).over(every) / F.sum("target").over(every)
    )
    plan = slices.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.struct("s.source", "s.slice").alias("key"), "before", "source_size", "target", "drift", "mix_drift"
    )
    placed = sized.withColumn("key", F.struct("source", "slice")).join(plan, "key")
    here = Window.partitionBy("key").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(here), F.lit(0))

    def use(turn: Column) -> Column:
        at = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - at))
        share = (at + words / 2) / F.col("target")
        moment = demand_moment(share, F.col("drift"))
        return F.struct(supplied_share(moment, F.col("mix_drift")).alias("position"), words.alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), use), lambda u: u["words"] > 0)
    return placed.withColumn("start", start).withColumn("uses", uses).select(
        "row", "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"]).alias("taken"),
        "uses",
    )


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: a row for each use of a document, sorted by its position in training.

    Columns of ``docs`` come first, then ``mix_position`` between 0 and 1 and
    ``mix_words``, the leading words of the text to train on.  Columns of these
    names in ``docs`` are replaced.
    """
    used = mix(docs, carry=docs.columns, **settings).select("row", F.explode("uses").alias("use"))
    rows = used.select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("mix_position", "mix_words")],
        F.col("use.position").alias("mix_position"),
        F.col("use.words").alias("mix_words"),
    )
    return rows.orderBy("mix_position", "doc_id")


def with_places(found: DataFrame) -> DataFrame:
    """The result of :func:`mix` with the ``place`` of each use, counted from 1 in the training order.

    Uses are sorted by position within slices of the mix, which hold about
    equally many words, and each slice goes on from the count of those before it.
    """
    rows = cut_lineage(found.withColumn("id", F.monotonically_increasing_id()))
    uses = rows.select("id", F.col("row.doc_id").alias("doc_id"), F.explode("uses").alias("use")).withColumn(
        "slice", F.floor(F.col("use.position") * SLICES)
    )
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = uses.groupBy("slice").agg(F.count("*").alias("n")).select(
        "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    here = Window.partitionBy("slice").orderBy("use.position", "doc_id", "id")
    place = F.col("before") + F.row_number().over(here)
    placed = uses.join(slices, "slice").select("id", F.struct("use.position", "use.words", place.alias("place")).alias("use"))
    sorted_uses = placed.groupBy("id").agg(F.array_sort(F.collect_list("use")).alias("placed"))
    none = F.array().cast(sorted_uses.schema["placed"].dataType)
    joined = rows.join(sorted_uses, "id", "left").withColumn("uses", F.coalesce("placed", none))
    return joined.select(*found.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix of all documents takes from each, and where in the training order."""
    found = with_places(mix(read_table(spark, root, "documents")))
    return found.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken", "uses")
