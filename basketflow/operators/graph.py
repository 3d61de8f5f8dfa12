"""The co-purchase graph: components, PageRank and communities.

Vertices are products, edges co-purchased pairs.  Per-vertex tables (labels,
ranks) are bounded by the catalogue.  Where they are small enough to broadcast,
the edge table is read in place every iteration and only per-vertex partial
sums are shuffled.  Each iteration's vertex table
is checkpointed to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import checkpoint_root, cut_lineage

# Ranks that may go to every executor: 16 bytes each, so 32 MB.
MAX_BROADCAST_ROWS = 2_000_000


def undirected_edges(counts: DataFrame, min_count: int = 1) -> DataFrame:
    """``src, dst, w``: both directions of every pair with ``n >= min_count``."""
    kept = counts.where(F.col("n") >= F.lit(min_count))
    both = F.array(
        F.struct(F.col("x").alias("src"), F.col("y").alias("dst")),
        F.struct(F.col("y").alias("src"), F.col("x").alias("dst")),
    )
    return kept.select(F.explode(both).alias("e"), F.col("n").alias("w")).select("e.src", "e.dst", "w")


def component_labels(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node, component``: the smallest node reachable from each node that has a link.

    Links are undirected; repeats, self-links and links with a null end do not
    matter.  Alternates two steps until nothing changes: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours.  Chains
    shorten geometrically, so a path of thousands of nodes takes about a dozen
    rounds, and every round keeps at most as many links as there were.
    """
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
        both = edges.select(
            F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")
        ).select("e.u", "e.v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = cut_lineage(large)
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(smallest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
        )
        edges = cut_lineage(small)
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``product_id, component_id, component_size``; the id is the smallest member."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("product_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"),
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_iterations: int = 300,
    block: int = 10,
) -> DataFrame:
    """``product_id, rank_score``: weighted PageRank over vertices with an edge.

    Transition weights are ``w / W(src)``; every vertex has an out-edge, so no
    rank mass is lost and the scores sum to 1.  Iterations run in blocks of
    ``block`` steps at most, planned as one job and checkpointed once per block.
    How far the ranks have settled tells how many steps the next block needs.  The
    loop stops when the largest relative change over the block's last step is
    below ``tolerance`` (the remaining error is then within a few times that).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = cut_lineage(edges.select("src", "dst", "w"))
    out_weight = cut_lineage(edges.groupBy("src").agg(F.sum("w").alias("total_w")))
    e = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p"))
    )
    vertices = out_weight.select(F.col("src").alias("v"))
    nv = vertices.count()
    small = nv <= MAX_BROADCAST_ROWS
    base = (1.0 - damping) / nv

    def step(ranks: DataFrame) -> DataFrame:
        rk = F.broadcast(ranks) if small else ranks
        contrib = e.join(rk.select(F.col("v").alias("src"), "r"), "src").groupBy("dst").agg(
            F.sum(F.col("r") * F.col("p")).alias("s")
        )
        return vertices.join(contrib.withColumnRenamed("dst", "v"), "v", "left").select(
            "v", (F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("r")
        )

    ranks = vertices.select("v", F.lit(1.0 / nv).alias("r"))
    done, steps = 0, block
    while done < max_iterations:
        cur = ranks
        for _ in range(steps - 1):
            cur = step(cur)
        prev = cur
        new = cut_lineage(step(prev).join(prev.withColumnRenamed("r", "old"), "v"))
        done += steps
        change = new.agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("old")).alias("d")).collect()[0]["d"]
        ranks = new.select("v", "r")
        if change is None or change < tolerance:
            break
        if change < 1:  # it shrinks by about the same factor in each step
            steps = min(block, math.ceil(done * math.log(tolerance) / math.log(change)) - done + 1)
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} iterations")
    return ranks.select(F.col("v").alias("product_id"), F.col("r").alias("rank_score"))


def label_propagation(edges: DataFrame, max_iterations: int = 20) -> DataFrame:
    """``product_id, community_id, community_size`` by weighted label propagation.

    Each vertex adopts the label carrying the largest total edge weight among
    its neighbours (ties to the smallest label), until no label changes or
    ``max_iterations`` is reached.  Weights should already discount hubs
    (for example cosine similarity), or a product in every basket pulls all
    products into one community.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = cut_lineage(edges.select("src", "dst", "w"))
    labels = cut_lineage(e.select(F.col("src").alias("v")).distinct().select("v", F.col("v").alias("label")))
    for _ in range(max_iterations):
        votes = (
            e.join(labels.select(F.col("v").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy("src", "nl")
            .agg(F.sum("w").alias("score"))
        )
        best = votes.groupBy("src").agg(F.max(F.struct("score", (-F.col("nl")).alias("neg"))).alias("b"))
        new = cut_lineage(
            labels.join(best.withColumnRenamed("src", "v"), "v", "left").select(
                "v", F.coalesce(-F.col("b.neg"), F.col("label")).alias("label")
            )
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("product_id"),
        F.col("label").alias("community_id"),
        F.col("community_size").cast("bigint").alias("community_size"),
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """``product_id, core_number, n_partners``: the largest k whose k-core holds each vertex.

    Starts from the number of partners.  A vertex then takes the largest ``h`` for
    which ``h`` partners have at least ``h`` themselves, until no number changes;
    that is its core number.  After the first round only vertices are looked at for
    which a partner's number fell below their own.  Partners are first counted by
    their number, so a vertex with very many of them is spread over tasks.
    """
    edges = cut_lineage(edges.select("src", "dst"))
    partners = cut_lineage(edges.groupBy("src").agg(F.count(F.lit(1)).alias("n_partners")))
    cores = partners.select(F.col("src").alias("v"), F.col("n_partners").alias("core"))
    open_edges = edges
    while True:
        values = open_edges.join(cores.select(F.col("v").alias("dst"), "core"), "dst").groupBy("src", "core").agg(F.count(F.lit(1)).alias("n"))
        as_high = F.sum("n").over(Window.partitionBy("src").orderBy(F.desc("core")))
        highest = values.select("src", F.least("core", as_high).alias("h")).groupBy(F.col("src").alias("v")).agg(F.max("h").alias("h"))
        fallen = cut_lineage(highest.join(cores, "v").where("h < core"))
        if fallen.isEmpty():
            break
        cores = cut_lineage(cores.join(fallen.select("v", "h"), "v", "left").select("v", F.coalesce("h", "core").alias("core")))
        lost = edges.join(fallen.select(F.col("v").alias("dst"), "h", F.col("core").alias("old")), "dst")
        lost = lost.join(cores.withColumnRenamed("v", "src"), "src").where("h < core and core <= old")
        open_edges = edges.join(cut_lineage(lost.select("src").distinct()), "src", "left_semi")
    return cores.join(partners, F.col("v") == F.col("src")).select(
        F.col("v").alias("product_id"), F.col("core").cast("int").alias("core_number"), "n_partners"
    )
