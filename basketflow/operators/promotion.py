"""Reports for promotion: lift over department popularity, bundles, and a test of recommendations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.time import utc_date
from basketflow.operators.baskets import basket_product_counts
from basketflow.operators.headers import current_headers
from basketflow.operators.pairs import basket_pairs, pair_counts
from basketflow.operators.scoring import top_partners
from basketflow.session import cut_lineage

# Pairs of the ranking that are gone through at once when bundles are chosen.
BLOCK_PAIRS = 1_000_000


def lift_report(items: DataFrame, products: DataFrame, departments: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` strongest partners of each product, with their lift overall and within its department.

    ``department_lift`` compares the share of the product's orders that hold
    the partner with the same share among all orders that hold anything of the
    product's department other than the partner.
    """
    known = products.select("product_id", "department_id")
    held = F.collect_list(F.struct("product_id", "department_id"))
    baskets = items.distinct().join(known, "product_id", "left").groupBy("order_id").agg(held.alias("held"))
    ids = baskets.select("order_id", F.array_sort("held.product_id").alias("products"))
    counts = basket_product_counts(ids)
    partners = top_partners(pair_counts(basket_pairs(ids, clean=False)), k)

    named = F.filter(F.array_distinct("held.department_id"), lambda d: d.isNotNull())
    sizes = F.transform(named, lambda d: F.struct(
        d.alias("id"), F.size(F.filter("held", lambda h: h["department_id"] == d)).alias("size")
    ))
    by_department = baskets.select("held", F.explode(sizes).alias("d"))
    in_department = by_department.groupBy(F.col("d.id").alias("department_id")).agg(F.count(F.lit(1)).alias("dept_orders"))
    # Orders with a product together with something else of a department.
    beside = by_department.select("d", F.explode("held").alias("h")).where(
        (F.col("d.size") > 1) | ~F.col("h.department_id").eqNullSafe(F.col("d.id"))
    ).groupBy(F.col("d.id").alias("department_id"), F.col("h.product_id").alias("partner_id")).agg(
        F.count(F.lit(1)).alias("beside")
    )
    of_partner = counts.select(F.col("product_id").alias("partner_id"), F.col("n_orders").alias("partner_orders")).join(
        known.select(F.col("product_id").alias("partner_id"), F.col("department_id").alias("partner_department")), "partner_id", "left"
    )
    total = ids.agg(F.count(F.lit(1)).alias("total"))
    # Orders whose only product of the department is the partner don't count.
    alone = F.when(F.col("partner_department") == F.col("department_id"), F.col("partner_orders") - F.col("beside")).otherwise(0)
    share = F.col("beside") / (F.col("dept_orders") - alone)
    return (
        partners.join(counts, "product_id").join(of_partner, "partner_id").join(known, "product_id", "left")
        .join(in_department, "department_id", "left").join(beside, ["department_id", "partner_id"], "left")
        .join(departments, "department_id", "left").join(F.broadcast(total))
        .select(
            "product_id", "department", "rank", "partner_id", "n",
            (F.col("n") * F.col("total") / (F.col("n_orders").cast("double") * F.col("partner_orders"))).alias("lift"),
            (F.col("n") / F.col("n_orders") / share).alias("department_lift"),
        )
    )


def _disjoint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go down the ranking and keep each pair whose products are both still free."""
    taken: set[int] = set()
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
            keep.append(x not in taken and y not in taken)
            if keep[-1]:
                taken |= {x, y}
        yield batch.filter(pa.array(keep, pa.bool_()))


def bundle_plan(counts: DataFrame, min_count: int = 2, block: int = BLOCK_PAIRS) -> DataFrame:
    """Pairs ``x, y, n`` chosen from the strongest down, so that no product is in two of them.

    A choice depends on all stronger ones.  So the ranking is gone through in
    blocks of bounded size, and after each block the pairs of products that are
    taken are dropped from all that remain.  Popular products go first and take
    most pairs with them, so few blocks are needed.
    """
    left = cut_lineage(counts.where(F.col("n") >= min_count).select("x", "y", "n"))
    plan = left.limit(0)
    while not left.isEmpty():
        top = left.orderBy(F.desc("n"), "x", "y").limit(block)
        chosen = cut_lineage(top.mapInArrow(_disjoint, left.schema))
        plan = plan.union(chosen)
        taken = chosen.select(F.explode(F.array("x", "y")).alias("taken"))
        for side in ("x", "y"):
            left = left.join(taken, F.col(side) == F.col("taken"), "left_anti")
        left = cut_lineage(left)
    return plan


def recommendation_backtest(lines: DataFrame, headers: DataFrame, split: Column, partners: int = 10, shown: int = 3) -> DataFrame:
    """How often recommendations name the product added last, for each month of orders placed from ``split`` on.

    Returns ``month, n_tested, n_hits, n_popular_hits``.  Earlier orders give
    the partners of each product and its popularity.  Each later order hides
    its last product; the others propose their top ``partners``, ranked by the
    sum of their pair counts.  The ranking by popularity covers the catalogue,
    which one task can sort.
    """
    carts = lines.where(F.col("product_id").isNotNull()).groupBy("order_id", "product_id").agg(F.max("add_to_cart_order").alias("place"))
    baskets = carts.groupBy("order_id").agg(F.collect_list(F.struct("place", "product_id")).alias("cart")).join(
        current_headers(headers).select("order_id", "placed_at"), "order_id"
    )
    earlier = baskets.where(F.col("placed_at") < split).select("order_id", F.array_sort("cart.product_id").alias("products"))
    popular = basket_product_counts(earlier).select(
        "product_id", F.row_number().over(Window.orderBy(F.desc("n_orders"), "product_id")).alias("popularity")
    )
    top = top_partners(pair_counts(basket_pairs(earlier, clean=False)), partners).groupBy("product_id").agg(
        F.collect_list(F.struct(F.col("partner_id").alias("q"), "n")).alias("partners")
    )
    learned = cut_lineage(popular.join(top, "product_id", "left"))

    last = F.array_max(F.filter("cart", lambda c: c["place"].isNotNull()))["product_id"]
    tested = baskets.where((F.col("placed_at") >= split) & (F.size("cart") >= 2)).select(
        "order_id", F.trunc(utc_date(F.col("placed_at")), "month").alias("month"), last.alias("hidden"), "cart.product_id"
    ).where("hidden is not null")
    tested = tested.join(learned.select(F.col("product_id").alias("hidden"), F.col("popularity").alias("hidden_popularity")), "hidden", "left")
    order = ["order_id", "month", "hidden", "hidden_popularity"]
    shown_products = tested.select(*order, F.explode("product_id").alias("product_id")).where("product_id != hidden")
    # A product of the basket proposes its partners, and itself without a count: those are no candidates.
    itself = F.array(F.struct(F.col("product_id").alias("q"), F.lit(None).cast("long").alias("n")))
    proposals = shown_products.join(learned, "product_id", "left").select(
        *order, "product_id", "popularity", F.explode(F.concat(F.coalesce("partners", F.array().cast("array<struct<q:bigint,n:bigint>>")), itself)).alias("p")
    )
    candidates = proposals.groupBy(*order, "p.q").agg(
        F.sum("p.n").alias("score"),
        F.max(F.col("p.n").isNull()).alias("held"),
        F.max(F.when(F.col("p.n").isNull(), F.col("popularity"))).alias("popularity"),
    )
    rank = F.row_number().over(Window.partitionBy("order_id").orderBy("held", F.desc("score"), "q"))
    hit = ~F.col("held") & (F.col("q") == F.col("hidden")) & (F.col("rank") <= shown)
    ahead = F.count_if(F.col("held") & (F.col("popularity") < F.col("hidden_popularity")))
    results = candidates.withColumn("rank", rank).groupBy(*order).agg(
        F.max(hit).alias("hit"), (F.col("hidden_popularity") - ahead <= shown).alias("popular_hit")
    )
    return results.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_tested"), F.count_if("hit").alias("n_hits"), F.count_if("popular_hit").alias("n_popular_hits")
    )
