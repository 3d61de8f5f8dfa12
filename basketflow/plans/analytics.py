"""Batch reports over the grocery tables, one function per report.

Each function takes a session and the folder (or URI) holding the tables as
``<name>.parquet`` and returns a lazy DataFrame; nothing is collected except
single scalars such as the number of orders.  The ``*_SQL`` constants state
the same results in plain SQL over the same tables, for cross-checking with an
independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import baskets as B
from basketflow.operators import pairs as P
from basketflow.operators import quality as Q
from basketflow.operators import scoring as S
from basketflow.operators.formatting import format_counts as _format_counts
from basketflow.operators.formatting import format_top as _format_top
from basketflow.operators.headers import current_headers, with_order_context
from basketflow.sources.tables import Tables

# Shared SQL prefix: non-null lines, distinct (order, product), pair
# occurrences by self-join and their counts.
PAIR_SQL_PREFIX = """
WITH items AS (SELECT order_id, product_id FROM order_products WHERE product_id IS NOT NULL),
uniq AS (SELECT DISTINCT order_id, product_id FROM items),
pairs AS (SELECT a.order_id, a.product_id AS x, b.product_id AS y
          FROM uniq a JOIN uniq b ON a.order_id = b.order_id AND a.product_id < b.product_id),
counts AS (SELECT x, y, COUNT(*) AS n FROM pairs GROUP BY x, y)
"""

# Current header per order (highest version), status normalised.
HEADER_SQL_PREFIX = """
cur AS (
  SELECT order_id, h.version AS version,
         CASE WHEN lower(trim(h.status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(h.status)) END AS status,
         h.shopper_id AS shopper_id, h.store_id AS store_id, h.placed_at AS placed_at, h.updated_at AS updated_at
  FROM (SELECT order_id, arg_max(order_headers, version) AS h FROM order_headers GROUP BY order_id)
)
"""


def _items(spark: SparkSession, root: str) -> DataFrame:
    return B.order_items(Tables(spark, root).order_products())


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return P.co_purchase_counts(_items(spark, root))


# --- baskets ---------------------------------------------------------------

GROUP_BASKETS_SQL = """
SELECT order_id, list_sort(list(product_id)) AS products
FROM order_products WHERE product_id IS NOT NULL GROUP BY order_id
"""


def group_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each order's product lines as one ascending list, repeats kept."""
    return B.group_baskets(_items(spark, root))


DISTINCT_BASKETS_SQL = """
SELECT order_id, list_sort(list(DISTINCT product_id)) AS products
FROM order_products WHERE product_id IS NOT NULL GROUP BY order_id
"""


def distinct_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each order's distinct products, ascending."""
    return B.distinct_baskets(_items(spark, root))


BASKET_PAIRS_SQL = PAIR_SQL_PREFIX + "SELECT order_id, x, y FROM pairs"


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every unordered pair of distinct products within each order."""
    return P.basket_pairs(B.distinct_baskets(_items(spark, root)), clean=False)


def canonical_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs arriving in either orientation (swapped on odd orders) made canonical."""
    pairs = P.basket_pairs(B.distinct_baskets(_items(spark, root)), clean=False)
    odd = F.col("order_id") % 2 != 0
    mixed = pairs.select(
        "order_id",
        F.when(odd, F.col("y")).otherwise(F.col("x")).alias("x"),
        F.when(odd, F.col("x")).otherwise(F.col("y")).alias("y"),
    )
    return P.canonical_pairs(mixed)


PAIR_COUNTS_SQL = PAIR_SQL_PREFIX + "SELECT x, y, n FROM counts"


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per product pair (``x < y``)."""
    return _counts(spark, root)


PARTITION_BY_ORDER_SQL = "SELECT order_id, product_id FROM order_products WHERE product_id IS NOT NULL"


def partition_by_order(spark: SparkSession, root: str, num_partitions: int = 8) -> DataFrame:
    """Order lines hash-partitioned by order into ``num_partitions`` partitions."""
    return B.partition_by_order(_items(spark, root), num_partitions)


def partition_by_pair(spark: SparkSession, root: str, num_partitions: int = 8) -> DataFrame:
    """Pair occurrences hash-partitioned by pair into ``num_partitions`` partitions."""
    return P.partition_by_pair(basket_pairs(spark, root), num_partitions)


PRODUCT_ORDER_COUNTS_SQL = """
SELECT product_id, COUNT(DISTINCT order_id) AS n_orders
FROM order_products WHERE product_id IS NOT NULL GROUP BY product_id
"""


def product_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders containing each product."""
    return B.product_order_counts(_items(spark, root))


BASKET_SIZE_HISTOGRAM_SQL = PAIR_SQL_PREFIX + """,
sizes AS (SELECT order_id, COUNT(*) AS k FROM uniq GROUP BY order_id)
SELECT k, COUNT(*) AS n_orders, CAST(COUNT(*) * k * (k - 1) / 2 AS BIGINT) AS n_pairs
FROM sizes GROUP BY k
"""


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders by number of distinct products, with the pairs they produce."""
    return B.basket_size_histogram(_items(spark, root))


PAIR_COUNT_HISTOGRAM_SQL = PAIR_SQL_PREFIX + "SELECT n, COUNT(*) AS n_pairs FROM counts GROUP BY n"


def pair_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of pairs reaching each co-purchase count."""
    return P.pair_count_histogram(_counts(spark, root))


CO_PURCHASE_SUMMARY_SQL = PAIR_SQL_PREFIX + """,
sizes AS (SELECT order_id, COUNT(*) AS k FROM uniq GROUP BY order_id)
SELECT
  (SELECT COUNT(*) FROM order_products) AS n_rows,
  (SELECT COUNT(*) FROM order_products WHERE product_id IS NULL) AS n_null_product,
  (SELECT COUNT(*) FROM sizes) AS n_orders,
  (SELECT COUNT(*) FROM sizes WHERE k = 1) AS n_single,
  (SELECT COUNT(DISTINCT product_id) FROM items) AS n_products,
  (SELECT COUNT(*) FROM counts) AS n_pairs,
  (SELECT CAST(COALESCE(SUM(k * (k - 1) / 2), 0) AS BIGINT) FROM sizes) AS pair_occurrences,
  (SELECT CAST(COALESCE(MAX(n), 0) AS BIGINT) FROM counts) AS max_n
"""


def co_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of totals over the order lines and their pair counts.

    Every total but the two line counts derives from one basket aggregation,
    whose shuffle the planner reuses across the branches.  The one-row
    partial results are stacked with a union and folded by one more
    aggregate, so no join is needed.
    """
    names = [
        "n_rows", "n_null_product", "n_orders", "n_single",
        "n_products", "n_pairs", "pair_occurrences", "max_n",
    ]

    def row(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast("bigint").alias(c) for c in names])

    lines = Tables(spark, root).order_products()
    baskets = B.distinct_baskets(B.order_items(lines))
    line_totals = lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("product_id").isNull().cast("bigint")).alias("n_null_product"),
    )
    k = F.size("products").cast("bigint")
    size_totals = baskets.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum((k == 1).cast("bigint")).alias("n_single"),
        F.sum(k * (k - 1) / 2).cast("bigint").alias("pair_occurrences"),
    )
    products = (
        baskets.select(F.explode("products").alias("product_id"))
        .distinct()
        .agg(F.count(F.lit(1)).alias("n_products"))
    )
    counts = P.pair_counts(P.basket_pairs(baskets, clean=False)).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.max("n").alias("max_n")
    )
    stacked = row(line_totals).unionByName(row(size_totals)).unionByName(row(products)).unionByName(row(counts))
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names])


TRIPLE_COUNTS_SQL = PAIR_SQL_PREFIX + """
SELECT a.product_id AS x, b.product_id AS y, c.product_id AS z, COUNT(*) AS n
FROM uniq a JOIN uniq b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN uniq c ON c.order_id = a.order_id AND b.product_id < c.product_id
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""


def triple_counts(spark: SparkSession, root: str, min_count: int = 2) -> DataFrame:
    """Orders per product triple, for triples held by at least ``min_count`` orders."""
    baskets = B.distinct_baskets(_items(spark, root))
    return P.triple_counts(baskets, P.pair_counts(P.basket_pairs(baskets, clean=False)), min_count)


FREQUENT_PAIRS_SQL = PAIR_SQL_PREFIX + "SELECT x, y, n FROM counts WHERE n >= 2"


def frequent_pairs(spark: SparkSession, root: str, min_count: int = 2) -> DataFrame:
    """Pairs bought together in at least ``min_count`` orders."""
    return P.frequent_pairs(_counts(spark, root), min_count)


TOP_PAIRS_SQL = PAIR_SQL_PREFIX + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, x, y) AS INTEGER) AS rank, x, y, n
FROM counts ORDER BY n DESC, x, y LIMIT 5
"""


def top_pairs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most co-purchased pairs (``n`` desc, then ``x``, ``y``)."""
    return P.top_pairs(_counts(spark, root), k).select(
        F.col("rank").cast("int").alias("rank"), "x", "y", "n"
    )


FORMAT_COUNTS_SQL = PAIR_SQL_PREFIX + "SELECT concat_ws(',', x, y, n) AS value FROM counts"


def format_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts rendered as ``x,y,n`` lines."""
    return _format_counts(_counts(spark, root))


FORMAT_TOP_SQL = PAIR_SQL_PREFIX + """,
best AS (SELECT x, y, n FROM counts ORDER BY n DESC, x, y LIMIT 5)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, x, y) AS INTEGER) AS rank,
       concat('(', x, ', ', y, '): ', n) AS value
FROM best
"""


def format_top(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The top pairs as report lines ``(x, y): n``."""
    return _format_top(P.top_pairs(_counts(spark, root), k))


# --- scores and rankings -----------------------------------------------------

TOP_PARTNERS_PER_PRODUCT_SQL = PAIR_SQL_PREFIX + """,
d AS (SELECT x AS a, y AS b, n FROM counts UNION ALL SELECT y AS a, x AS b, n FROM counts),
r AS (SELECT a, b, n, ROW_NUMBER() OVER (PARTITION BY a ORDER BY n DESC, b) AS rank FROM d)
SELECT a AS product_id, CAST(rank AS INTEGER) AS rank, b AS partner_id, n FROM r WHERE rank <= 5
"""


def top_partners_per_product(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every product, its ``k`` most frequent co-purchase partners."""
    return S.top_partners(_counts(spark, root), k)


PAIR_RULES_SQL = PAIR_SQL_PREFIX + """,
c AS (SELECT product_id, COUNT(*) AS cnt FROM uniq GROUP BY product_id),
tot AS (SELECT COUNT(DISTINCT order_id) AS n_orders FROM uniq),
d AS (SELECT x AS a, y AS b, n FROM counts UNION ALL SELECT y AS a, x AS b, n FROM counts)
SELECT a AS antecedent, b AS consequent, n,
       n / tot.n_orders::DOUBLE AS support,
       n / ca.cnt::DOUBLE AS confidence,
       n * tot.n_orders::DOUBLE / (ca.cnt::DOUBLE * cb.cnt) AS lift
FROM d JOIN c ca ON ca.product_id = d.a JOIN c cb ON cb.product_id = d.b, tot
"""


def pair_rules(spark: SparkSession, root: str, min_count: int = 1) -> DataFrame:
    """Both directions of each co-purchased pair with support, confidence and lift."""
    baskets = B.distinct_baskets(_items(spark, root))
    return S.pair_rules(baskets, P.pair_counts(P.basket_pairs(baskets, clean=False)), min_count)


PAIR_SIMILARITY_SQL = PAIR_SQL_PREFIX + """,
c AS (SELECT product_id, COUNT(*) AS cnt FROM uniq GROUP BY product_id)
SELECT x, y, n, n / (cx.cnt + cy.cnt - n)::DOUBLE AS jaccard, n / sqrt(cx.cnt::DOUBLE * cy.cnt) AS cosine
FROM counts JOIN c cx ON cx.product_id = x JOIN c cy ON cy.product_id = y
"""


def pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard and cosine similarity of co-purchased pairs by their order sets."""
    baskets = B.distinct_baskets(_items(spark, root))
    return S.pair_similarity(baskets, P.pair_counts(P.basket_pairs(baskets, clean=False)))


BASKET_RECOMMENDATIONS_SQL = PAIR_SQL_PREFIX + """,
d AS (SELECT x AS a, y AS b, n FROM counts UNION ALL SELECT y AS a, x AS b, n FROM counts),
top10 AS (SELECT a, b, n FROM (SELECT a, b, n, ROW_NUMBER() OVER (PARTITION BY a ORDER BY n DESC, b) AS r FROM d) WHERE r <= 10),
cand AS (
  SELECT u.order_id, t.b AS q, SUM(t.n) AS score
  FROM uniq u JOIN top10 t ON t.a = u.product_id
  WHERE NOT EXISTS (SELECT 1 FROM uniq v WHERE v.order_id = u.order_id AND v.product_id = t.b)
  GROUP BY u.order_id, t.b
),
ranked AS (SELECT order_id, q, score, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY score DESC, q) AS rank FROM cand)
SELECT order_id, CAST(rank AS INTEGER) AS rank, q AS product_id, CAST(score AS BIGINT) AS score FROM ranked WHERE rank <= 3
"""


def basket_recommendations(spark: SparkSession, root: str, partners: int = 10, per_order: int = 3) -> DataFrame:
    """Per order, the products most often bought with what it already holds."""
    baskets = B.distinct_baskets(_items(spark, root))
    counts = P.pair_counts(P.basket_pairs(baskets, clean=False))
    return S.basket_recommendations(baskets, counts, partners, per_order)


NAMED_TOP_PAIRS_SQL = PAIR_SQL_PREFIX + """,
best AS (SELECT x, y, n, ROW_NUMBER() OVER (ORDER BY n DESC, x, y) AS rank FROM counts ORDER BY n DESC, x, y LIMIT 10)
SELECT CAST(rank AS INTEGER) AS rank, x, px.product_name AS x_name, y, py.product_name AS y_name, n
FROM best LEFT JOIN products px ON px.product_id = x LEFT JOIN products py ON py.product_id = y
"""


def named_top_pairs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most co-purchased pairs with both product names."""
    t = Tables(spark, root)
    return S.named_top_pairs(P.co_purchase_counts(B.order_items(t.order_products())), t.products(), k)


DEPARTMENT_PAIR_COUNTS_SQL = """
WITH d AS (
  SELECT DISTINCT op.order_id, p.department_id AS dep
  FROM order_products op JOIN products p ON p.product_id = op.product_id
  WHERE op.product_id IS NOT NULL AND p.department_id IS NOT NULL
)
SELECT a.dep AS d1, b.dep AS d2, COUNT(*) AS n
FROM d a JOIN d b ON a.order_id = b.order_id AND a.dep < b.dep GROUP BY 1, 2
"""


def department_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders holding products of both departments, per department pair."""
    t = Tables(spark, root)
    return S.department_pair_counts(B.order_items(t.order_products()), t.products())


# --- header-keyed pair counts ------------------------------------------------

def _context_counts(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Pair counts keyed by per-order header columns (store, day, week).

    Lines are first folded into one basket per order (copies fold map-side),
    then joined to the current header; both sides are one row per order and
    already partitioned by it, so the join adds no shuffle of order lines.
    """
    t = Tables(spark, root)
    baskets = B.distinct_baskets(B.order_items(t.order_products()))
    keyed = with_order_context(baskets, t.order_headers(), columns)
    return P.pair_counts(P.basket_pairs(keyed, keep=columns, clean=False), by=columns)


STORE_PAIR_COUNTS_SQL = PAIR_SQL_PREFIX + "," + HEADER_SQL_PREFIX + """
SELECT cur.store_id, p.x, p.y, COUNT(*) AS n FROM pairs p JOIN cur USING (order_id) GROUP BY 1, 2, 3
"""


def store_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts per store of the order's current header."""
    return _context_counts(spark, root, ["store_id"]).select("store_id", "x", "y", "n")


DAILY_PAIR_COUNTS_SQL = PAIR_SQL_PREFIX + "," + HEADER_SQL_PREFIX + """
SELECT CAST(timezone('UTC', cur.placed_at) AS DATE) AS day, p.x, p.y, COUNT(*) AS n
FROM pairs p JOIN cur USING (order_id) GROUP BY 1, 2, 3
"""


def daily_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts per UTC day of order placement."""
    return _context_counts(spark, root, ["day"]).select("day", "x", "y", "n")


WEEKLY_TOP_PAIRS_SQL = PAIR_SQL_PREFIX + "," + HEADER_SQL_PREFIX + """,
wk AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', cur.placed_at) AS DATE)) AS DATE) AS week_start, p.x, p.y, COUNT(*) AS n
  FROM pairs p JOIN cur USING (order_id) GROUP BY 1, 2, 3
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY n DESC, x, y) AS rank FROM wk)
SELECT week_start, CAST(rank AS INTEGER) AS rank, x, y, n FROM r WHERE rank <= 5
"""


def weekly_top_pairs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most co-purchased pairs of each Monday-started UTC week."""
    counts = _context_counts(spark, root, ["week_start"])
    return P.top_pairs_per_group(counts, ["week_start"], k).select(
        "week_start", F.col("rank").cast("int").alias("rank"), "x", "y", "n"
    )


ACTIVE_PAIR_COUNTS_SQL = PAIR_SQL_PREFIX + "," + HEADER_SQL_PREFIX + """
SELECT p.x, p.y, COUNT(*) AS n FROM pairs p LEFT JOIN cur USING (order_id)
WHERE cur.status IS NULL OR cur.status <> 'cancelled' GROUP BY 1, 2
"""


def active_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts over orders that are not cancelled (orders without a header kept)."""
    t = Tables(spark, root)
    baskets = B.distinct_baskets(B.order_items(t.order_products()))
    cancelled = current_headers(t.order_headers()).where(F.col("status") == "cancelled").select("order_id")
    kept = baskets.join(cancelled, "order_id", "left_anti")
    return P.pair_counts(P.basket_pairs(kept, clean=False))


PAIR_COUNT_CHANGE_SQL = PAIR_SQL_PREFIX + "," + HEADER_SQL_PREFIX + """,
s AS (
  SELECT p.x, p.y,
         COUNT(*) FILTER (WHERE cur.placed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS n_before,
         COUNT(*) FILTER (WHERE cur.placed_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS n_after
  FROM pairs p JOIN cur USING (order_id) GROUP BY 1, 2
)
SELECT x, y, n_before, n_after, n_after - n_before AS change FROM s
"""


def pair_count_change(spark: SparkSession, root: str, split: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """Pair counts before and after a UTC instant of order placement, and the change."""
    t = Tables(spark, root)
    baskets = B.distinct_baskets(B.order_items(t.order_products()))
    keyed = with_order_context(baskets, t.order_headers(), ["placed_at"])
    cut = F.to_timestamp(F.lit(split.replace("Z", "+00:00")))
    tagged = keyed.select("order_id", "products", (F.col("placed_at") >= cut).alias("after"))
    pairs = P.basket_pairs(tagged, keep=["after"], clean=False)
    return (
        pairs.groupBy("x", "y")
        .agg(
            F.sum((~F.col("after")).cast("bigint")).alias("n_before"),
            F.sum(F.col("after").cast("bigint")).alias("n_after"),
        )
        .withColumn("change", F.col("n_after") - F.col("n_before"))
    )


# --- data quality ------------------------------------------------------------

UNKNOWN_PRODUCT_LINES_SQL = """
SELECT op.product_id, COUNT(*) AS n_rows, COUNT(DISTINCT op.order_id) AS n_orders
FROM order_products op
WHERE op.product_id IS NOT NULL AND op.product_id NOT IN (SELECT product_id FROM products)
GROUP BY op.product_id
"""


def unknown_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose product is not in the catalogue, per product."""
    t = Tables(spark, root)
    return Q.unknown_product_lines(t.order_products(), t.products())


ORPHAN_ORDER_LINES_SQL = """
WITH l AS (SELECT order_id, COUNT(*) AS n FROM order_products GROUP BY order_id),
h AS (SELECT order_id, COUNT(*) AS n FROM order_headers GROUP BY order_id)
SELECT l.order_id, 'lines_only' AS side, l.n AS n_rows FROM l WHERE l.order_id NOT IN (SELECT order_id FROM h)
UNION ALL
SELECT h.order_id, 'header_only' AS side, h.n AS n_rows FROM h WHERE h.order_id NOT IN (SELECT order_id FROM l)
"""


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders with lines but no header, and headers without lines."""
    t = Tables(spark, root)
    return Q.orphan_order_lines(t.order_products(), t.order_headers())


def duplicate_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue names shared by several products after normalisation."""
    return Q.duplicate_product_names(Tables(spark, root).products())


LATE_LINE_SUMMARY_SQL = """
WITH f AS (SELECT order_id, MIN(loaded_at) AS first FROM order_products GROUP BY order_id),
r AS (
  SELECT CAST(timezone('UTC', op.loaded_at) AS DATE) AS load_day, op.order_id,
         op.loaded_at > f.first + INTERVAL 24 HOUR AS late
  FROM order_products op JOIN f USING (order_id)
)
SELECT load_day, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE late) AS n_late,
       COUNT(DISTINCT order_id) FILTER (WHERE late) AS n_orders_touched
FROM r GROUP BY load_day
"""


def late_line_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per load day: rows, rows arriving over 24 h after their order's first, orders touched."""
    return Q.late_line_summary(Tables(spark, root).order_products())


LINE_QUALITY_SUMMARY_SQL = """
WITH l AS (
  SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS v FROM order_lines_raw
),
c AS (
  SELECT file_name, line_no, v,
         NOT (regexp_full_match(v, '[+-]?[0-9]+,[+-]?[0-9]+(,.*)?', 's')
              AND TRY_CAST(split_part(v, ',', 1) AS BIGINT) IS NOT NULL
              AND TRY_CAST(split_part(v, ',', 2) AS BIGINT) IS NOT NULL) AS bad
  FROM l
)
SELECT file_name, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE bad) AS n_bad,
       COUNT(*) - COUNT(DISTINCT v) AS n_repeated, MIN(line_no) FILTER (WHERE bad) AS first_bad_line
FROM c GROUP BY file_name
"""


def line_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per text file: lines, bad lines, repeated lines, first bad line."""
    return Q.line_quality_summary(Tables(spark, root).order_lines_raw())
