"""Market-basket reports: products bought together in the same order.

An order is a salesorderkey; it holds a product when any of its rows carries
that productkey (null product keys are ignored, repeated rows add nothing).
Both reports prune a-priori: a set can only be held by at least ``min_orders``
orders if every subset is, so only frequent products are paired and only
triples whose pairs are all frequent are counted. Pairs and triples are
formed by equi-joins of an order's distinct products on the order key, so
their number per order follows the order's own size; adaptive execution splits
an order key that is hot in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lineage import materialised
from salesmart.sources.star import Star


def order_products(star: Star) -> DataFrame:
    """Distinct (order, product) pairs of the fact."""
    return (star.fact.where(F.col("productkey").isNotNull())
            .select(F.col("salesorderkey").alias("order"), F.col("productkey").alias("p1"))
            .distinct())


def _frequent_singles(baskets: DataFrame, min_orders: int) -> DataFrame:
    return baskets.groupBy("p1").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def _extend(sets_in_orders: DataFrame, baskets: DataFrame, size: int) -> DataFrame:
    """Add one product, larger than the set's largest, to each (order, p1..p_size) row."""
    nxt = f"p{size + 1}"
    more = baskets.select(F.col("order").alias("_o"), F.col("p1").alias(nxt))
    return (sets_in_orders.join(more, (sets_in_orders["order"] == more["_o"])
                                & (more[nxt] > sets_in_orders[f"p{size}"]), "inner")
            .drop("_o"))


def frequent_sets(star: Star, min_orders: int = 50, max_size: int = 3) -> DataFrame:
    """Every set of 1 to ``max_size`` products held together by at least ``min_orders`` orders.

    Each level's sets, and the orders holding them, are materialised in the
    checkpoint folder before the next level is built from them, so the job
    runs level by level instead of as one plan that rebuilds every level.
    Columns: products (ascending keys), set_size, orders.
    """
    baskets = order_products(star)
    level = materialised(_frequent_singles(baskets, min_orders))
    results = [level.select(F.array("p1").alias("products"), F.lit(1).alias("set_size"), "orders")]
    in_orders = materialised(baskets.join(level.select("p1"), "p1", "left_semi"))
    frequent_baskets = in_orders
    for size in range(1, max_size):
        cols = [f"p{i}" for i in range(1, size + 2)]
        candidates = _extend(in_orders, frequent_baskets, size)
        # Every subset that drops one of the first `size` products must itself be frequent.
        if size >= 2:
            for drop in range(size):
                keep = [c for i, c in enumerate(cols) if i != drop]
                subset = level.select(*[F.col(f"p{i + 1}").alias(c) for i, c in enumerate(keep)])
                candidates = candidates.join(subset, keep, "left_semi")
        level = materialised(candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("orders"))
                              .where(F.col("orders") >= min_orders))
        results.append(level.select(F.array(*cols).alias("products"),
                                    F.lit(size + 1).alias("set_size"), "orders"))
        if size + 1 < max_size:
            in_orders = materialised(candidates.join(level.select(*cols), cols, "left_semi"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("products", F.col("set_size").cast("int").alias("set_size"),
                      F.col("orders").cast("bigint").alias("orders"))


def frequent_sets_sql(min_orders: int = 50) -> str:
    """The sets of one to three products in SQL, by brute-force self-joins."""
    return f"""
WITH b AS (SELECT DISTINCT salesorderkey AS o, productkey AS p FROM factsalesorder WHERE productkey IS NOT NULL)
SELECT [p] AS products, 1 AS set_size, COUNT(*) AS orders FROM b GROUP BY p HAVING COUNT(*) >= {min_orders}
UNION ALL
SELECT [x.p, y.p], 2, COUNT(*) FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
GROUP BY x.p, y.p HAVING COUNT(*) >= {min_orders}
UNION ALL
SELECT [x.p, y.p, z.p], 3, COUNT(*) FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN b z ON y.o = z.o AND y.p < z.p
GROUP BY x.p, y.p, z.p HAVING COUNT(*) >= {min_orders}
"""


FREQUENT_PRODUCT_SETS_SQL = frequent_sets_sql()


def product_pair_affinity(star: Star, min_orders: int = 20) -> DataFrame:
    """Product pairs held together by at least ``min_orders`` orders, with their lift.

    lift = pair_orders x all orders / (orders_a x orders_b), where all orders
    counts the distinct order keys of the fact. Columns: product_a, product_b
    (product_a < product_b), pair_orders, orders_a, orders_b, lift. The
    distinct (order, product) pairs are materialised once, since the pairing
    reads them three times.
    """
    baskets = materialised(order_products(star))
    singles = _frequent_singles(baskets, min_orders)
    in_orders = baskets.join(singles.select("p1"), "p1", "left_semi")
    pairs = (_extend(in_orders, in_orders, 1)
             .groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("pair_orders"))
             .where(F.col("pair_orders") >= min_orders))
    a = singles.select(F.col("p1"), F.col("orders").alias("orders_a"))
    b = singles.select(F.col("p1").alias("p2"), F.col("orders").alias("orders_b"))
    all_orders = star.fact.select(F.count_distinct("salesorderkey")).scalar()
    return (pairs.join(a, "p1").join(b, "p2")
            .select(F.col("p1").alias("product_a"), F.col("p2").alias("product_b"), "pair_orders",
                    "orders_a", "orders_b",
                    (F.col("pair_orders").cast("double") * all_orders
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def product_pair_affinity_sql(min_orders: int = 20) -> str:
    return f"""
WITH b AS (SELECT DISTINCT salesorderkey AS o, productkey AS p FROM factsalesorder WHERE productkey IS NOT NULL),
s AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
n AS (SELECT COUNT(DISTINCT salesorderkey) AS total FROM factsalesorder),
pr AS (SELECT x.p AS a, y.p AS b, COUNT(*) AS pair_orders FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
       GROUP BY x.p, y.p HAVING COUNT(*) >= {min_orders})
SELECT pr.a AS product_a, pr.b AS product_b, pr.pair_orders, sa.n AS orders_a, sb.n AS orders_b,
       CAST(pr.pair_orders AS DOUBLE) * n.total / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM pr JOIN s sa ON sa.p = pr.a JOIN s sb ON sb.p = pr.b CROSS JOIN n
"""


PRODUCT_PAIR_AFFINITY_SQL = product_pair_affinity_sql()
