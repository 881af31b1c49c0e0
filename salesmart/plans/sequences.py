"""Products that customers buy one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import key_to_date
from salesmart.operators.lineage import materialised
from salesmart.plans.sqltext import valid_key
from salesmart.sources.star import Star

KEY = "salesorderdatekey"


def _supporters(ends: DataFrame) -> DataFrame:
    """How many customers follow each sequence."""
    return ends.select("products", "customerkey").distinct().groupBy("products").agg(F.count("*").alias("customers"))


def purchase_sequences(star: Star, min_percent: float = 5, max_days: int = 30, max_length: int = 3) -> DataFrame:
    """Sequences of 2 to ``max_length`` products that at least ``min_percent`` percent of customers bought in order.

    Each product is bought 1 to ``max_days`` days after the one before; other purchases may lie between, and a
    product may occur twice. Lines without customer, product or real order date take no part.

    Sequences grow by one product at a time from those that enough customers follow. A customer's days with
    purchases are few, so each day first gets the list of days that can come next, and all joins are on customer
    and day, which also splits a very large customer. Such customers could follow almost any sequence, yet each
    counts only once: sequences are first counted without the busiest customers, and for these only
    sequences are looked up that their votes could still lift over the limit. Columns: products, customers.
    """
    bought = materialised(star.fact.where(F.col("customerkey").isNotNull() & F.col("productkey").isNotNull())
                          .select("customerkey", key_to_date(KEY).alias("day"), "productkey").where("day IS NOT NULL").distinct())
    sizes = materialised(bought.groupBy("customerkey").agg(F.count("*").alias("purchases")))
    total = sizes.count()
    enough = F.col("customers") * 100 >= F.lit(min_percent) * total
    # Half as many busy customers as a sequence needs, so that the others must contribute the other half.
    cut = sizes.agg(F.percentile_approx("purchases", 1 - min(min_percent, 100) / 200, 10000)).first()[0]
    busy = materialised(sizes.where(F.col("purchases") > F.lit(cut)).select("customerkey"))
    promising = (F.col("customers") + busy.count()) * 100 >= F.lit(min_percent) * total

    popular = _supporters(bought.withColumn("products", F.array("productkey"))).where(enough).select(F.col("products")[0].alias("productkey"))
    bought = materialised(bought.join(popular, "productkey", "left_semi"))
    coming = Window.partitionBy("customerkey").orderBy(F.unix_date("day")).rangeBetween(1, max_days)
    next_days = materialised(bought.select("customerkey", "day").distinct().withColumn("next", F.collect_list("day").over(coming)).where("size(next) > 0"))

    def extended(ends: DataFrame, following: DataFrame) -> DataFrame:
        """All sequences with one more product of ``following``, with each day on which a customer can complete them."""
        later = (ends.join(next_days, ["customerkey", "day"]).select("customerkey", "products", F.explode("next").alias("day"))
                 .repartition("customerkey", "day").distinct())
        return (later.join(following, ["customerkey", "day"])
                .select("customerkey", "day", F.concat("products", F.array("productkey")).alias("products")))

    def could_follow(sequences: DataFrame) -> DataFrame:
        return bought.join(sequences.select(F.element_at("products", -1).alias("productkey")), "productkey", "left_semi")

    ends, found = bought.select("customerkey", "day", F.array("productkey").alias("products")), []
    for length in range(2, max_length + 1):
        others = ends.join(busy, "customerkey", "left_anti")
        if found:  # what follows the first product must be common too
            longer = extended(others, could_follow(found[-1])).join(
                found[-1].select(F.col("products").alias("tail")), F.slice("products", 2, length - 1) == F.col("tail"), "left_semi")
        else:
            longer = extended(others, bought)
        votes = materialised(_supporters(longer).where(promising))
        heads = votes.select(F.slice("products", 1, length - 1).alias("products"))
        of_busy = materialised(extended(ends.join(busy, "customerkey", "left_semi").join(heads, "products", "left_semi"), could_follow(votes))
                               .join(votes, "products", "left_semi"))
        common = votes.unionAll(_supporters(of_busy)).groupBy("products").agg(F.sum("customers").alias("customers")).where(enough)
        found.append(materialised(common))
        if length < max_length:
            ends = materialised(longer.unionByName(of_busy).join(found[-1], "products", "left_semi").select("customerkey", "day", "products"))
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


# The sequences of two and three products with the default limits, from all pairs of purchases.
PURCHASE_SEQUENCES_SQL = f"""
WITH b AS (SELECT DISTINCT customerkey AS c, productkey AS p, strptime(CAST({KEY} AS VARCHAR), '%Y%m%d')::DATE AS d FROM factsalesorder
           WHERE customerkey IS NOT NULL AND productkey IS NOT NULL AND {valid_key(KEY)}),
n AS (SELECT COUNT(DISTINCT c) * 5 AS least FROM b),
two AS (SELECT DISTINCT x.c, x.p AS p1, y.p AS p2, y.d FROM b x JOIN b y ON x.c = y.c AND y.d BETWEEN x.d + 1 AND x.d + 30),
two_kept AS (SELECT p1, p2, COUNT(DISTINCT c) AS customers FROM two GROUP BY ALL HAVING COUNT(DISTINCT c) * 100 >= (SELECT least FROM n)),
three AS (SELECT DISTINCT t.c, t.p1, t.p2, y.p AS p3 FROM two t SEMI JOIN two_kept k ON t.p1 = k.p1 AND t.p2 = k.p2
          JOIN b y ON t.c = y.c AND y.d BETWEEN t.d + 1 AND t.d + 30)
SELECT [p1, p2] AS products, customers FROM two_kept
UNION ALL
SELECT [p1, p2, p3], COUNT(*) FROM three GROUP BY p1, p2, p3 HAVING COUNT(*) * 100 >= (SELECT least FROM n)
"""
