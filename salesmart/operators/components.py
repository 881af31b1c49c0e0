"""Groups of keys that are linked to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lineage import stored_step


def smallest_linked(links: DataFrame) -> DataFrame:
    """``key`` and the smallest key it can reach (``smallest``), for each key with a link to another one.

    ``links``: two columns of whole numbers, in any direction. In each round a key takes the smallest
    label among its neighbours, and then the label which that key has itself, so that labels travel
    twice as far each time and long chains need few rounds.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("key"), F.col(b).alias("other"))
    both = stored_step(links.unionAll(links.select("other", "key")).distinct())
    labels = stored_step(both.groupBy("key").agg(F.min("other").alias("near")).select("key", F.least("key", "near").alias("smallest")))
    while True:
        of_others = labels.select(F.col("key").alias("other"), F.col("smallest").alias("near"))
        nearest = (both.join(of_others, "other").groupBy("key").agg(F.min("near").alias("near"))
                   .join(labels, "key").select("key", F.col("smallest").alias("before"), F.least("smallest", "near").alias("via")))
        further = labels.select(F.col("key").alias("via"), F.col("smallest").alias("beyond"))
        after = stored_step(nearest.join(further, "via").select("key", "before", F.least("via", "beyond").alias("smallest")))
        labels = after.select("key", "smallest")
        if after.where("smallest < before").isEmpty():
            return labels
