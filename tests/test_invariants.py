"""Results do not depend on how the input is partitioned, and the totals reconcile."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.plans import analytics as A
from salesmart.plans import customers as C
from salesmart.plans import lookups as L
from salesmart.plans import reports as R
from salesmart.plans import summaries as S
from salesmart.sources import load_star
from salesmart.sources.star import Star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return load_star(spark, f"{data_dir}/sf0.01")


def _reshuffled(star: Star, parts: int) -> Star:
    return Star(star.fact.repartition(parts, F.rand(7)), star.product.repartition(parts), star.customer.coalesce(1),
                star.date.repartition(parts))


REPORTS = [R.top_products, R.top_category_by_orders, A.product_category_contribution, A.top_product_per_year,
           A.declining_customers, A.category_weekday_average, C.customer_rfm_scores, S.sales_rollup_category_year]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_partitioning_does_not_change_results(star, report):
    base = Counter(tuple(r) for r in report(star).collect())
    for parts in (1, 13):
        assert Counter(tuple(r) for r in report(_reshuffled(star, parts)).collect()) == base


def test_counts_reconcile(star):
    total = L.sales_row_count(star).first()[0]
    weekday = R.order_count_by_weekday(star).agg(F.sum("orders")).first()[0]
    calendar_lines = star.fact.join(star.date, star.fact["salesorderdatekey"] == star.date["datekey"]).count()
    assert weekday == calendar_lines <= total
    by_key = S.product_totals_by_key(star).agg(F.sum("line_count")).first()[0]
    assert by_key == total
    levels = {r[0]: r[1] for r in S.sales_rollup_category_year(star).groupBy("level")
              .agg(F.sum("line_count")).collect()}
    assert levels[0] == levels[1] == levels[2]


def test_last_running_total_is_the_category_total(star):
    running = A.product_category_contribution(star)
    whole = A.product_category_contribution(star, running=False)
    last = (running.groupBy("category").agg(F.max_by("total_per_category", "productkey").alias("last")))
    totals = whole.groupBy("category").agg(F.max("total_per_category").alias("whole"))
    joined = last.join(totals, last["category"].eqNullSafe(totals["category"]))
    assert joined.where(~F.col("last").eqNullSafe(F.col("whole"))).count() == 0
