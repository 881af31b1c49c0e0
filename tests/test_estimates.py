"""Approximate reports against exact counts, and the forecast against a direct fit."""

from __future__ import annotations

import dataclasses
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.plans import approximate, forecast
from salesmart.sources import star_from_frames
from salesmart.sources.star import load_star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return load_star(spark, f"{data_dir}/sf0.01")


def _within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_customers_by_month(star):
    est = {(r[0], r[1]): (r[2], r[3]) for r in approximate.approx_distinct_customers_by_month(star).collect()}
    joined = star.fact.join(star.date, star.fact["salesorderdatekey"] == star.date["datekey"])
    exact = {(r[0], r[1]): (r[2], r[3]) for r in joined.groupBy("year", "month").agg(
        F.count_distinct("customerkey"), F.count(F.lit(1))).collect()}
    assert est.keys() == exact.keys()
    for k, (e, lines) in est.items():
        assert _within(e, exact[k][0]), (k, e, exact[k][0])
        assert lines == exact[k][1]


def test_distinct_orders_by_category(star):
    est = dict(approximate.approx_distinct_orders_by_category(star).collect())
    joined = star.fact.join(star.product, "productkey")
    exact = dict(joined.groupBy("category").agg(F.count_distinct("salesorderkey")).collect())
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_quantile_ranks_within_one_percent(star):
    joined = star.fact.join(star.product, "productkey").where(F.col("salestotal").isNotNull())
    values = defaultdict(list)
    for category, total in joined.select("category", "salestotal").collect():
        values[category].append(total)
    for category, lines, p50, p90 in approximate.approx_line_total_quantiles(star).collect():
        vals = sorted(values.get(category, []))
        assert lines == len(vals)
        if not vals:
            assert p50 is None and p90 is None
            continue
        for q, got in ((0.5, p50), (0.9, p90)):
            assert got in vals
            lo, hi = vals.index(got), len(vals) - 1 - vals[::-1].index(got)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_heavy_hitters_bounds(star):
    n = star.fact.count()
    exact = dict(star.fact.where(F.col("productkey").isNotNull()).groupBy("productkey").count().collect())
    got = dict(approximate.heavy_hitter_products(star, 0.01).collect())
    for key, lines in exact.items():
        if lines > 0.01 * n:
            assert key in got
        if lines < 0.01 * n - 0.001 * n:
            assert key not in got
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_forecast_matches_a_direct_fit(spark):
    # Made-up history: one category with a trend, a gap month and a seasonal bump; one null category.
    months = [(2023, m) for m in range(1, 13)] + [(2024, m) for m in range(1, 7) if m != 3]
    fact_rows, key = [], 0
    for year, month in months:
        for product, base in ((1, 100.0), (2, 40.0)):
            key += 1
            amount = base + 3 * (year * 12 + month) % 17 + (25 if month == 12 else 0)
            fact_rows.append((key, year * 10000 + month * 100 + 15, product, 1, 1, amount, None))
    fact = spark.createDataFrame(fact_rows, "salesorderkey bigint, salesorderdatekey int, productkey bigint, "
                                 "customerkey bigint, quantity int, salestotal double, loadedat timestamp")
    fact = fact.withColumn("salestotal", F.col("salestotal").cast("decimal(18,2)"))
    product = spark.createDataFrame([(1, "a", " Pumps"), (2, "b", None)],
                                    "productkey bigint, productname string, category string") \
        .withColumn("listprice", F.lit(None).cast("decimal(18,2)"))
    empty = spark.createDataFrame([], "customerkey bigint, firstname string, lastname string, city string, "
                                  "countryregion string")
    date = spark.createDataFrame([], "datekey int, year int, month int, monthname string, weekdayname string, "
                                 "dayofmonth int")
    got = forecast.monthly_category_sales_forecast(star_from_frames(fact, product, empty, date), horizon=4).collect()
    assert len(got) == 8
    for category, base_product in (("pumps", 1), (None, 2)):
        sales = {}
        for r in fact_rows:
            if r[2] == base_product:
                t = (r[1] // 10000) * 12 + (r[1] // 100) % 100 - 1
                sales[t] = sales.get(t, 0.0) + r[5]
        ts = np.arange(min(sales), max(sales) + 1)
        ys = np.array([sales.get(int(t), 0.0) for t in ts])
        lines = np.array([2.0 if int(t) in sales else 0.0 for t in ts])  # both categories have a line in each month but one
        b, a = np.polyfit(ts, ys, 1, w=np.sqrt(lines))
        rows = sorted((r for r in got if r["category"] == category), key=lambda r: (r["year"], r["month"]))
        for i, r in enumerate(rows):
            t = int(ts[-1]) + 1 + i
            own = lines * (ts % 12 == t % 12)
            factor = (own @ ys) / (own @ (a + b * ts)) if own.any() else 1.0
            assert (r["year"], r["month"]) == (t // 12, t % 12 + 1)
            assert math.isclose(r["forecast_sales"], (a + b * t) * factor, rel_tol=1e-9, abs_tol=1e-6)
            assert r["history_months"] == len(ts)


def _plain_fit(history, months):
    """An unweighted trend plus the mean residual of each calendar month."""
    t, y = (np.array(c, float) for c in zip(*history))
    b, a = np.polyfit(t, y, 1)
    rest = y - a - b * t
    return [a + b * m + rest[t % 12 == m % 12].mean() for m in months]


def test_forecast_holds_up_on_months_held_back(spark, data_dir):
    star = load_star(spark, f"{data_dir}/sf0.1")
    rows = forecast.category_monthly_sales(star).collect()
    weight = {r.t: r.weight for r in rows}
    last = max(t for t, n in weight.items() if n > np.median(list(weight.values())) / 2)  # the last month that is complete
    months = range(last - 5, last + 1)
    cutoff = months[0] // 12 * 10000 + (months[0] % 12 + 1) * 100
    earlier = dataclasses.replace(star, fact=star.fact.where(F.col("salesorderdatekey") < cutoff))
    got, plain, before, real = (dict.fromkeys(months, 0.0) for _ in range(4))
    for r in forecast.monthly_category_sales_forecast(earlier).collect():
        got[r.year * 12 + r.month - 1] += r.forecast_sales
    for category in {r.category for r in rows}:
        history = {r.t: r.sales for r in rows if r.category == category}
        for t, y in zip(months, _plain_fit([x for x in history.items() if x[0] < months[0]], months)):
            plain[t] += y
            before[t] += history[t - 12]
            real[t] += history[t]

    def error(found):
        return np.mean([abs(found[t] - real[t]) / real[t] for t in months])

    assert error(got) < error(plain)
    assert error(got) < error(before)
