"""Column profile and conformed dimensions against direct Python computations on the odd tables,
and the customer upsert and history on small rows built here."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from salesmart.plans import analytics, customer_changes
from salesmart.sources import StarSchemaError, load_star
from salesmart.sources.star import require_arrival, star_from_frames


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return load_star(spark, f"{data_dir}/odd")


def _table(data_dir, name):
    return pq.read_table(f"{data_dir}/odd/{name}.parquet").to_pylist()


def _text(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    if isinstance(v, Decimal):
        return format(v, "f")
    return str(v)


def _strip(s):
    return None if s is None else (s.strip() or None)


def _canonical(pairs):
    """Most frequent spelling among values equal after case folding, ties to the smallest."""
    counts = defaultdict(Counter)
    for group, value in pairs:
        if value is not None:
            counts[(group, value.casefold())][value] += 1
    return {k: min(c, key=lambda v: (-c[v], v.encode("utf-8"))) for k, c in counts.items()}


def _clean(s):
    return None if s is None else (unicodedata.normalize("NFC", s).strip() or None)


COLUMNS = "customerkey bigint, firstname string, lastname string, city string, countryregion string"


def test_merge_quarantines_conflicts_and_is_repeatable(spark):
    # Made-up customers: 1 moves, 2 is delivered twice as an exact copy, 3 conflicts, 4 is new.
    target = spark.createDataFrame([(1, "Ann", "Lee", "Oslo", "Norway"), (2, "Bo", "Ng", None, "Peru"),
                                    (3, "Cy", "Ito", "Lima", "Peru")], COLUMNS)
    batch = spark.createDataFrame([(1, "Ann", "Lee", "Bergen", "Norway"), (2, "Bo", "Ng", None, "Peru"),
                                   (2, "Bo", "Ng", None, "Peru"), (3, "Cy", "Ito", "Cusco", "Peru"),
                                   (3, "Cy", "Ito", "Puno", "Peru"), (4, "Di", "Yu", "Kyiv", "Ukraine")], COLUMNS)
    merged, quarantine = customer_changes.merge_customers(target, batch)
    expected = {(1, "Ann", "Lee", "Bergen", "Norway"), (2, "Bo", "Ng", None, "Peru"),
                (3, "Cy", "Ito", "Lima", "Peru"), (4, "Di", "Yu", "Kyiv", "Ukraine")}
    assert Counter(tuple(r) for r in merged.collect()) == Counter(expected)
    assert {r[3] for r in quarantine.collect()} == {"Cusco", "Puno"}
    again, _ = customer_changes.merge_customers(merged, batch)
    assert Counter(tuple(r) for r in again.collect()) == Counter(expected)


def test_history_closes_and_opens_versions(spark):
    # Made-up deliveries of three customers over two dates.
    first = spark.createDataFrame([(1, "Ann", "Lee", "Oslo", "Norway"), (2, "Bo", "Ng", None, "Peru")], COLUMNS)
    second = spark.createDataFrame([(1, "Ann", "Lee", "Bergen", "Norway"), (2, "Bo", "Ng", None, "Peru"),
                                    (3, "Cy", "Ito", "Lima", "Peru")], COLUMNS)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    history, _ = customer_changes.apply_history(customer_changes.empty_history(spark), first, d1)
    history, _ = customer_changes.apply_history(history, second, d2)
    history, _ = customer_changes.apply_history(history, second, d2)
    assert sorted(tuple(r) for r in history.collect()) == [
        (1, "Ann", "Lee", "Bergen", "Norway", d2, None, True),
        (1, "Ann", "Lee", "Oslo", "Norway", d1, d2, False),
        (2, "Bo", "Ng", None, "Peru", d1, None, True),
        (3, "Cy", "Ito", "Lima", "Peru", d2, None, True),
    ]


def test_history_of_deliveries_equals_applying_them_in_turn(spark):
    # Made-up deliveries: an unchanged row, a move and the way back, an exact copy, a conflict, a late starter.
    days = [dt.date(2019, m, 1) for m in range(1, 5)]
    rows = [(1, "A", "B", "Oslo", "Norway", days[0]), (1, "A", "B", "Oslo", "Norway", days[1]),
            (1, "A", "B", "Bergen", "Norway", days[2]), (1, "A", "B", "Oslo", "Norway", days[3]),
            (2, None, "C", None, None, days[0]), (2, None, "C", None, None, days[0]),
            (2, None, "C", "Rome", "Italy", days[1]), (2, None, "C", "Milan", "Italy", days[1]),
            (3, "D", "E", "Paris", "France", days[2])]
    deliveries = spark.createDataFrame(
        rows, "customerkey bigint, firstname string, lastname string, city string, countryregion string, deliverydate date")
    history, conflicts = customer_changes.history_of_deliveries(deliveries)
    step = customer_changes.empty_history(spark)
    for day in days:
        step, _ = customer_changes.apply_history(step, deliveries.where(F.col("deliverydate") == day).drop("deliverydate"), day)
    got = {tuple(r) for r in history.collect()}
    assert got == {tuple(r) for r in step.collect()}
    assert (1, "A", "B", "Bergen", "Norway", days[2], days[3], False) in got and len(got) == 5
    assert {r.city for r in conflicts.collect()} == {"Rome", "Milan"}


def test_reports_run_without_arrival_times(spark, data_dir):
    star = load_star(spark, f"{data_dir}/sf0.001")
    plain = star_from_frames(star.fact.drop("loadedat"), star.product, star.customer, star.date)
    assert analytics.top_product_per_year(plain).collect() == analytics.top_product_per_year(star).collect()
    with pytest.raises(StarSchemaError, match="loadedat"):
        require_arrival(plain.fact)
