"""Persons behind customer keys, purchase sequences, user sessions and sales changes, on small rows with directly computed results."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from oracle import assert_same
from salesmart.operators.components import smallest_linked
from salesmart.plans import price_effects
from salesmart.plans.same_person import same_person_customers
from salesmart.plans.sequences import purchase_sequences
from salesmart.sources.star import CUSTOMER_SCHEMA, DATE_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, load_star, star_from_frames
from salesmart.streaming import sessions

UTC = dt.timezone.utc


def make_star(spark, facts=(), products=(), customers=()):
    return star_from_frames(spark.createDataFrame(facts, FACT_SCHEMA), spark.createDataFrame(products, PRODUCT_SCHEMA),
                            spark.createDataFrame(customers, CUSTOMER_SCHEMA), spark.createDataFrame([], DATE_SCHEMA))


def groups_of(links):
    """The smallest key reachable from each key, by repeated passes."""
    least = {k: k for pair in links for k in pair}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_linked_keys_share_their_smallest_key(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(200, 200), (7, 8), (8, 7)]
    got = {r.key: r.smallest for r in smallest_linked(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: v for k, v in groups_of(links).items() if any(k in link and link[0] != link[1] for link in links)}
    assert smallest_linked(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_persons_equal_those_of_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    names = ["ann", "anna", "hanna", "an", "bo", "bob", "b"]
    rows = [(k, rng.choice(names), rng.choice(names), rng.choice(["Ulm", "Bonn"]), "Germany") for k in range(40)]
    links = [(a[0], b[0]) for a, b in itertools.combinations(rows, 2)
             if a[3] == b[3] and edits(a[1], b[1]) + edits(a[2], b[2]) <= max_edits]
    least = groups_of(links)
    got = {r.customerkey: (r.person_key, r.key_count) for r in same_person_customers(make_star(spark, customers=rows), max_edits).collect()}
    persons = {k: least.get(k, k) for k, *_ in rows}
    assert got == {k: (p, sum(q == p for q in persons.values())) for k, p in persons.items()}


def test_persons_with_odd_rows(spark):
    long = "x" * 3000
    rows = [(1, "José", "Ruiz", "Lima", "Peru"), (2, " JOSÉ ", "Ruis", "lima", "Peru "), (3, "Jose", "Ruis", "Lima", "Peru"),
            (3, "Jose", "Ruis", "Lima", "Peru"), (3, "Ida", "Berg", "Oslo", "Norway"), (4, "Ida", "Bergh", "Oslo", "Norway"),
            (5, "Ida", "Berg", None, "Norway"), (6, "Ida", "Berg", None, "Norway"), (7, " ", "Berg", "Oslo", "Norway"),
            (8, long, "Berg", "Oslo", "Norway"), (9, long + "y", "Berg", "Oslo", "Norway"), (10, "Ida", "Berg", "Bergen", "Norway")]
    got = {r.customerkey: (r.person_key, r.key_count) for r in same_person_customers(make_star(spark, customers=rows)).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 2), 9: (8, 2), 10: (10, 1)}
    assert same_person_customers(make_star(spark)).count() == 0


def test_sequences_equal_those_of_every_customer(spark):
    rng = random.Random(4)
    start, arrival = dt.date(2024, 1, 20), dt.datetime(2025, 1, 1)
    bought = {(c, start + dt.timedelta(rng.randrange(60)), rng.randrange(5)) for c in range(30) for _ in range(rng.randint(6, 14))}
    bought |= {(99, start + dt.timedelta(d), p) for d in range(0, 60, 2) for p in range(5)}  # follows nearly everything
    facts = [(i, int(d.strftime("%Y%m%d")), p, c, 1, None, arrival) for i, (c, d, p) in enumerate(sorted(bought))]
    facts += facts[:20] + [(900, 20240231, 1, 5, 1, None, arrival), (901, None, 1, 5, 1, None, arrival), (902, 20240201, None, 5, 1, None, arrival)]
    followed = defaultdict(set)
    for c in {row[0] for row in bought}:
        rows = [row for row in bought if row[0] == c]
        ends = {((p,), d) for _, d, p in rows}
        for _ in range(2):
            ends = {(s + (p,), day) for s, d in ends for _, day, p in rows if 1 <= (day - d).days <= 10}
            for s, _ in ends:
                followed[s].add(c)
    expected = {s: len(c) for s, c in followed.items() if len(c) * 100 >= 20 * 31}
    got = purchase_sequences(make_star(spark, facts), min_percent=20, max_days=10).collect()
    assert {len(s) for s in expected} == {2, 3}
    assert len(got) == len(expected) and {tuple(r.products): r.customers for r in got} == expected
    assert purchase_sequences(make_star(spark)).count() == 0


def test_late_events_join_sessions_across_restarts(spark, scratch_dir):
    def at(hours, minutes=0):
        return dt.datetime(2024, 3, 30, 20) + dt.timedelta(hours=hours, minutes=minutes)

    arrivals = [[(1, at(0), 7), (2, at(10), 7), (3, at(0), 8), (4, at(6), 8)],  # two sessions for each user
                [(5, at(5), 7), (1, at(0), 7), (6, None, 7), (7, at(1), None)],  # joins those of user 7
                [(8, at(-5, -59), 7), (5, at(5, 1), 7)]]  # an earlier start, and an event repeated at another time
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, sessions.EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/{i}")
        stream = sessions.read_event_stream(spark, f"{scratch_dir}/in/*/*.parquet", max_files_per_trigger=1)
        sessions.start_sessions(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    got = sorted(tuple(r) for r in sessions.user_sessions(spark, f"{scratch_dir}/out").collect())
    assert got == [(7, at(-5, -59), at(10), 4), (8, at(0), at(0), 1), (8, at(6), at(6), 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", [
    (price_effects.late_arrival_restatement, price_effects.LATE_ARRIVAL_RESTATEMENT_SQL),
    (price_effects.price_realisation_by_product, price_effects.PRICE_REALISATION_BY_PRODUCT_SQL),
    (price_effects.sales_change_drivers, price_effects.SALES_CHANGE_DRIVERS_SQL)])
def test_sales_changes_match_sql(spark, data_dir, scale, report, sql):
    assert_same(report(load_star(spark, f"{data_dir}/{scale}")), f"{data_dir}/{scale}", sql)


def test_sales_changes_on_hand_worked_lines(spark):
    def line(key, product, quantity, total, arrived=dt.datetime(2023, 1, 1, tzinfo=UTC)):
        return (1, key, product, 1, quantity, None if total is None else Decimal(total), arrived)

    month_end = dt.datetime(2023, 6, 1, tzinfo=UTC)
    facts = [line(20220510, 1, 3, "10.00"), line(20230510, 1, 4, "15.00", month_end - dt.timedelta(microseconds=1)),
             line(20230511, 2, 1, "7.00", month_end), line(20220512, 3, 2, "5.00"), line(20230512, 1, None, "-1.00", month_end)]
    star = make_star(spark, facts, [(1, "a", " Pumps", Decimal("4.00")), (1, "a", "pumps", Decimal("4.00")), (2, "b", None, Decimal("1.00")),
                                    (2, "b", None, Decimal("2.00"))])
    drivers = {(r.order_year, r.category): [str(v) for v in r[2:]] for r in price_effects.sales_change_drivers(star).collect()}
    assert drivers == {  # a third more units of 10.00 are 3.33
        (2022, "pumps"): ["0.00", "10.00", "0.00", "0.00", "10.00"], (2022, None): ["0.00", "5.00", "0.00", "0.00", "5.00"],
        (2023, "pumps"): ["10.00", "15.00", "3.33", "1.67", "0.00"], (2023, None): ["5.00", "7.00", "0.00", "0.00", "2.00"]}
    closed = {(r.order_year, r.order_month): [str(v) for v in r[2:]] for r in price_effects.late_arrival_restatement(star).collect()}
    assert closed == {(2022, 5): ["0.00", "15.00", "2", "15.00", "None"], (2023, 5): ["15.00", "6.00", "2", "21.00", "40.00"]}
    prices = {r.productkey: [str(v) for v in r[1:]] for r in price_effects.price_realisation_by_product(star).collect()}
    assert prices == {1: ["1", "4.00", "2", "25.00", "28.00", "89.29", "2", "0"], 2: ["2", "None", "1", "7.00"] + ["None"] * 4,
                      3: ["0", "None", "1", "5.00"] + ["None"] * 4}
