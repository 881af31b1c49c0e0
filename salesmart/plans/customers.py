"""Customer reports: first and last orders, yearly cohorts, RFM scores and segments.

These use only rows whose date key is a real yyyyMMdd date, reading the date
from the key itself, so they need no calendar join. Scores that rank every
customer against all others count, for each distinct value, how many customers
lie above or below it with the blocked running sum of
:mod:`salesmart.operators.prefix`, instead of one window over all customers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import is_real_date_key, key_to_date, key_year
from salesmart.operators.lineage import materialised
from salesmart.operators.prefix import running_sum
from salesmart.plans import sqltext as sq
from salesmart.sources.star import Star

KEY = "salesorderdatekey"
ZERO = Decimal("0.00")


def _dated(fact: DataFrame) -> DataFrame:
    """Fact rows with a real date key, with order_date and order_year added."""
    return (fact.where(is_real_date_key(KEY))
            .withColumns({"order_date": key_to_date(KEY), "order_year": key_year(KEY)}))


_DATE_SQL = (f"CASE WHEN {sq.valid_key(KEY)} THEN "
             f"make_date({sq.key_year(KEY)}, {sq.key_month(KEY)}, CAST({KEY} % 100 AS INTEGER)) END")


# --- first and last order ----------------------------------------------------------------------

def customer_first_last_order(star: Star) -> DataFrame:
    """Each customer's first and latest order date, orders, active years and lines.

    A null customer key is one group. Only rows with a real date key count.
    """
    return (_dated(star.fact).groupBy("customerkey").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("salesorderkey").alias("orders"),
        F.count_distinct("order_year").alias("active_years"),
        F.count(F.lit(1)).alias("lines")))


CUSTOMER_FIRST_LAST_ORDER_SQL = f"""
SELECT customerkey, MIN({_DATE_SQL}) AS first_order_date, MAX({_DATE_SQL}) AS last_order_date,
       COUNT(DISTINCT salesorderkey) AS orders, COUNT(DISTINCT {KEY} // 10000) AS active_years, COUNT(*) AS lines
FROM factsalesorder WHERE {sq.valid_key(KEY)} GROUP BY customerkey
"""


# --- yearly cohorts ----------------------------------------------------------------------------

def cohort_retention_by_year(star: Star) -> DataFrame:
    """Customers by the year of their first order, and how many of them buy in each later year.

    The fact is first reduced to distinct (customer, year) pairs; a customer has
    at most a handful of years, so the per-customer window over those pairs is
    small however many lines a customer has. retention is active / cohort size.
    """
    years = (_dated(star.fact).where(F.col("customerkey").isNotNull())
             .select("customerkey", F.col("order_year").alias("activity_year")).distinct())
    first = F.min("activity_year").over(Window.partitionBy("customerkey"))
    cells = (years.withColumn("cohort_year", first)
             .groupBy("cohort_year", "activity_year")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("activity_year") == F.col("cohort_year"), F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_year"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort_year", "activity_year", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


COHORT_RETENTION_BY_YEAR_SQL = f"""
WITH y AS (
    SELECT DISTINCT customerkey, CAST({KEY} // 10000 AS INTEGER) AS activity_year
    FROM factsalesorder WHERE {sq.valid_key(KEY)} AND customerkey IS NOT NULL),
c AS (SELECT customerkey, MIN(activity_year) AS cohort_year FROM y GROUP BY customerkey),
s AS (SELECT cohort_year, COUNT(*) AS cohort_size FROM c GROUP BY cohort_year)
SELECT c.cohort_year, y.activity_year, s.cohort_size, COUNT(*) AS active_customers,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM y JOIN c USING (customerkey) JOIN s USING (cohort_year)
GROUP BY c.cohort_year, y.activity_year, s.cohort_size
"""


# --- recency, frequency and money --------------------------------------------------------------

def _score(count: Column, n: Column) -> Column:
    """1 + floor(5 x count / n): five bands of equal share, equal values equal scores."""
    return (F.lit(1) + F.floor(F.lit(5) * count / n)).cast("int")


def customer_rfm_scores(star: Star, as_of: dt.date | str = dt.date(2026, 1, 1)) -> DataFrame:
    """Score each customer one to five on recency, frequency and money before ``as_of``.

    last_order_date is the latest real order date before ``as_of``; days_since
    counts days from it to ``as_of``; order_count is distinct orders and
    monetary the summed line totals (0.00 if all are null). Among the n
    customers, r_score = 1 + floor(5 x (customers with larger days_since) / n),
    and f_score and m_score use customers with smaller order_count and
    monetary, so more recent, frequent and valuable customers score higher.

    The three measures are stacked into one histogram of (measure, value)
    counts, and one blocked running count over it gives, for every value, the
    customers below and above it; one join takes the scores back to the
    customers. No step sees all customers in one task.
    """
    as_of_date = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    per_customer = (_dated(star.fact)
                    .where(F.col("customerkey").isNotNull() & (F.col("order_date") < as_of_date))
                    .groupBy("customerkey").agg(
                        F.max("order_date").alias("last_order_date"),
                        F.count_distinct("salesorderkey").alias("order_count"),
                        F.coalesce(F.sum("salestotal"), F.lit(ZERO)).cast("decimal(28,2)").alias("monetary"))
                    .withColumn("days_since", F.datediff(as_of_date, F.col("last_order_date"))))
    per_customer = materialised(per_customer)
    # One row per customer and measure; the key orders each measure's values as integers.
    measures = F.array(
        F.struct(F.lit("r").alias("measure"), F.col("days_since").cast("long").alias("key")),
        F.struct(F.lit("f").alias("measure"), F.col("order_count").cast("long").alias("key")),
        F.struct(F.lit("m").alias("measure"), (F.col("monetary") * 100).cast("long").alias("key")))
    stacked = per_customer.select("*", F.explode(measures).alias("_m")).select("*", "_m.measure", "_m.key")
    hist = stacked.groupBy("measure", "key").agg(F.count(F.lit(1)).alias("_k"))
    ranked = running_sum(hist, ["measure"], "key", "_k", "_upto", group_total="_all")
    # Recency scores by customers with a larger gap; frequency and money by customers below.
    beaten = F.when(F.col("measure") == "r", F.col("_all") - F.col("_upto")).otherwise(F.col("_upto") - F.col("_k"))
    scores = ranked.select("measure", "key", _score(beaten, F.col("_all")).alias("_score"))
    joined = stacked.join(scores, ["measure", "key"])

    def pick(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("_score"))).alias(f"{measure}_score")

    return joined.groupBy("customerkey").agg(
        F.max("last_order_date").alias("last_order_date"),
        F.max("days_since").cast("int").alias("days_since"),
        F.max("order_count").alias("order_count"),
        F.max("monetary").alias("monetary"),
        pick("r"), pick("f"), pick("m"))


def customer_rfm_scores_sql(as_of: str = "2026-01-01") -> str:
    return f"""
WITH c AS (
    SELECT customerkey, MAX({_DATE_SQL}) AS last_order_date, COUNT(DISTINCT salesorderkey) AS order_count,
           COALESCE(SUM(salestotal), 0.00) AS monetary
    FROM factsalesorder
    WHERE {sq.valid_key(KEY)} AND customerkey IS NOT NULL AND {_DATE_SQL} < DATE '{as_of}'
    GROUP BY customerkey),
d AS (SELECT *, CAST(DATE '{as_of}' - last_order_date AS INTEGER) AS days_since, COUNT(*) OVER () AS n FROM c)
SELECT customerkey, last_order_date, days_since, order_count, monetary,
       CAST(1 + (5 * (RANK() OVER (ORDER BY days_since DESC) - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY order_count ASC) - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY monetary ASC) - 1)) // n AS INTEGER) AS m_score
FROM d
"""


CUSTOMER_RFM_SCORES_SQL = customer_rfm_scores_sql()


# --- segments ----------------------------------------------------------------------------------

# Segment names, tested in this order; the first that matches a customer's
# (r_score, f_score, m_score) wins, and every customer matches the last.
SEGMENTS = (
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "r >= 3 AND f >= 4"),
    ("big_spenders", "m >= 4"),
    ("new", "r >= 4 AND f <= 2"),
    ("at_risk", "r <= 2 AND (f >= 3 OR m >= 3)"),
    ("lost", "r <= 2"),
    ("regular", "TRUE"),
)


def customer_segments(star: Star, as_of: dt.date | str = dt.date(2026, 1, 1)) -> DataFrame:
    """One segment per customer from the RFM scores, by the rules in :data:`SEGMENTS`.

    Champions buy recently, often and much; loyal customers buy often and not
    long ago; big spenders spend much; new customers bought recently but
    rarely; at-risk customers were frequent or valuable but have not bought for
    long; lost customers have not bought for long; the rest are regular.
    Columns: customerkey, segment, r_score, f_score, m_score, days_since,
    order_count, monetary.
    """
    scores = customer_rfm_scores(star, as_of).withColumns(
        {"r": F.col("r_score"), "f": F.col("f_score"), "m": F.col("m_score")})
    segment = None
    for name, rule in SEGMENTS[:-1]:
        segment = (F.when(F.expr(rule), F.lit(name)) if segment is None
                   else segment.when(F.expr(rule), F.lit(name)))
    segment = segment.otherwise(F.lit(SEGMENTS[-1][0]))
    return scores.select("customerkey", segment.alias("segment"), "r_score", "f_score", "m_score",
                         "days_since", "order_count", "monetary")


def customer_segments_sql(as_of: str = "2026-01-01") -> str:
    cases = " ".join(f"WHEN {rule} THEN '{name}'" for name, rule in SEGMENTS[:-1])
    return f"""
SELECT customerkey, CASE {cases} ELSE '{SEGMENTS[-1][0]}' END AS segment, r AS r_score, f AS f_score,
       m AS m_score, days_since, order_count, monetary
FROM (SELECT *, r_score AS r, f_score AS f, m_score AS m FROM ({customer_rfm_scores_sql(as_of)}))
"""


CUSTOMER_SEGMENTS_SQL = customer_segments_sql()
