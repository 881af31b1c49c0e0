"""Runnable entry points: each reads the star from a folder and runs one report or job.

Every function takes ``(spark, source)`` where ``source`` is a folder holding
the star tables as Parquet, and returns a DataFrame. Reports use their default
parameters; call the report functions in :mod:`salesmart.plans` directly for
others. Jobs that store tables write under :func:`salesmart.session.work_root`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart import mart, mart_refresh
from salesmart.plans import (
    analytics, approximate, baskets, clean_star, customer_changes, customers, forecast, lifecycle, lookups, price_effects, quality,
    recommendations, reports, residence, same_person, sequences, summaries)
from salesmart.session import work_root
from salesmart.sinks import incremental, partitioned, versions
from salesmart.sinks.tables import ensure_namespace, write_if_absent
from salesmart.sources import calendar, order_tables
from salesmart.sources.star import CUSTOMER, FACT, FACT_SCHEMA, load_star, read_table, require_arrival, star_row_counts, table_path
from salesmart.streaming import daily, ingest, sessions


def _star(spark: SparkSession, source: str):
    return load_star(spark, source)


# Lookups.

def run_product_catalog(spark: SparkSession, source: str) -> DataFrame:
    return lookups.product_catalog(_star(spark, source))


def run_customer_names(spark: SparkSession, source: str) -> DataFrame:
    return lookups.customer_names(_star(spark, source))


def run_dates_in_year(spark: SparkSession, source: str) -> DataFrame:
    return lookups.dates_in_year(_star(spark, source))


def run_sales_row_count(spark: SparkSession, source: str) -> DataFrame:
    return lookups.sales_row_count(_star(spark, source))


def run_customer_countries(spark: SparkSession, source: str) -> DataFrame:
    return lookups.customer_countries(_star(spark, source))


def run_products_above_price(spark: SparkSession, source: str) -> DataFrame:
    return lookups.products_above_price(_star(spark, source))


def run_sales_above_quantity(spark: SparkSession, source: str) -> DataFrame:
    return lookups.sales_above_quantity(_star(spark, source))


def run_customers_in_city(spark: SparkSession, source: str) -> DataFrame:
    return lookups.customers_in_city(_star(spark, source))


def run_days_in_month(spark: SparkSession, source: str) -> DataFrame:
    return lookups.days_in_month(_star(spark, source))


def run_products_in_categories(spark: SparkSession, source: str) -> DataFrame:
    return lookups.products_in_categories(_star(spark, source))


# Join and aggregate reports.

def run_list_price_sales_by_product(spark: SparkSession, source: str) -> DataFrame:
    return reports.list_price_sales_by_product(_star(spark, source))


def run_order_count_by_customer(spark: SparkSession, source: str) -> DataFrame:
    return reports.order_count_by_customer(_star(spark, source))


def run_top_products(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_products(_star(spark, source))


def run_avg_quantity_by_year(spark: SparkSession, source: str) -> DataFrame:
    return reports.avg_quantity_by_year(_star(spark, source))


def run_avg_quantity_by_order_year(spark: SparkSession, source: str) -> DataFrame:
    return reports.avg_quantity_by_order_year(_star(spark, source))


def run_customers_above_spend(spark: SparkSession, source: str) -> DataFrame:
    return reports.customers_above_spend(_star(spark, source))


def run_sales_by_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.sales_by_month(_star(spark, source))


def run_unsold_products(spark: SparkSession, source: str) -> DataFrame:
    return reports.unsold_products(_star(spark, source))


def run_unsold_products_strict(spark: SparkSession, source: str) -> DataFrame:
    return reports.unsold_products_strict(_star(spark, source))


def run_order_count_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    return reports.order_count_by_weekday(_star(spark, source))


def run_top_category_by_orders(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_category_by_orders(_star(spark, source))


def run_customers_ordering_in_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.customers_ordering_in_month(_star(spark, source))


# Analytical reports.

def run_product_monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    return analytics.product_monthly_growth(_star(spark, source))


def run_product_monthly_growth_adjacent(spark: SparkSession, source: str) -> DataFrame:
    return analytics.product_monthly_growth(_star(spark, source), adjacent=True)


def run_category_weekday_average(spark: SparkSession, source: str) -> DataFrame:
    return analytics.category_weekday_average(_star(spark, source))


def run_product_category_contribution(spark: SparkSession, source: str) -> DataFrame:
    return analytics.product_category_contribution(_star(spark, source))


def run_product_category_share(spark: SparkSession, source: str) -> DataFrame:
    return analytics.product_category_share(_star(spark, source))


def run_multi_year_customers(spark: SparkSession, source: str) -> DataFrame:
    return analytics.multi_year_customers(_star(spark, source))


def run_weekend_stronger_products(spark: SparkSession, source: str) -> DataFrame:
    return analytics.weekend_stronger_products(_star(spark, source))


def run_top_product_per_year(spark: SparkSession, source: str) -> DataFrame:
    return analytics.top_product_per_year(_star(spark, source))


def run_declining_customers(spark: SparkSession, source: str) -> DataFrame:
    return analytics.declining_customers(_star(spark, source))


def run_declining_customers_adjacent(spark: SparkSession, source: str) -> DataFrame:
    return analytics.declining_customers(_star(spark, source), adjacent=True)


def run_category_month_pivot(spark: SparkSession, source: str) -> DataFrame:
    return analytics.category_month_pivot(_star(spark, source))


def run_category_year_country_sales(spark: SparkSession, source: str) -> DataFrame:
    return analytics.category_year_country_sales(_star(spark, source))


def run_category_year_country_sales_all(spark: SparkSession, source: str) -> DataFrame:
    return analytics.category_year_country_sales(_star(spark, source), match_all=True)


# Loading and data quality.

def run_load_sales_star(spark: SparkSession, source: str) -> DataFrame:
    return star_row_counts(_star(spark, source))


# The clean-up jobs store their tables under the namespace "quality" and return the stored rows of the first.

def store_cleaned(root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Store each table under ``root`` if absent; returns the stored rows of the first."""
    return [write_if_absent(df, root, "quality", name)[1] for name, df in tables.items()][0]


def run_quarantine_invalid_date_keys(spark: SparkSession, source: str) -> DataFrame:
    """Store the fact rows with impossible order dates, and apart from them the valid rows."""
    star = _star(spark, source)
    return store_cleaned(work_root(spark, "quality"), {
        "invalid_date_keys": quality.quarantine_invalid_date_keys(star), "factsalesorder": quality.valid_date_key_rows(star)})


def run_dedupe_fact_lines(spark: SparkSession, source: str) -> DataFrame:
    """Store each distinct fact row once, and the number of copies left out."""
    star, root, counted = _star(spark, source), work_root(spark, "quality"), Observation()
    lines = store_cleaned(root, {"factsalesorder": quality.dedupe_fact_lines(star, counted)})
    store_cleaned(root, {"copies_removed": quality.copies_removed(star, counted)})
    return lines


def run_conform_products(spark: SparkSession, source: str) -> DataFrame:
    """Store one clean row per product, and the products whose prices conflict."""
    star = _star(spark, source)
    return store_cleaned(work_root(spark, "quality"), {
        "dimproduct": quality.conform_products(star), "conflicting_prices": quality.conflicting_price_keys(star)})


def run_conform_customers(spark: SparkSession, source: str) -> DataFrame:
    """Store one clean row per customer."""
    return store_cleaned(work_root(spark, "quality"), {"dimcustomer": quality.conform_customers(_star(spark, source))})


def run_referential_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.referential_integrity_report(_star(spark, source))


def run_facts_without_dimension_match(spark: SparkSession, source: str) -> DataFrame:
    """Store the fact rows that a dimension join would lose."""
    return store_cleaned(work_root(spark, "quality"), {
        "unmatched_facts": quality.facts_without_dimension_match(_star(spark, source))})


def run_column_profile(spark: SparkSession, source: str) -> DataFrame:
    return quality.column_profile(_star(spark, source))


def run_duplicate_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_dimension_keys(_star(spark, source))


def run_namesake_customers(spark: SparkSession, source: str) -> DataFrame:
    return quality.namesake_customers(_star(spark, source))


def run_arrival_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source)
    require_arrival(star.fact)
    return quality.arrival_delay_profile(star)


# The mart. Each run stores its tables under a new folder below the session's
# checkpoint folder, so one run never hands back another input's tables.

def run_ensure_reporting_namespace(spark: SparkSession, source: str) -> DataFrame:
    return mart.ensure_reporting_namespace(spark, source, work_root(spark, "mart"))


def run_build_sales_mart(spark: SparkSession, source: str) -> DataFrame:
    return mart.build_sales_mart(spark, _star(spark, source), work_root(spark, "mart"))


def run_resume_sales_mart(spark: SparkSession, source: str) -> DataFrame:
    return mart.resume_sales_mart(spark, _star(spark, source), work_root(spark, "mart"))


def _store_one(spark: SparkSession, source: str, rows, name: str) -> DataFrame:
    root = work_root(spark, "mart")
    ensure_namespace(spark, root, mart.DEFAULT_NAMESPACE)
    return mart.store_mart_table(_star(spark, source), rows, root, mart.DEFAULT_NAMESPACE, name)[1]


def run_mart_month_over_month_sales(spark: SparkSession, source: str) -> DataFrame:
    return _store_one(spark, source, mart.month_over_month_sales, mart.MartTables.month_over_month)


def run_mart_avg_sales_per_weekday_per_category(spark: SparkSession, source: str) -> DataFrame:
    return _store_one(spark, source, mart.avg_sales_per_weekday_per_category, mart.MartTables.weekday_average)


def run_mart_percentage_contribution(spark: SparkSession, source: str) -> DataFrame:
    return _store_one(spark, source, mart.percentage_contribution, mart.MartTables.contribution)


def run_mart_orders_in_three_diff_years(spark: SparkSession, source: str) -> DataFrame:
    return _store_one(spark, source, mart.orders_in_three_diff_years, mart.MartTables.multi_year)


def run_store_report_if_absent(spark: SparkSession, source: str) -> DataFrame:
    """Store the top product of each year as table top_product_per_year, if absent."""
    return _store_one(spark, source, analytics.top_product_per_year, "top_product_per_year")


# Summaries, customers, baskets, approximations and the forecast.

def run_order_summary(spark: SparkSession, source: str) -> DataFrame:
    return summaries.order_summary(_star(spark, source))


def run_product_totals_by_key(spark: SparkSession, source: str) -> DataFrame:
    return summaries.product_totals_by_key(_star(spark, source))


def run_running_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    return summaries.running_monthly_sales(_star(spark, source))


def run_sales_by_country_month(spark: SparkSession, source: str) -> DataFrame:
    return summaries.sales_by_country_month(_star(spark, source))


def run_sales_rollup_category_year(spark: SparkSession, source: str) -> DataFrame:
    return summaries.sales_rollup_category_year(_star(spark, source))


def run_category_year_over_year(spark: SparkSession, source: str) -> DataFrame:
    return summaries.category_year_over_year(_star(spark, source))


def run_customer_first_last_order(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_first_last_order(_star(spark, source))


def run_cohort_retention_by_year(spark: SparkSession, source: str) -> DataFrame:
    return customers.cohort_retention_by_year(_star(spark, source))


def run_customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_rfm_scores(_star(spark, source))


def run_customer_segments(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_segments(_star(spark, source))


def run_product_pair_affinity(spark: SparkSession, source: str) -> DataFrame:
    return baskets.product_pair_affinity(_star(spark, source))


def run_frequent_product_sets(spark: SparkSession, source: str) -> DataFrame:
    return baskets.frequent_sets(_star(spark, source))


def run_approx_distinct_customers_by_month(spark: SparkSession, source: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_month(_star(spark, source))


def run_approx_distinct_orders_by_category(spark: SparkSession, source: str) -> DataFrame:
    return approximate.approx_distinct_orders_by_category(_star(spark, source))


def run_approx_line_total_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return approximate.approx_line_total_quantiles(_star(spark, source))


def run_heavy_hitter_products(spark: SparkSession, source: str) -> DataFrame:
    return approximate.heavy_hitter_products(_star(spark, source))


def run_monthly_category_sales_forecast(spark: SparkSession, source: str) -> DataFrame:
    return forecast.monthly_category_sales_forecast(_star(spark, source))


def run_generate_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Generate the calendar from the fact's order dates and store it as table dimdate."""
    root = work_root(spark, "calendar")
    ensure_namespace(spark, root, "star")
    rows = calendar.generate_calendar(read_table(spark, FACT, source))
    return write_if_absent(rows, root, "star", "dimdate")[1]


# Loading the warehouse: building the star, partitioned and incremental loads, streams.

def run_build_star_from_order_tables(spark: SparkSession, source: str) -> DataFrame:
    """Shape the order tables under ``source`` into the star and store its four tables."""
    root = work_root(spark, "star")
    ensure_namespace(spark, root, "star")
    built = order_tables.star_from_order_tables(spark, order_tables.read_order_tables(spark, source))
    stored = {name: write_if_absent(df, root, "star", name)[1] for name, df in built.tables().items()}
    return mart.row_counts(stored)


def run_write_fact_partitioned_by_month(spark: SparkSession, source: str) -> DataFrame:
    path = f"{work_root(spark, 'fact-by-month')}/factsalesorder"
    partitioned.write_by_month(read_table(spark, FACT, source), path)
    return partitioned.partition_counts(spark, path)


def run_incremental_fact_load(spark: SparkSession, source: str, loads: int = 3) -> DataFrame:
    """Load the fact in ``loads`` arrival-time slices, the last one past the latest arrival."""
    fact = require_arrival(read_table(spark, FACT, source))
    first, last = fact.agg(F.unix_micros(F.min("loadedat")), F.unix_micros(F.max("loadedat"))).first()
    path = f"{work_root(spark, 'incremental')}/factsalesorder"
    if first is not None:
        for i in range(1, loads + 1):
            incremental.load_increment(fact, path, first + (last - first) * i // loads)
    return incremental.read_loaded(spark, path, FACT_SCHEMA)


def run_stream_fact_ingest(spark: SparkSession, source: str) -> DataFrame:
    root = work_root(spark, "ingest")
    stream = ingest.read_fact_stream(spark, table_path(spark, source, FACT))
    ingest.start_ingest(stream, f"{root}/factsalesorder", f"{root}/_checkpoint").awaitTermination()
    return ingest.read_ingested(spark, f"{root}/factsalesorder")


def run_stream_daily_sales_with_cutoff(spark: SparkSession, source: str) -> DataFrame:
    root = work_root(spark, "daily")
    stream = ingest.read_fact_stream(spark, table_path(spark, source, FACT))
    daily.start_daily_sales(stream, f"{root}/daily_partials", f"{root}/_checkpoint").awaitTermination()
    return daily.daily_sales(spark, f"{root}/daily_partials")


def run_return_rate_by_category(spark: SparkSession, source: str) -> DataFrame:
    return summaries.return_rate_by_category(_star(spark, source))


def run_basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    return summaries.basket_size_distribution(_star(spark, source))


def run_merge_customer_changes(spark: SparkSession, source: str) -> DataFrame:
    """Merge the delivered customers (dimcustomer) into the table as it stood before (customermaster)."""
    path = f"{work_root(spark, 'customers')}/dimcustomer"
    before = spark.read.parquet(f"{source}/customermaster.parquet").select(*customer_changes.COLUMNS)
    versions.commit_version(before, path)
    return customer_changes.merge_into_table(spark, path, read_table(spark, CUSTOMER, source).select(*customer_changes.COLUMNS))


def run_customer_history_scd2(spark: SparkSession, source: str) -> DataFrame:
    """The dated history of all customer deliveries (customerdelivery), stored as a table."""
    path = f"{work_root(spark, 'customer-history')}/dimcustomer_history"
    history, conflicts = customer_changes.history_of_deliveries(spark.read.parquet(f"{source}/customerdelivery.parquet"))
    versions.commit_version(conflicts, f"{path}/_quarantine")
    versions.commit_version(history, path)
    return versions.read_current(spark, path)


def run_refresh_sales_mart(spark: SparkSession, source: str, built_until: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Build the mart from the lines that arrived before ``built_until``, then refresh it for the rest."""
    star, root = _star(spark, source), work_root(spark, "mart")
    mart.build_sales_mart(spark, replace(star, fact=star.fact.where(F.col("loadedat") < F.lit(built_until))), root)
    return mart_refresh.refresh_sales_mart(spark, star, root, built_until)


def run_publish_clean_star(spark: SparkSession, source: str) -> DataFrame:
    return clean_star.publish_clean_star(spark, _star(spark, source), work_root(spark, "clean-star"))


def run_recommend_products(spark: SparkSession, source: str) -> DataFrame:
    return recommendations.recommend_products(_star(spark, source))


def run_sales_by_country_at_order(spark: SparkSession, source: str) -> DataFrame:
    return residence.sales_by_country_at_order(_star(spark, source), spark.read.parquet(f"{source}/customerdelivery.parquet"))


def run_customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    return lifecycle.customer_lifetime_value(_star(spark, source))


def run_category_buyer_overlap(spark: SparkSession, source: str) -> DataFrame:
    return approximate.category_buyer_overlap(_star(spark, source))


def run_repurchase_survival(spark: SparkSession, source: str) -> DataFrame:
    return lifecycle.repurchase_survival(_star(spark, source))


def run_same_person_customers(spark: SparkSession, source: str) -> DataFrame:
    return same_person.same_person_customers(_star(spark, source))


def run_purchase_sequences(spark: SparkSession, source: str) -> DataFrame:
    return sequences.purchase_sequences(_star(spark, source))


def run_stream_user_sessions(spark: SparkSession, source: str) -> DataFrame:
    root = work_root(spark, "sessions")
    stream = sessions.read_event_stream(spark, f"{source}/events.parquet")
    sessions.start_sessions(stream, f"{root}/events", f"{root}/_checkpoint").awaitTermination()
    return sessions.user_sessions(spark, f"{root}/events")


def run_late_arrival_restatement(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source)
    require_arrival(star.fact)
    return price_effects.late_arrival_restatement(star)


def run_price_realisation_by_product(spark: SparkSession, source: str) -> DataFrame:
    return price_effects.price_realisation_by_product(_star(spark, source))


def run_sales_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    return price_effects.sales_change_drivers(_star(spark, source))
