"""Command line: run the mart job or store one report.

    spark-submit --py-files salesmart.zip -m salesmart mart --source /data/sales --root /warehouse
    python -m salesmart report --source /data/sales --root /warehouse --name top_product_per_year

``mart`` creates the namespace and every mart table that is missing or
incomplete and prints one line per table; ``report`` stores one report of
:mod:`salesmart.jobs` as a table if it is absent. The Spark session is built
with :data:`salesmart.session.RECOMMENDED_CONF` unless those keys are already set.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from salesmart import jobs, mart
from salesmart.session import RECOMMENDED_CONF
from salesmart.sinks.tables import ensure_namespace, write_if_absent
from salesmart.sources import load_star


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("salesmart")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("mart", "report"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder holding the star tables")
        p.add_argument("--root", required=True, help="shared folder that holds the reporting namespaces")
        p.add_argument("--namespace", default=mart.DEFAULT_NAMESPACE)
        if name == "report":
            p.add_argument("--name", required=True, help="report name, such as top_product_per_year")
    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "mart":
        mart.resume_sales_mart(spark, load_star(spark, args.source), args.root, args.namespace, catalog=True).show(truncate=False)
    else:
        run = getattr(jobs, f"run_{args.name}", None)
        if run is None:
            parser.error(f"no report named {args.name}")
        ensure_namespace(spark, args.root, args.namespace)
        created, stored = write_if_absent(run(spark, args.source), args.root, args.namespace, args.name)
        print(f"{args.namespace}.{args.name}: {'created' if created else 'already present'}, {stored.count()} rows")


if __name__ == "__main__":
    main()
