"""Publishing a clean star, and refreshing the stored mart."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from oracle import assert_same
from salesmart.plans import clean_star
from salesmart.sinks import versions
from salesmart.sinks.tables import StoredTable
from salesmart.sources.star import load_star


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_star_keeps_each_fact_once(spark, data_dir, scratch_dir, scale):
    folder, path = f"{data_dir}/{scale}", f"{scratch_dir}/clean"
    star = load_star(spark, folder)
    assert_same(clean_star.publish_clean_star(spark, star, path), folder, clean_star.PUBLISH_CLEAN_STAR_SQL)
    clean = versions.read_tables(spark, path, star.tables())
    fact = clean["factsalesorder"]
    joined = (fact.join(clean["dimproduct"], "productkey").join(clean["dimcustomer"], "customerkey")
              .join(clean["dimdate"], fact["salesorderdatekey"] == clean["dimdate"]["datekey"]))
    assert joined.count() == fact.count()
    aside = versions.read_tables(spark, path, [f"{t}_set_aside" for t in star.tables()])
    for name, df in star.tables().items():
        rest = aside[f"{name}_set_aside"]
        assert rest.where("reason IS NULL").count() == 0
        together = clean[name].unionByName(rest.drop("reason"))
        assert together.count() == df.distinct().count() and together.exceptAll(df.distinct()).count() == 0
