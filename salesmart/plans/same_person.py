"""Customer keys that look like one person, delivered with slightly different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import nfc, strip_space
from salesmart.operators.components import smallest_linked
from salesmart.operators.lineage import materialised
from salesmart.sources.star import Star

NAMES = ("firstname", "lastname")
PLACE = ("city", "countryregion")


def shortened(text: Column, max_edits: int) -> Column:
    """Hashes of ``text`` and of all texts that dropping up to ``max_edits`` of its characters gives.

    Two texts at most ``max_edits`` insertions, deletions or replacements apart have one of these in common.
    """
    def drop_one(t: Column) -> Column:  # the last position lies behind the text and drops nothing
        return F.transform(F.sequence(F.lit(1), F.length(t) + 1), lambda i: F.overlay(t, F.lit(""), i, F.lit(1)))

    texts = F.array(text)
    for _ in range(max_edits - 1):
        texts = F.array_distinct(F.flatten(F.transform(texts, drop_one)))
    if max_edits > 0:  # the last step keeps hashes only, so that a very long name stays small
        texts = F.flatten(F.transform(texts, lambda t: F.transform(
            F.sequence(F.lit(1), F.length(t) + 1), lambda i: F.xxhash64(F.overlay(t, F.lit(""), i, F.lit(1))))))
    else:
        texts = F.transform(texts, lambda t: F.xxhash64(t))
    return F.array_distinct(texts)


def similar_names(people: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of ``person`` whose place is equal and whose names are at most ``max_edits`` steps apart in all.

    ``people`` holds each combination of names and place once. Only names that share a shortened form are
    compared, and few different names do, however many customers live in a city.
    """
    known = people.withColumn("id", F.unhex(F.md5(F.to_json(F.struct(*NAMES, *PLACE)))))
    forms = known.select("id", F.explode(shortened(F.concat_ws("\n", *NAMES), max_edits)).alias("form"), F.xxhash64(*PLACE).alias("place"))
    pairs = (forms.alias("a").join(forms.alias("b"), ["form", "place"]).where("a.id < b.id")
             .select(F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id")).distinct())
    a, b = (known.select([F.col(c).alias(f"{side}_{c}") for c in known.columns]) for side in ("left", "right"))
    first, last = (F.levenshtein(f"left_{n}", f"right_{n}", max_edits) for n in NAMES)  # -1 when further apart
    same_place = [F.col(f"left_{c}") == F.col(f"right_{c}") for c in PLACE]
    return (pairs.join(a, "left_id").join(b, "right_id")
            .where(same_place[0] & same_place[1] & (first >= 0) & (last >= 0) & (first + last <= max_edits))
            .select("left_person", "right_person"))


def same_person_customers(star: Star, max_edits: int = 1) -> DataFrame:
    """Each customer key with the smallest key of its person (``person_key``) and that person's number of keys.

    Two keys belong together if a row of each names the same city and country, and first and last name
    differ by at most ``max_edits`` characters in all. Letter case, outer white space and the way accents are
    stored make no difference. Keys also belong together through a third one. Rows that lack a
    name or place link nothing; their keys still get a row.
    """
    cleaned = [F.lower(strip_space(nfc(F.col(c)))).alias(c) for c in (*NAMES, *PLACE)]
    rows = star.customer.select("customerkey", *cleaned)
    filled = materialised(rows.where(" AND ".join(f"{c} <> ''" for c in (*NAMES, *PLACE))).distinct())
    people = materialised(filled.groupBy(*NAMES, *PLACE).agg(F.min("customerkey").alias("person")))
    namesakes = filled.join(people, [*NAMES, *PLACE]).select("customerkey", "person")
    groups = smallest_linked(namesakes.unionAll(similar_names(people, max_edits)))
    keys = star.customer.select("customerkey").distinct()
    found = materialised(keys.join(groups, F.col("customerkey") == F.col("key"), "left")
                         .select("customerkey", F.coalesce("smallest", "customerkey").alias("person_key")))
    sizes = found.groupBy("person_key").agg(F.count("*").alias("key_count"))
    return found.join(sizes, "person_key").select("customerkey", "person_key", "key_count")
