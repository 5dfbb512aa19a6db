"""Customers that are registered more than once, also with typing errors in the name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.similar import similar_texts
from starloom.plans.customers import clean_customers, read_customer_table
from starloom.session import new_work_dir

#: What the cleaning makes of a missing name or city.
_MISSING = "Nan"


def person_ids(clean: DataFrame, edits_share: float = 0.1) -> DataFrame:
    """``customer_id``, ``person_id`` and ``person_records`` for every customer id.

    Two ids are one person if they have records of the same city whose names are equal or differ by
    at most ``edits_share`` of the longer one's characters, and so are ids that such links connect.
    A person bears the smallest id. Missing names and cities link nothing.
    """
    customers = clean.where("customer_id IS NOT NULL").select("customer_id", "city", "name").distinct()
    known = customers.where((F.col("city") != _MISSING) & (F.col("name") != _MISSING))
    # equal names need one link each, to the first customer that bears the name
    named = known.groupBy("city", "name").agg(F.min("customer_id").alias("first_id")).checkpoint()
    same = known.join(named, ["city", "name"]).select(F.col("customer_id").alias("a"), F.col("first_id").alias("b"))
    pairs = similar_texts(named, "city", "name", edits_share).withColumnRenamed("group", "city")
    for side in ("a", "b"):
        first = named.select("city", F.col("name").alias(side), F.col("first_id").alias(f"{side}_id"))
        pairs = pairs.join(first, ["city", side])
    links = same.union(pairs.select("a_id", "b_id"))
    roots = connected_components(links).withColumnRenamed("node", "customer_id")
    found = customers.select("customer_id").distinct().join(roots, "customer_id", "left")
    found = found.withColumn("root", F.coalesce("root", "customer_id")).checkpoint()
    people = found.groupBy("root").agg(F.min("customer_id").alias("person_id"), F.count(F.lit(1)).alias("person_records"))
    return found.join(people, "root").select("customer_id", "person_id", "person_records")


def merge_customer_records(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned customer rows with their ``person_id`` and return every customer's person."""
    clean = clean_customers(read_customer_table(spark, source_dir)).checkpoint()
    people = person_ids(clean).checkpoint()
    rows = clean.join(people.select("customer_id", "person_id"), "customer_id", "left")
    rows.write.mode("overwrite").parquet(path or new_work_dir(spark, "customers_with_person"))
    return people
