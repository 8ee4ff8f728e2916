"""Shop reports: catalog, reviews, wishes and the rights of customer logins.

The shop keeps several kinds of rows in one table each: ``links`` ties products to categories,
tags and images, ``codes`` names categories, tags, roles and sets of rights, ``feedback``
holds reviews and wishes. Rows are summed up per product before any join, so a product with
many tags never multiplies its images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_catalog(products: DataFrame, links: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per product with sorted lists of category names, tag names and image URLs.

    A category or tag linked twice counts once; equal names of different codes all stay.
    """
    named = (links.filter(F.col("kind").isin("category", "tag")).select("product_id", "kind", "code_id").distinct()
             .join(codes.select("code_id", "kind", F.col("name").alias("value")), ["code_id", "kind"]))
    images = links.filter(F.col("kind") == "image").select("product_id", "kind", F.col("image_url").alias("value"))
    entries = named.select("product_id", "kind", "value").union(images)
    lists = entries.groupBy("product_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col("value")))).alias(name)
        for kind, name in (("category", "categories"), ("tag", "tags"), ("image", "images"))])
    empty = F.array().cast("array<string>")
    return products.select("product_id", "name", "unit_price").join(lists, "product_id", "left").select(
        "product_id", "name", "unit_price",
        *[F.coalesce(c, empty).alias(c) for c in ("categories", "tags", "images")])


def review_summary(feedback: DataFrame) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating and a count per star.

    A null rating or one outside 1 to 5 counts as not rated.
    """
    rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    stars = [F.count_if(F.col("rating") == s).alias(f"stars_{s}") for s in range(1, 6)]
    return feedback.filter(F.col("kind") == "review").groupBy("product_id").agg(
        F.count("*").alias("reviews"), F.count(rating).alias("rated"), F.avg(rating).alias("mean_rating"), *stars)


def _wishes(feedback: DataFrame) -> DataFrame:
    return feedback.filter(F.col("kind") == "wish").select("product_id", "customer_id").distinct()


def wishlist_demand(feedback: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products that the most different customers wish for; ties to the lower id."""
    demand = _wishes(feedback).groupBy("product_id").agg(F.count("customer_id").alias("customers"))
    order = [F.desc("customers"), F.asc("product_id")]
    top = demand.join(products.select("product_id", "name"), "product_id").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "product_id", "name", "customers")


def also_wished_products(feedback: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` others that the most of its customers also wish for.

    Wishes meet by customer, who has some hundreds at most, never by product: a product that
    everybody wants adds one row per other wish of its customers. Each pair is counted once
    and then read from both sides.
    """
    wishes = _wishes(feedback)
    other = wishes.withColumnRenamed("product_id", "other_product_id")
    pairs = (wishes.join(other, "customer_id").filter("product_id < other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("customers")))
    both = pairs.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")).select(
        F.when(F.col("turned"), F.col("other_product_id")).otherwise(F.col("product_id")).alias("product_id"),
        F.when(F.col("turned"), F.col("product_id")).otherwise(F.col("other_product_id")).alias("other_product_id"),
        "customers")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_product_id"))
    return both.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "product_id", "rank", "other_product_id", "customers")


def customer_authorities(customers: DataFrame, codes: DataFrame) -> DataFrame:
    """Each customer's role and whether it may read, write, update and delete.

    Null flags take their declared defaults; without a role or a set of rights they stay null.
    """
    defaults = {"read": True, "write": False, "update": False, "delete": False}
    rights = codes.filter(F.col("kind") == "authority").select(F.col("code_id").alias("authority_id"), *[
        F.coalesce(f"authority_{name}", F.lit(value)).alias(f"can_{name}") for name, value in defaults.items()])
    roles = codes.filter(F.col("kind") == "role").select(
        F.col("code_id").alias("role_id"), F.col("name").alias("role_name"), "authority_id")
    return customers.select("customer_id", "role_id").join(
        roles.join(rights, "authority_id", "left"), "role_id", "left").select(
        "customer_id", "role_name", *[f"can_{name}" for name in defaults])
