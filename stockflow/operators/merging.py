"""Merge products that are listed more than once, with everything that refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import ci_ai

#: Tables whose rows name a product.
PRODUCT_TABLES = ("stock_levels", "stock_movements", "stock_transfers", "product_feedback", "product_links")


def duplicate_products(products: DataFrame) -> DataFrame:
    """Products to merge away, each with the one that stays: the lowest id under the same SKU.

    SKUs are compared ignoring case and accents. Products without a SKU have no duplicate.
    """
    coded = products.filter("sku IS NOT NULL").select("product_id", ci_ai("sku").alias("_sku"))
    stays = coded.groupBy("_sku").agg(F.min("product_id").alias("kept_product_id"), F.count("*").alias("_n")).filter("_n > 1")
    return coded.join(stays, "_sku").filter("product_id <> kept_product_id").select("product_id", "kept_product_id")


def count_references(merged: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``merged`` with the number of rows that name each product, repeated rows included.

    Tasks count before anything is shuffled, so a product that fills a table costs a row per task.
    """
    named = reduce(DataFrame.unionByName, [tables[name].groupBy("product_id").count() for name in PRODUCT_TABLES])
    rows = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
    return merged.join(named, "product_id", "left").groupBy("product_id", "kept_product_id").agg(rows.alias("moved_rows"))


def _renamed(table: DataFrame, merged: DataFrame) -> DataFrame:
    """``table`` under the ids of the products that stay; ``_moved`` tells which rows changed."""
    return table.join(merged.select("product_id", "kept_product_id"), "product_id", "left").select(
        F.coalesce("kept_product_id", "product_id").alias("product_id"), *[c for c in table.columns if c != "product_id"],
        F.col("kept_product_id").isNotNull().alias("_moved"))


def _summed_levels(levels: DataFrame) -> DataFrame:
    """One balance per product and warehouse, so that no unit is lost where two products had one each."""
    return levels.groupBy("product_id", "warehouse_id").agg(
        F.sum("quantity").alias("quantity"), F.max("last_updated").alias("last_updated"))


def _distinct_links(links: DataFrame) -> DataFrame:
    """Drops category and tag links that a merge made equal to another; the lowest link id stays."""
    place = ["kind", "product_id", "code_id"]
    equal = (links.filter("kind IN ('category', 'tag') AND code_id IS NOT NULL").groupBy(*place)
             .agg(F.min("link_id").alias("_first"), F.max("_moved").alias("_any")).filter("_any"))
    return links.join(equal, place, "left").filter("_first IS NULL OR link_id = _first")


def merge_references(merged: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """New versions of the tables that name products, in which no merged product is named any more."""
    renamed = {name: _renamed(tables[name], merged) for name in PRODUCT_TABLES}
    renamed["stock_levels"] = _summed_levels(renamed["stock_levels"])
    renamed["product_links"] = _distinct_links(renamed["product_links"])
    return {name: df.select(*tables[name].columns) for name, df in renamed.items()}
