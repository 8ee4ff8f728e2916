"""Delete retired records that nothing refers to any more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Which columns refer to products, warehouses and users, by table.
REFERENCES = {
    "stock_levels": {"product_id": "products", "warehouse_id": "warehouses"},
    "stock_movements": {"product_id": "products", "warehouse_id": "warehouses", "created_by": "users"},
    "stock_transfers": {"product_id": "products", "from_warehouse_id": "warehouses", "to_warehouse_id": "warehouses",
                        "created_by": "users"},
    "audit_log": {"user_id": "users"},
    "product_feedback": {"product_id": "products"},
    "product_links": {"product_id": "products"},
}


def reverse_index(tables: dict[str, DataFrame]) -> DataFrame:
    """For each record that is referred to, the tables that do so: (table_name, record_id, used_by).

    Each table is read once for all its references, and its tasks send a record at most once.
    """
    found = []
    for table, columns in REFERENCES.items():
        named = [F.struct(F.lit(kind).alias("table_name"), F.col(c).cast("bigint").alias("record_id"))
                 for c, kind in columns.items()]
        found.append(tables[table].select(F.inline(F.array(*named))).filter("record_id IS NOT NULL").distinct()
                     .withColumn("used_by", F.lit(table)))
    return reduce(DataFrame.unionByName, found).groupBy("table_name", "record_id").agg(
        F.array_sort(F.collect_set("used_by")).alias("used_by"))


def judge_retired(retired: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Outcome and blocking tables of each (table_name, record_id) that is to be deleted."""
    blocked_by = F.coalesce("used_by", F.array().cast("array<string>"))
    return retired.join(reverse_index(tables), ["table_name", "record_id"], "left").select(
        "table_name", "record_id", F.when(F.size(blocked_by) > 0, "blocked").otherwise("deleted").alias("outcome"),
        blocked_by.alias("blocked_by"))


def retired_records(tables: dict[str, DataFrame], cutoff: Column) -> DataFrame:
    """Soft-deleted users, and products and warehouses last edited before ``cutoff``."""
    old = F.col("updated_at") < cutoff
    parts = [("products", "product_id", old), ("warehouses", "warehouse_id", old), ("users", "user_id", F.col("is_deleted"))]
    return reduce(DataFrame.unionByName, [
        tables[name].filter(condition).select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("record_id"))
        for name, key, condition in parts]).distinct()
