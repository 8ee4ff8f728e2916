"""Jobs that keep the tables in order: shortages, unbooked transfers, retired records, duplicate products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import merging, posting, retirement, shortage
from stockflow.plans.common import Tables, job_dir, store, store_many
from stockflow.plans.stock import KEY, POST_MOVEMENTS_SQL, VALID_MOVEMENTS_CTE, valid_movements


def out_of_stock_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each product was out of stock in each warehouse, and how many sales were refused meanwhile."""
    t = Tables(spark, source_dir)
    posted = posting.post_movements(valid_movements(t, dedupe=False), t["stock_levels"]).filter("kind = 'movement'")
    verdicts = posted.select(F.col("id").alias("movement_id"), *KEY, "movement_type", "quantity", "accepted",
                             "balance_before", "balance_after")
    return shortage.out_of_stock_periods(verdicts, t["stock_levels"], t["stock_movements"])


OUT_OF_STOCK_PERIODS_SQL = f"""WITH p AS ({POST_MOVEMENTS_SQL}), opened AS (
  SELECT product_id, warehouse_id, NULL::BIGINT AS movement_id, NULL AS movement_type, 0 AS quantity, true AS accepted,
         1 AS balance_before, quantity AS balance_after FROM stock_levels
), steps AS (
  SELECT *, sum(CASE WHEN accepted AND coalesce(balance_before, 1) > 0 AND balance_after <= 0 THEN 1 ELSE 0 END) OVER (
    PARTITION BY product_id, warehouse_id ORDER BY movement_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS nth
  FROM (SELECT * FROM p UNION ALL BY NAME SELECT * FROM opened)
), periods AS (
  SELECT product_id, warehouse_id, nth,
         arg_min(struct_pack(id := movement_id), coalesce(movement_id, -1)) AS start,
         min(movement_id) FILTER (accepted AND balance_before <= 0 AND balance_after > 0) AS end_id,
         count(*) FILTER (NOT accepted AND movement_type = 'sale' AND balance_before <= 0) AS refused_sales,
         coalesce(sum(quantity) FILTER (NOT accepted AND movement_type = 'sale' AND balance_before <= 0), 0)::BIGINT AS refused_units
  FROM steps WHERE nth > 0 GROUP BY ALL
), dates AS (SELECT DISTINCT movement_id, movement_date FROM stock_movements)
SELECT product_id, warehouse_id, start.id AS start_movement_id, a.movement_date AS start_date,
       end_id AS end_movement_id, b.movement_date AS end_date, refused_sales, refused_units
FROM periods LEFT JOIN dates a ON a.movement_id = start.id LEFT JOIN dates b ON b.movement_id = end_id"""


def reconcile_transfers(spark: SparkSession, source_dir: str, now: str = "2026-07-01 00:00:00") -> DataFrame:
    """Transfer legs that are missing, doubled, of the wrong size or booked without a completed transfer."""
    t = Tables(spark, source_dir)
    legs = valid_movements(t, only="movement_type IN ('transfer_out', 'transfer_in')")
    return posting.unbalanced_legs(t["stock_transfers"], legs, F.lit(now))


RECONCILE_TRANSFERS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, done AS (
  SELECT *, 'TR-' || transfer_id AS ref FROM stock_transfers WHERE lower(transfer_status) = 'completed'
), legs AS (
  SELECT ref AS reference_id, product_id, from_warehouse_id AS warehouse_id, 'transfer_out' AS movement_type,
         quantity AS expected, 0 AS booked FROM done
  UNION ALL SELECT ref, product_id, to_warehouse_id, 'transfer_in', quantity, 0 FROM done
  UNION ALL SELECT reference_id, product_id, warehouse_id, movement_type, 0, quantity FROM valid
  WHERE movement_type IN ('transfer_out', 'transfer_in'))
SELECT reference_id, product_id, warehouse_id, movement_type, sum(expected)::BIGINT AS expected_units,
       sum(booked)::BIGINT AS booked_units
FROM legs GROUP BY ALL HAVING sum(expected) <> sum(booked)"""


def purge_retired_records(spark: SparkSession, source_dir: str, cutoff: str = "2025-01-01 00:00:00",
                          out_dir: str | None = None) -> DataFrame:
    """Delete soft-deleted users and long unedited products and warehouses that no other table refers to.

    Writes the three tables without the deleted records and returns what became of each record.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "purge_retired_records", source_dir, out_dir)
    keys = {"products": "product_id", "warehouses": "warehouse_id", "users": "user_id"}
    retired = retirement.retired_records(t.subset(keys), F.lit(cutoff).cast("timestamp_ntz"))
    judged = store(retirement.judge_retired(retired, t.subset(retirement.REFERENCES)), f"{out}/outcomes")
    gone = judged.filter("outcome = 'deleted'")
    store_many([(t[name].join(gone.filter(F.col("table_name") == name).select(F.col("record_id").alias(key)), key, "left_anti")
                 .select(*t[name].columns), f"{out}/{name}") for name, key in keys.items()])
    return judged


PURGE_RETIRED_RECORDS_SQL = """WITH uses AS (
  SELECT 'products' AS t, product_id AS id, 'stock_levels' AS user_table FROM stock_levels
  UNION SELECT 'products', product_id, 'stock_movements' FROM stock_movements
  UNION SELECT 'products', product_id, 'stock_transfers' FROM stock_transfers
  UNION SELECT 'products', product_id, 'product_feedback' FROM product_feedback
  UNION SELECT 'products', product_id, 'product_links' FROM product_links
  UNION SELECT 'warehouses', warehouse_id, 'stock_levels' FROM stock_levels
  UNION SELECT 'warehouses', warehouse_id, 'stock_movements' FROM stock_movements
  UNION SELECT 'warehouses', from_warehouse_id, 'stock_transfers' FROM stock_transfers
  UNION SELECT 'warehouses', to_warehouse_id, 'stock_transfers' FROM stock_transfers
  UNION SELECT 'users', created_by, 'stock_movements' FROM stock_movements
  UNION SELECT 'users', created_by, 'stock_transfers' FROM stock_transfers
  UNION SELECT 'users', user_id, 'audit_log' FROM audit_log
), old AS (
  SELECT 'products' AS t, product_id AS id FROM products WHERE updated_at < TIMESTAMP '2025-01-01 00:00:00'
  UNION SELECT 'warehouses', warehouse_id FROM warehouses WHERE updated_at < TIMESTAMP '2025-01-01 00:00:00'
  UNION SELECT 'users', user_id FROM users WHERE is_deleted
), judged AS (
  SELECT old.t, old.id, coalesce(list_sort(list(user_table) FILTER (user_table IS NOT NULL)), []) AS found
  FROM old LEFT JOIN uses USING (t, id) GROUP BY ALL)
SELECT t AS table_name, id AS record_id, CASE WHEN len(found) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       found AS blocked_by FROM judged"""


def merge_duplicate_products(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge products listed under the same SKU into the first of them, with their stock, history and links.

    Writes new versions of the products and of the five tables that name them, and returns what
    was merged into what.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "merge_duplicate_products", source_dir, out_dir)
    tables = t.subset(merging.PRODUCT_TABLES)
    merged = store(merging.count_references(merging.duplicate_products(t["products"]), tables), f"{out}/merged")
    new = merging.merge_references(merged, tables)
    new["products"] = t["products"].join(merged, "product_id", "left_anti").select(*t["products"].columns)
    store_many([(df, f"{out}/{name}") for name, df in new.items()])
    return merged


MERGE_DUPLICATE_PRODUCTS_SQL = """WITH same AS (
  SELECT product_id, min(product_id) OVER (PARTITION BY lower(strip_accents(sku))) AS kept_product_id
  FROM products WHERE sku IS NOT NULL
), named AS (
  SELECT product_id FROM stock_levels UNION ALL SELECT product_id FROM stock_movements
  UNION ALL SELECT product_id FROM stock_transfers UNION ALL SELECT product_id FROM product_feedback
  UNION ALL SELECT product_id FROM product_links)
SELECT product_id, kept_product_id, (SELECT count(*) FROM named n WHERE n.product_id = s.product_id) AS moved_rows
FROM same s WHERE product_id > kept_product_id"""
