"""Jobs on the cost and the list price of sold goods, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import pricing
from stockflow.plans.common import Tables
from stockflow.plans.stock import VALID_MOVEMENTS_CTE, valid_movements


def fifo_sale_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the goods in each completed sale cost to buy, first in, first out, for margin reports."""
    t = Tables(spark, source_dir)
    return pricing.fifo_costs(valid_movements(
        t, only="movement_status = 'completed' AND movement_type IN ('purchase', 'sale')"))


FIFO_SALE_COSTS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, units AS (
  SELECT movement_id, product_id, movement_type, unit_price,
         row_number() OVER (PARTITION BY product_id, movement_type ORDER BY movement_id) AS n
  FROM (SELECT *, unnest(range(quantity)) FROM valid
        WHERE movement_status = 'completed' AND movement_type IN ('purchase', 'sale')))
SELECT s.movement_id, s.product_id, CAST(count(*) AS INT) AS quantity, count(b.n) AS units_costed,
       CAST(coalesce(sum(b.unit_price), 0) AS DECIMAL(38,2)) AS cost
FROM units s LEFT JOIN units b ON b.movement_type = 'purchase' AND b.product_id = s.product_id AND b.n = s.n
WHERE s.movement_type = 'sale' GROUP BY s.movement_id, s.product_id"""


def sale_list_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price of each sale beside the product's list price at that moment, to find discounts and wrong prices."""
    t = Tables(spark, source_dir)
    return pricing.list_prices(valid_movements(t, only="movement_type = 'sale'"), t["audit_log"], t["products"])


SALE_LIST_PRICES_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, edits AS (
  SELECT DISTINCT audit_id, record_id, action_timestamp AS at, old_values, new_values
  FROM audit_log WHERE table_name = 'products' AND action_timestamp IS NOT NULL
), sales AS (
  SELECT movement_id, product_id, unit_price, movement_date FROM valid
  WHERE movement_type = 'sale' AND movement_date IS NOT NULL
), found AS (
  SELECT s.*, arg_max(struct_pack(v := e.new_values), (e.at, e.audit_id)) FILTER (e.at <= s.movement_date) AS before,
         arg_min(struct_pack(v := e.old_values), (e.at, e.audit_id)) FILTER (e.at > s.movement_date) AS later
  FROM sales s LEFT JOIN edits e ON e.record_id = s.product_id GROUP BY ALL
), images AS (
  SELECT f.*, p.unit_price AS present, CASE WHEN before IS NOT NULL THEN before.v ELSE later.v END AS image
  FROM found f LEFT JOIN products p USING (product_id))
SELECT movement_id, product_id, unit_price,
       CASE WHEN before IS NULL AND later IS NULL THEN present
            WHEN json_valid(image) AND json_type(image) = 'OBJECT'
            THEN TRY_CAST(TRY_CAST(json_extract_string(image, '$.unit_price') AS DECIMAL(28,10)) AS DECIMAL(10,2)) END AS list_price
FROM images"""
