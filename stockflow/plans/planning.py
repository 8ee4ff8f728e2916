"""Jobs that plan ahead: which products matter, what will sell, what to move and buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import planning, posting
from stockflow.operators.audit import assign_ids
from stockflow.plans.common import Tables, job_dir, store
from stockflow.plans.stock import VALID_MOVEMENTS_CTE, valid_movements, valid_pending_transfers

COMPLETED_SALES = "movement_type = 'sale' AND movement_status = 'completed'"


def abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products classed A, B or C by their share of sales value, to count and reorder the best sellers with most care."""
    t = Tables(spark, source_dir)
    return planning.abc_classes(t["products"], valid_movements(t, only=COMPLETED_SALES))


ABC_CLASSES_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, sold AS (
  SELECT product_id, sum(quantity * unit_price) AS value FROM valid WHERE {COMPLETED_SALES} GROUP BY product_id
), valued AS (
  SELECT product_id, CAST(coalesce(value, 0) AS DECIMAL(38,2)) AS sales_value FROM products LEFT JOIN sold USING (product_id)
), placed AS (
  SELECT *, sum(sales_value) OVER () AS total, coalesce(sum(sales_value) OVER (
    ORDER BY sales_value DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM valued)
SELECT product_id, sales_value,
       CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM placed"""


def forecast_demand(spark: SparkSession, source_dir: str, cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Units that each product will sell in the 13 weeks from the cutoff on, to order them in time."""
    t = Tables(spark, source_dir)
    past = valid_movements(t, dated_before=cutoff, only=COMPLETED_SALES)
    return planning.forecast_demand(past, F.lit(cutoff).cast("timestamp_ntz"))


def plan_replenishment(spark: SparkSession, source_dir: str, created_by: int = 1, now: str = "2026-07-01 00:00:00",
                       out_dir: str | None = None) -> DataFrame:
    """What to move between warehouses, and what to buy, to end every low-stock alert.

    Plans on the balances left after posting movements and transfers. Writes a new version of the
    transfers, to which the planned moves are added as pending requests by ``created_by``.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "plan_replenishment", source_dir, out_dir)
    left = posting.post_then_transfer(valid_movements(t, dedupe=False), t["stock_levels"], valid_pending_transfers(t))
    plan = store(planning.plan_replenishment(posting.final_balances(left), t["products"], t["warehouses"]), f"{out}/plan")
    top = t["stock_transfers"].agg(F.max("transfer_id")).first()[0] or 0
    requests = assign_ids(planning.transfer_requests(plan, created_by, F.lit(now)), "place", int(top), "transfer_id")
    store(t["stock_transfers"].unionByName(requests.select(*t["stock_transfers"].columns)), f"{out}/stock_transfers")
    return plan
