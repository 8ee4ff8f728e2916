"""Jobs over the stock ledger, balances, transfers and stock reports.

Each job takes the Spark session and the folder holding the tables, reads them
under their declared schema, runs the operators and returns the result; jobs
that must store results write them under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import ledger, posting, reports
from stockflow.operators.audit import assign_ids
from stockflow.operators.mutations import update_where
from stockflow.plans.common import Tables, job_dir, store, store_many
from stockflow.schemas import STOCK_MOVEMENTS
from stockflow.sources.tables import load_table

KEY = ["product_id", "warehouse_id"]
VERDICT_COLUMNS = ["movement_id", "product_id", "warehouse_id", "movement_type", "quantity",
                   "accepted", "balance_before", "balance_after"]
TRANSFER_VERDICT_COLUMNS = ["transfer_id", "product_id", "from_warehouse_id", "to_warehouse_id",
                            "quantity", "accepted", "transfer_status"]


class BatchRefused(RuntimeError):
    """A batch holds a movement the stock guard refuses, so nothing was written."""


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def valid_movements(t: Tables, dedupe: bool = True, dated_before: str | None = None,
           only: str | None = None) -> DataFrame:
    """Accepted movements; copies are equal, so rows are filtered before copies are dropped.

    ``dated_before`` reaches the Parquet scan; ``only`` sees the declared spellings.
    """
    movements = t["stock_movements"]
    if dated_before is not None:
        movements = movements.filter(F.col("movement_date") < _ts(dated_before))
    valid = ledger.accepted_movements(movements, t["products"], t["warehouses"], t["users"],
                                      dedupe=False)
    if only is not None:
        valid = valid.filter(only)
    return ledger.one_per_movement(valid) if dedupe else valid


def valid_pending_transfers(t: Tables) -> DataFrame:
    return posting.pending(posting.valid_transfers(t["stock_transfers"], t["products"],
                                                   t["warehouses"], t["users"]))


# --- ingestion ---------------------------------------------------------------------------

def ingest_movements(spark: SparkSession, source_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Validate the raw movement feed, drop re-sends, quarantine bad rows, store the ledger.

    The accepted ledger is written partitioned by month of movement_date (so date
    filters prune files); rerunning over the same input rewrites the same ledger.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "ingest_movements", source_dir, out_dir)
    checked = ledger.validate_movements(t["stock_movements"], t["products"],
                                        t["warehouses"], t["users"]).persist()
    try:
        # Range partitioning by id keeps each write task on a contiguous id span, and
        # ids follow insertion time, so a task writes one or two month folders rather
        # than one file per month each; the de-duplication reuses that partitioning.
        accepted = (checked.filter(F.col("reject_reason").isNull())
                    .select(*STOCK_MOVEMENTS.column_names)
                    .repartitionByRange("movement_id").dropDuplicates(["movement_id"])
                    .withColumn("month", F.trunc(F.to_date("movement_date"), "month")))
        # The first write fills the cache. Side by side, both would validate the same rows.
        store_many([(accepted, f"{out}/ledger", ["month"])])
        store_many([(ledger.rejected_movements(checked).dropDuplicates(), f"{out}/quarantine")])
    finally:
        checked.unpersist()
    return (spark.read.schema(STOCK_MOVEMENTS.schema).parquet(f"{out}/ledger")
            .select(*STOCK_MOVEMENTS.column_names))


# --- balances without a guard --------------------------------------------------------------

def rebuild_stock_levels(spark: SparkSession, source_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Balance of every key rebuilt from the whole accepted ledger, without any guard."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "rebuild_stock_levels", source_dir, out_dir)
    return store(ledger.rebuild_levels(valid_movements(t)), f"{out}/stock_levels")


def completed_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances counting only completed movements."""
    t = Tables(spark, source_dir)
    return ledger.rebuild_levels(valid_movements(t, only="movement_status = 'completed'"))


def refresh_stock_levels(spark: SparkSession, source_dir: str,
                         now: str = "2026-07-01 00:00:00", batch_id: str = "0",
                         out_dir: str | None = None, snapshot_dir: str | None = None) -> DataFrame:
    """Merge the accepted movements into the stored snapshot, writing a new snapshot.

    The old snapshot is never edited. ``snapshot_dir`` is the ``out_dir`` of an earlier run whose
    snapshot is to be refreshed; by default it is the folder of the tables. Each snapshot keeps
    the ids of all batches in it, so a batch that is sent again does not apply twice.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "refresh_stock_levels", source_dir, out_dir)
    levels = load_table(spark, snapshot_dir, "stock_levels") if snapshot_dir else t["stock_levels"]
    applied = spark.createDataFrame([(batch_id,)], "batch_id string")
    if snapshot_dir:
        earlier = spark.read.schema(applied.schema).parquet(f"{snapshot_dir}/applied_batches")
        if not earlier.filter(F.col("batch_id") == batch_id).isEmpty():
            return levels
        applied = earlier.union(applied)
    merged = ledger.refresh_levels(levels, valid_movements(t), _ts(now))
    return store_many([(merged, f"{out}/stock_levels.parquet"), (applied, f"{out}/applied_batches")])[0]


def running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every accepted movement with the unguarded balance it sees and leaves."""
    t = Tables(spark, source_dir)
    return ledger.running_balance(valid_movements(t)).select(
        "movement_id", *KEY, "balance_before", "balance_after")


def first_overdraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per key, the first outbound movement that exceeds its unguarded balance."""
    t = Tables(spark, source_dir)
    return ledger.first_overdraft(valid_movements(t), t["stock_levels"]).select(
        *KEY, "movement_id", "quantity", "balance_before")


def post_batch_or_fail(spark: SparkSession, source_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """All-or-nothing posting: refuse the whole batch (writing nothing) on any overdraft."""
    if not first_overdraft(spark, source_dir).isEmpty():
        raise BatchRefused("the batch overdraws at least one product and warehouse")
    return post_movements(spark, source_dir, out_dir)


def reconcile_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose stored balance differs from the plain signed sum of the accepted ledger."""
    t = Tables(spark, source_dir)
    return ledger.reconcile_levels(t["stock_levels"], valid_movements(t))


def stock_as_of(spark: SparkSession, source_dir: str, as_of: str = "2025-10-01 00:00:00"
                ) -> DataFrame:
    """Balances at ``as_of`` from opening balances and earlier-dated movements."""
    t = Tables(spark, source_dir)
    return ledger.levels_as_of(t["stock_levels"], valid_movements(t, dated_before=as_of), _ts(as_of))


def backdated_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted movements dated before an earlier-recorded movement of the same key."""
    t = Tables(spark, source_dir)
    return ledger.backdated_movements(valid_movements(t))


def balance_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transfer with the stored balance of its product at the source warehouse."""
    t = Tables(spark, source_dir)
    return reports.balance_lookup(t["stock_transfers"], t["stock_levels"])


# --- guarded posting ---------------------------------------------------------------------

def _posted_outputs(posted: DataFrame, out: str) -> DataFrame:
    """Write the verdict ledger, its quarantine and the new snapshot; return the verdicts."""
    verdicts = (posted.filter(F.col("kind") == "movement")
                .select(F.col("id").alias("movement_id"), *KEY, "movement_type",
                        F.col("quantity").cast("int").alias("quantity"), "accepted",
                        "balance_before", "balance_after"))
    ledger_out, _, _ = store_many([
        (verdicts, f"{out}/ledger"),
        (verdicts.filter(~F.col("accepted")).select(
            "movement_id", F.lit("insufficient_stock").alias("reason")), f"{out}/quarantine"),
        (posting.final_balances(posted), f"{out}/stock_levels"),
    ])
    return ledger_out


def post_movements(spark: SparkSession, source_dir: str, out_dir: str | None = None
                   ) -> DataFrame:
    """Post valid movements onto opening balances in id order under the stock guard."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "post_movements", source_dir, out_dir)
    posted = posting.post_movements(valid_movements(t, dedupe=False), t["stock_levels"])
    return _posted_outputs(posted, out)


def post_movements_strict(spark: SparkSession, source_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Guarded posting where a key without a balance starts at zero."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "post_movements_strict", source_dir, out_dir)
    posted = posting.post_movements(valid_movements(t, dedupe=False), t["stock_levels"], strict=True)
    return _posted_outputs(posted, out)


def refusal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refused outbound movements and units per warehouse and type."""
    t = Tables(spark, source_dir)
    posted = posting.post_movements(valid_movements(t, dedupe=False), t["stock_levels"])
    verdicts = posted.filter(F.col("kind") == "movement")
    return reports.refusal_summary(verdicts)


def _after_transfers(t: Tables) -> DataFrame:
    return posting.post_then_transfer(valid_movements(t, dedupe=False), t["stock_levels"],
                                      valid_pending_transfers(t))


_final_balances = posting.final_balances


def transfer_legs(spark: SparkSession, source_dir: str, now: str = "2026-07-01 00:00:00"
                  ) -> DataFrame:
    """Both movement legs of every valid pending transfer, without checking stock."""
    t = Tables(spark, source_dir)
    return posting.transfer_legs(valid_pending_transfers(t), _ts(now))


def process_transfers(spark: SparkSession, source_dir: str, now: str = "2026-07-01 00:00:00",
                      out_dir: str | None = None) -> DataFrame:
    """Apply pending transfers after the posted movements, moving stock only when the source holds enough.

    Writes new versions of three tables: the ledger, to which both legs of accepted
    transfers are added with movement ids above the current maximum, the transfers with
    accepted ones completed, and the resulting balances.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "process_transfers", source_dir, out_dir)
    moved = posting.post_movements(valid_movements(t, dedupe=False), t["stock_levels"])
    posted = store(posting.apply_transfers(_final_balances(moved), valid_pending_transfers(t)),
                   f"{out}/posted")
    verdicts = (posted.filter(F.col("kind") == "transfer")
                .select(F.col("id").alias("transfer_id"), "product_id",
                        F.col("warehouse_id").alias("from_warehouse_id"), "to_warehouse_id",
                        F.col("quantity").cast("int").alias("quantity"), "accepted",
                        F.when(F.col("accepted"), "completed").otherwise("pending")
                        .alias("transfer_status")))
    verdicts = store(verdicts, f"{out}/verdicts")
    accepted = (t["stock_transfers"].join(
        verdicts.filter(F.col("accepted")).select("transfer_id"), "transfer_id", "left_semi"))
    legs = posting.transfer_legs(accepted, _ts(now))
    top = t["stock_movements"].agg(F.max("movement_id")).first()[0] or 0
    numbered = assign_ids(legs.withColumn("_order", F.col("transfer_id") * 2 + F.col("leg")),
                          "_order", int(top), "movement_id")
    legs = numbered.withColumn("notes", F.lit(None).cast("string")).select(*STOCK_MOVEMENTS.column_names)
    applied = verdicts.select("transfer_id", F.col("accepted").alias("_ok"))
    updated = update_where(t["stock_transfers"].join(applied, "transfer_id", "left"),
                           F.col("_ok"), {"transfer_status": F.lit("completed")}).drop("_ok")
    store_many([(_final_balances(posted), f"{out}/stock_levels"),
                (t["stock_movements"].unionByName(legs), f"{out}/stock_movements"),
                (updated, f"{out}/stock_transfers")])
    return verdicts.select(
        "transfer_id", "product_id", "from_warehouse_id", "to_warehouse_id", "quantity",
        "accepted", "transfer_status")


def product_stock_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: units on hand and warehouses holding stock after movements and transfers."""
    t = Tables(spark, source_dir)
    return reports.product_stock_totals(t["products"], _final_balances(_after_transfers(t)))


def low_stock_after_posting(spark: SparkSession, source_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Reorder alerts on the balances left after posting movements and transfers."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "low_stock_after_posting", source_dir, out_dir)
    alerts = reports.low_stock(_final_balances(_after_transfers(t)), t["products"],
                               t["warehouses"])
    return store(alerts, f"{out}/alerts")


# --- stored-balance reports and lookups ----------------------------------------------------

def current_stock(spark: SparkSession, source_dir: str, out_dir: str | None = None
                  ) -> DataFrame:
    """Stored balance of every product in every warehouse with its LOW or OK status."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "current_stock", source_dir, out_dir)
    return store(reports.current_stock(t["stock_levels"], t["products"], t["warehouses"]),
                 f"{out}/report")


def low_stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored balances at or below the product's reorder level."""
    t = Tables(spark, source_dir)
    return reports.low_stock(t["stock_levels"], t["products"], t["warehouses"])


def find_transfers(spark: SparkSession, source_dir: str,
                   statuses: tuple[str, ...] = ("pending", "in_transit")) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.find_transfers(t["stock_transfers"], t["warehouses"], list(statuses))


def find_movements(spark: SparkSession, source_dir: str, product_id: int | None = 7,
                   warehouse_id: int | None = 3, created_by: int | None = None,
                   movement_type: str | None = "sale", reference_id: str | None = None,
                   start: str | None = "2025-03-01 00:00:00",
                   end: str | None = "2025-04-01 00:00:00") -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.find_movements(t["stock_movements"], product_id, warehouse_id, created_by,
                                  movement_type, reference_id, start, end)


def find_products(spark: SparkSession, source_dir: str, sku: str | None = None,
                  min_price: str | None = "100.00", max_price: str | None = "500.00",
                  category_id: int | None = None, brand_id: int | None = 17) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.find_products(t["products"], t["categories"], sku, min_price, max_price,
                                 category_id, brand_id)


def warehouse_stock_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.warehouse_stock_value(t["stock_levels"], t["products"], t["warehouses"])


def transfer_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.transfer_backlog(t["stock_transfers"])


def movement_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.movement_daily_summary(valid_movements(t))


def top_moving_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.top_moving_products(
        valid_movements(t, only="movement_type = 'sale' AND movement_status = 'completed'"), k)


def dead_stock(spark: SparkSession, source_dir: str, as_of: str = "2026-07-01 00:00:00",
               days: int = 90) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.dead_stock(
        t["stock_levels"], valid_movements(t, False, as_of, "movement_type = 'sale'"), _ts(as_of), days)


def never_stocked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.never_stocked_products(t["products"], t["stock_levels"], valid_movements(t, dedupe=False))


def approx_distinct_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.approx_distinct_products(valid_movements(t, dedupe=False))


def approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.approx_quantity_quantiles(valid_movements(t))


# --- reference SQL (DuckDB) --------------------------------------------------------------
# Valid movements: every rule of ``ingest_movements``, type and status in their
# declared spelling, one row per movement_id.
VALID_MOVEMENTS_CTE = """
m_norm AS (
  SELECT *, lower(strip_accents(movement_type)) AS t_norm,
         lower(strip_accents(movement_status)) AS s_norm
  FROM stock_movements
), valid AS (
  SELECT DISTINCT movement_id, product_id, warehouse_id, quantity, unit_price,
         t_norm AS movement_type, s_norm AS movement_status, movement_date, reference_id, notes,
         created_by
  FROM m_norm
  WHERE movement_id IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND movement_type IS NOT NULL
    AND movement_status IS NOT NULL AND created_by IS NOT NULL AND quantity > 0
    AND t_norm IN ('purchase', 'sale', 'return', 'adjustment', 'transfer_in', 'transfer_out')
    AND s_norm IN ('pending', 'completed', 'cancelled')
    AND (reference_id IS NULL OR length(reference_id) <= 100)
    AND product_id IN (SELECT product_id FROM products)
    AND warehouse_id IN (SELECT warehouse_id FROM warehouses)
    AND created_by IN (SELECT user_id FROM users)
), signed AS (
  SELECT *, CASE WHEN movement_type IN ('purchase', 'return', 'transfer_in') THEN quantity::BIGINT
                 WHEN movement_type IN ('sale', 'adjustment', 'transfer_out') THEN -quantity::BIGINT
                 ELSE 0 END AS delta,
         row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY movement_id) AS rn
  FROM valid
)"""

INGEST_MOVEMENTS_SQL = f"WITH {VALID_MOVEMENTS_CTE} SELECT * FROM valid"

REBUILD_STOCK_LEVELS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}
SELECT product_id, warehouse_id,
       CAST(SUM(CASE WHEN rn = 1 THEN quantity ELSE delta END) AS BIGINT) AS quantity
FROM signed GROUP BY product_id, warehouse_id"""

COMPLETED_STOCK_LEVELS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, done AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY movement_id) AS rn2
  FROM signed WHERE movement_status = 'completed')
SELECT product_id, warehouse_id,
       CAST(SUM(CASE WHEN rn2 = 1 THEN quantity ELSE delta END) AS BIGINT) AS quantity
FROM done GROUP BY product_id, warehouse_id"""

RUNNING_BALANCE_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, r AS (
  SELECT *, SUM(CASE WHEN rn = 1 THEN quantity ELSE delta END) OVER (
           PARTITION BY product_id, warehouse_id ORDER BY movement_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_sum
  FROM signed)
SELECT movement_id, product_id, warehouse_id,
       CAST(CASE WHEN rn = 1 THEN NULL ELSE after_sum - delta END AS BIGINT) AS balance_before,
       CAST(after_sum AS BIGINT) AS balance_after
FROM r"""

FIRST_OVERDRAFT_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, r AS (
  SELECT s.*, o.quantity AS opening,
         SUM(CASE WHEN o.quantity IS NULL AND rn = 1 THEN s.quantity ELSE delta END) OVER (
           PARTITION BY s.product_id, s.warehouse_id ORDER BY movement_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_sum
  FROM signed s LEFT JOIN stock_levels o USING (product_id, warehouse_id)
), b AS (
  SELECT *, CASE WHEN opening IS NULL AND rn = 1 THEN NULL
                 ELSE coalesce(opening, 0) + after_sum - delta END AS balance_before
  FROM r
), over AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY movement_id) AS k
  FROM b WHERE movement_type IN ('sale', 'adjustment', 'transfer_out')
    AND balance_before IS NOT NULL AND balance_before < quantity)
SELECT product_id, warehouse_id, movement_id, quantity, CAST(balance_before AS BIGINT) AS balance_before
FROM over WHERE k = 1"""

RECONCILE_STOCK_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, l AS (
  SELECT product_id, warehouse_id, CAST(SUM(delta) AS BIGINT) AS ledger_quantity
  FROM signed GROUP BY product_id, warehouse_id)
SELECT coalesce(s.product_id, l.product_id) AS product_id,
       coalesce(s.warehouse_id, l.warehouse_id) AS warehouse_id,
       s.quantity AS stored_quantity, l.ledger_quantity,
       CAST(coalesce(l.ledger_quantity, 0) - coalesce(s.quantity, 0) AS BIGINT) AS difference
FROM stock_levels s FULL OUTER JOIN l
  ON s.product_id = l.product_id AND s.warehouse_id = l.warehouse_id
WHERE s.quantity IS DISTINCT FROM l.ledger_quantity"""

STOCK_AS_OF_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, used AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY movement_id) AS rn2
  FROM signed WHERE movement_date IS NOT NULL AND movement_date < TIMESTAMP '2025-10-01 00:00:00'
), sums AS (
  SELECT product_id, warehouse_id, SUM(delta) AS sd,
         SUM(CASE WHEN rn2 = 1 THEN quantity ELSE delta END) AS sf
  FROM used GROUP BY product_id, warehouse_id)
SELECT coalesce(o.product_id, s.product_id) AS product_id,
       coalesce(o.warehouse_id, s.warehouse_id) AS warehouse_id,
       CAST(CASE WHEN o.quantity IS NULL THEN s.sf ELSE o.quantity + coalesce(s.sd, 0) END AS BIGINT)
         AS quantity
FROM stock_levels o FULL OUTER JOIN sums s
  ON o.product_id = s.product_id AND o.warehouse_id = s.warehouse_id"""

BACKDATED_MOVEMENTS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, r AS (
  SELECT movement_id, product_id, warehouse_id, movement_date,
         max(movement_date) OVER (PARTITION BY product_id, warehouse_id ORDER BY movement_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_date
  FROM valid)
SELECT * FROM r WHERE movement_date < max_earlier_date"""

REFRESH_STOCK_LEVELS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, sums AS (
  SELECT product_id, warehouse_id, SUM(delta) AS sd,
         SUM(CASE WHEN rn = 1 THEN quantity ELSE delta END) AS sf
  FROM signed GROUP BY product_id, warehouse_id)
SELECT coalesce(o.product_id, s.product_id) AS product_id,
       coalesce(o.warehouse_id, s.warehouse_id) AS warehouse_id,
       CAST(CASE WHEN s.sd IS NULL THEN o.quantity WHEN o.quantity IS NULL THEN s.sf
                 ELSE o.quantity + s.sd END AS BIGINT) AS quantity,
       CASE WHEN s.sd IS NULL THEN o.last_updated ELSE TIMESTAMP '2026-07-01 00:00:00' END
         AS last_updated
FROM stock_levels o FULL OUTER JOIN sums s
  ON o.product_id = s.product_id AND o.warehouse_id = s.warehouse_id"""


def _guarded_posting_sql(strict: bool) -> str:
    start = "coalesce(o.quantity, 0)" if strict else "o.quantity"
    return f"""WITH RECURSIVE {VALID_MOVEMENTS_CTE}, v AS (
  SELECT movement_id, product_id, warehouse_id, movement_type, quantity, rn,
         CASE WHEN movement_type IN ('sale', 'adjustment', 'transfer_out') THEN -1
              WHEN movement_type IN ('purchase', 'return', 'transfer_in') THEN 1 ELSE 0 END AS sgn
  FROM signed
), r AS (
  SELECT v.movement_id, v.product_id, v.warehouse_id, v.movement_type, v.quantity, v.rn, v.sgn,
         CAST({start} AS BIGINT) AS balance_before
  FROM v LEFT JOIN stock_levels o USING (product_id, warehouse_id) WHERE v.rn = 1
  UNION ALL
  SELECT v.movement_id, v.product_id, v.warehouse_id, v.movement_type, v.quantity, v.rn, v.sgn,
         CAST(CASE WHEN r.sgn < 0 AND r.balance_before IS NOT NULL AND r.balance_before < r.quantity
                   THEN r.balance_before
                   WHEN r.balance_before IS NULL THEN r.quantity
                   ELSE r.balance_before + r.sgn * r.quantity END AS BIGINT)
  FROM r JOIN v ON v.product_id = r.product_id AND v.warehouse_id = r.warehouse_id
   AND v.rn = r.rn + 1
)
SELECT movement_id, product_id, warehouse_id, movement_type, quantity,
       NOT (sgn < 0 AND balance_before IS NOT NULL AND balance_before < quantity) AS accepted,
       balance_before,
       CAST(CASE WHEN sgn < 0 AND balance_before IS NOT NULL AND balance_before < quantity
                 THEN balance_before WHEN balance_before IS NULL THEN quantity
                 ELSE balance_before + sgn * quantity END AS BIGINT) AS balance_after
FROM r"""


POST_MOVEMENTS_SQL = _guarded_posting_sql(strict=False)
POST_MOVEMENTS_STRICT_SQL = _guarded_posting_sql(strict=True)

REFUSAL_SUMMARY_SQL = f"""WITH p AS ({POST_MOVEMENTS_SQL})
SELECT warehouse_id, movement_type, COUNT(*)::BIGINT AS refused,
       SUM(quantity)::BIGINT AS refused_units
FROM p WHERE NOT accepted GROUP BY warehouse_id, movement_type"""

BALANCE_LOOKUP_SQL = """SELECT t.transfer_id, t.product_id, t.from_warehouse_id, t.quantity,
       s.quantity AS current_qty
FROM stock_transfers t LEFT JOIN stock_levels s
  ON s.product_id = t.product_id AND s.warehouse_id = t.from_warehouse_id"""

VALID_PENDING_TRANSFERS_CTE = """pending_transfers AS (
  SELECT * FROM stock_transfers
  WHERE transfer_id IS NOT NULL AND product_id IS NOT NULL AND from_warehouse_id IS NOT NULL
    AND to_warehouse_id IS NOT NULL AND quantity IS NOT NULL AND transfer_status IS NOT NULL
    AND created_by IS NOT NULL AND quantity > 0
    AND lower(strip_accents(transfer_status)) = 'pending'
    AND product_id IN (SELECT product_id FROM products)
    AND from_warehouse_id IN (SELECT warehouse_id FROM warehouses)
    AND to_warehouse_id IN (SELECT warehouse_id FROM warehouses)
    AND created_by IN (SELECT user_id FROM users))"""

TRANSFER_LEGS_SQL = f"""WITH {VALID_PENDING_TRANSFERS_CTE}
SELECT transfer_id, 1 AS leg, product_id, from_warehouse_id AS warehouse_id, quantity,
       'transfer_out' AS movement_type, CAST(0 AS DECIMAL(10,2)) AS unit_price,
       'completed' AS movement_status, TIMESTAMP '2026-07-01 00:00:00' AS movement_date,
       'TR-' || CAST(transfer_id AS VARCHAR) AS reference_id, created_by
FROM pending_transfers
UNION ALL
SELECT transfer_id, 2, product_id, to_warehouse_id, quantity, 'transfer_in',
       CAST(0 AS DECIMAL(10,2)), 'completed', TIMESTAMP '2026-07-01 00:00:00',
       'TR-' || CAST(transfer_id AS VARCHAR), created_by
FROM pending_transfers"""

CURRENT_STOCK_SQL = """SELECT s.product_id, p.sku, p.name AS product_name, s.warehouse_id,
       w.name AS warehouse_name, s.quantity AS current_quantity, p.reorder_level,
       CASE WHEN s.quantity <= p.reorder_level THEN 'LOW' ELSE 'OK' END AS stock_status
FROM stock_levels s JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)"""

LOW_STOCK_ALERTS_SQL = """SELECT s.product_id, p.name AS product_name, s.warehouse_id,
       w.name AS warehouse_name, s.quantity AS current_quantity, p.reorder_level, p.unit_price
FROM stock_levels s JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
WHERE s.quantity <= p.reorder_level"""

FIND_TRANSFERS_SQL = """SELECT t.transfer_id, t.product_id, t.from_warehouse_id,
       f.name AS from_warehouse_name, t.to_warehouse_id, d.name AS to_warehouse_name,
       t.quantity, t.transfer_status, t.transfer_date
FROM stock_transfers t
LEFT JOIN warehouses f ON f.warehouse_id = t.from_warehouse_id
LEFT JOIN warehouses d ON d.warehouse_id = t.to_warehouse_id
WHERE lower(strip_accents(t.transfer_status)) IN ('pending', 'in_transit')"""

FIND_MOVEMENTS_SQL = """SELECT DISTINCT movement_id, product_id, warehouse_id, quantity, unit_price,
       movement_type, movement_status, movement_date, reference_id, created_by
FROM stock_movements
WHERE product_id = 7 AND warehouse_id = 3 AND lower(movement_type) = 'sale'
  AND movement_date >= TIMESTAMP '2025-03-01 00:00:00'
  AND movement_date < TIMESTAMP '2025-04-01 00:00:00'"""

FIND_PRODUCTS_SQL = """SELECT p.product_id, p.sku, p.name, p.unit_price, p.category_id,
       c.name AS category_name, p.brand_id
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
WHERE p.unit_price BETWEEN 100.00 AND 500.00 AND p.brand_id = 17"""

WAREHOUSE_STOCK_VALUE_SQL = """WITH used AS (
  SELECT s.warehouse_id, s.quantity, s.quantity * p.unit_price AS v
  FROM stock_levels s JOIN products p USING (product_id) WHERE s.quantity > 0)
SELECT w.warehouse_id, w.name AS warehouse_name, COUNT(u.quantity)::BIGINT AS stocked_keys,
       coalesce(SUM(u.quantity), 0)::BIGINT AS units,
       CAST(coalesce(SUM(u.v), 0) AS DECIMAL(38,2)) AS stock_value
FROM warehouses w LEFT JOIN used u USING (warehouse_id)
GROUP BY w.warehouse_id, w.name"""

TRANSFER_BACKLOG_SQL = """SELECT from_warehouse_id, to_warehouse_id,
       lower(strip_accents(transfer_status)) AS status, COUNT(*)::BIGINT AS transfers,
       SUM(quantity)::BIGINT AS units, min(transfer_date) AS oldest
FROM stock_transfers
WHERE lower(strip_accents(transfer_status)) IN ('pending', 'in_transit') AND quantity > 0
  AND from_warehouse_id IS NOT NULL AND to_warehouse_id IS NOT NULL
GROUP BY ALL"""

MOVEMENT_DAILY_SUMMARY_SQL = f"""WITH {VALID_MOVEMENTS_CTE}
SELECT CAST(movement_date AS DATE) AS day, warehouse_id, movement_type, movement_status,
       COUNT(*)::BIGINT AS movements, SUM(quantity)::BIGINT AS units,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS value
FROM valid WHERE movement_date IS NOT NULL GROUP BY ALL"""

TOP_MOVING_PRODUCTS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, sold AS (
  SELECT product_id, SUM(quantity)::BIGINT AS units_sold FROM valid
  WHERE movement_type = 'sale' AND movement_status = 'completed' GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, product_id) AS INTEGER) AS rank,
       product_id, units_sold
FROM sold ORDER BY units_sold DESC, product_id LIMIT 20"""

DEAD_STOCK_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, sales AS (
  SELECT product_id, warehouse_id, max(movement_date) AS last_sale FROM valid
  WHERE movement_type = 'sale' AND movement_date IS NOT NULL
    AND movement_date < TIMESTAMP '2026-07-01 00:00:00'
  GROUP BY product_id, warehouse_id)
SELECT s.product_id, s.warehouse_id, s.quantity, x.last_sale
FROM stock_levels s LEFT JOIN sales x USING (product_id, warehouse_id)
WHERE s.quantity > 0
  AND (x.last_sale IS NULL OR x.last_sale < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY)"""

NEVER_STOCKED_PRODUCTS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}
SELECT product_id, sku, name FROM products
WHERE product_id NOT IN (SELECT product_id FROM stock_levels)
  AND product_id NOT IN (SELECT product_id FROM valid)"""


def find_in_ledger(spark: SparkSession, ledger_dir: str, product_id: int | None = None,
                   warehouse_id: int | None = None, created_by: int | None = None,
                   movement_type: str | None = None, reference_id: str | None = None,
                   start: str | None = None, end: str | None = None) -> DataFrame:
    """Look up rows of the stored ledger (as written by ``ingest_movements``).

    The ledger is partitioned by month of movement_date, so a date range also
    becomes a predicate on the ``month`` partition column and only the month
    folders it touches are listed and read.
    """
    from pyspark.sql import types as T

    schema = T.StructType(STOCK_MOVEMENTS.schema.fields + [T.StructField("month", T.DateType())])
    ledger_df = spark.read.schema(schema).parquet(ledger_dir)
    if start is not None:
        ledger_df = ledger_df.filter(
            F.col("month") >= F.trunc(F.to_date(F.lit(start).cast("timestamp_ntz")), "month"))
    if end is not None:
        ledger_df = ledger_df.filter(F.col("month") <= F.to_date(F.lit(end).cast("timestamp_ntz")))
    return reports.find_movements(ledger_df, product_id, warehouse_id, created_by, movement_type,
                                  reference_id, start, end)


def transfer_shortfalls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid pending transfers that the stored source balance cannot cover right now."""
    t = Tables(spark, source_dir)
    return reports.transfer_shortfalls(valid_pending_transfers(t), t["stock_levels"])


TRANSFER_SHORTFALLS_SQL = f"""WITH {VALID_PENDING_TRANSFERS_CTE}
SELECT t.transfer_id, t.product_id, t.from_warehouse_id, t.to_warehouse_id, t.quantity,
       s.quantity AS current_qty, t.quantity - s.quantity AS shortfall
FROM pending_transfers t JOIN stock_levels s
  ON s.product_id = t.product_id AND s.warehouse_id = t.from_warehouse_id
WHERE s.quantity < t.quantity"""


def monthly_stock_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening, received, issued and closing units of every key and month with movements."""
    t = Tables(spark, source_dir)
    return ledger.monthly_statement(t["stock_levels"], valid_movements(t))


MONTHLY_STOCK_STATEMENT_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, used AS (
  SELECT v.product_id, v.warehouse_id, date_trunc('month', v.movement_date)::DATE AS month, v.quantity,
         s.quantity AS stored,
         v.movement_type IN ('purchase', 'return', 'transfer_in') OR (s.product_id IS NULL AND
           v.movement_id = min(v.movement_id) OVER (PARTITION BY v.product_id, v.warehouse_id)) AS inward
  FROM valid v LEFT JOIN stock_levels s ON s.product_id = v.product_id AND s.warehouse_id = v.warehouse_id
  WHERE v.movement_date IS NOT NULL),
months AS (
  SELECT product_id, warehouse_id, month, coalesce(any_value(stored), 0) AS stored,
         coalesce(sum(quantity) FILTER (inward), 0) AS received,
         coalesce(sum(quantity) FILTER (NOT inward), 0) AS issued
  FROM used GROUP BY ALL)
SELECT product_id, warehouse_id, month, received, issued,
       (stored + sum(received - issued) OVER w - received + issued)::BIGINT AS opening,
       (stored + sum(received - issued) OVER w)::BIGINT AS closing
FROM months WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY month)
"""


def ingest_transfers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate a batch of transfer requests, store the good ones and quarantine the others.

    Returns each request's verdict and reason; each request is judged alone.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "ingest_transfers", source_dir, out_dir)
    checked = store(posting.validate_transfers(t["stock_transfers"], t["products"], t["warehouses"],
                                               t["users"]), f"{out}/checked")
    good = F.col("reason").isNull()
    store_many([(checked.filter(good).drop("reason"), f"{out}/transfers"),
                (checked.filter(~good), f"{out}/quarantine")])
    return checked.select("transfer_id", good.alias("accepted"), "reason", "transfer_status")


INGEST_TRANSFERS_SQL = """
WITH judged AS (SELECT *, lower(strip_accents(transfer_status)) AS status, CASE
  WHEN transfer_id IS NULL OR product_id IS NULL OR from_warehouse_id IS NULL OR to_warehouse_id IS NULL
    OR quantity IS NULL OR transfer_status IS NULL OR created_by IS NULL THEN 'not_null'
  WHEN quantity <= 0 THEN 'check'
  WHEN lower(strip_accents(transfer_status)) NOT IN ('pending', 'in_transit', 'completed', 'cancelled') THEN 'enum'
  WHEN length(reference_id) > 100 THEN 'too_long'
  WHEN product_id NOT IN (SELECT product_id FROM products)
    OR from_warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
    OR to_warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
    OR created_by NOT IN (SELECT user_id FROM users) THEN 'foreign_key' END AS reason
  FROM stock_transfers)
SELECT transfer_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN status ELSE transfer_status END AS transfer_status
FROM judged
"""
