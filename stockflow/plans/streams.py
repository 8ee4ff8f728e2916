"""Streaming jobs run over a folder of table files until everything present is processed.

Each run uses its own output folder (with its checkpoint) under the session's
checkpoint folder and returns the final state read back from the sinks.
Restarting a stream over the same checkpoint continues where it stopped; the
stream functions in ``stockflow.streaming.streams`` take the folders explicitly
for that purpose.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockflow.plans.common import Tables
from stockflow.plans.stock import VALID_MOVEMENTS_CTE
from stockflow.schemas import STOCK_MOVEMENTS
from stockflow.session import output_dir
from stockflow.streaming import streams
from stockflow.streaming.streams import VERDICT_SCHEMA, WATCHED_SCHEMA, latest_per_key, read_batches


def _run_dir(spark: SparkSession, job: str, source_dir: str, out_dir: str | None) -> str:
    return out_dir or f"{output_dir(spark, job, source_dir)}/run-{uuid.uuid4().hex[:12]}"


def _static(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def stream_ingest_movements(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            pattern: str | None = None) -> DataFrame:
    """The ledger appended by the streaming ingestion of the movement files."""
    out = _run_dir(spark, "stream_ingest_movements", source_dir, out_dir)
    t = _static(spark, source_dir)
    streams.ingest_stream(streams.movement_stream(spark, source_dir, pattern), t["products"],
                          t["warehouses"], t["users"], out)
    return read_batches(spark, f"{out}/ledger", STOCK_MOVEMENTS.schema).select(
        *STOCK_MOVEMENTS.column_names)


def stream_stock_levels(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        pattern: str | None = None) -> DataFrame:
    """Final balance per key after streaming the accepted movements."""
    out = _run_dir(spark, "stream_stock_levels", source_dir, out_dir)
    t = _static(spark, source_dir)
    streams.stock_levels_stream(streams.movement_stream(spark, source_dir, pattern),
                                t["products"], t["warehouses"], t["users"], out)
    schema = T.StructType([T.StructField("product_id", T.LongType()),
                           T.StructField("warehouse_id", T.LongType()),
                           T.StructField("quantity", T.LongType())])
    return latest_per_key(read_batches(spark, f"{out}/balances", schema),
                          ["product_id", "warehouse_id"])


def stream_daily_movement_volume(spark: SparkSession, source_dir: str,
                                 out_dir: str | None = None, pattern: str | None = None
                                 ) -> DataFrame:
    """Final daily movement volume after streaming the accepted movements."""
    out = _run_dir(spark, "stream_daily_movement_volume", source_dir, out_dir)
    t = _static(spark, source_dir)
    streams.daily_volume_stream(streams.movement_stream(spark, source_dir, pattern),
                                t["products"], t["warehouses"], t["users"], out)
    schema = T.StructType([
        T.StructField("day", T.DateType()), T.StructField("warehouse_id", T.LongType()),
        T.StructField("movement_type", T.StringType()),
        T.StructField("movement_status", T.StringType()),
        T.StructField("movements", T.LongType()), T.StructField("units", T.LongType()),
        T.StructField("value", T.DecimalType(38, 2))])
    return latest_per_key(read_batches(spark, f"{out}/volume", schema),
                          ["day", "warehouse_id", "movement_type", "movement_status"])


def stream_post_movements(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          pattern: str | None = None) -> DataFrame:
    """Verdicts of streaming guarded posting."""
    out = _run_dir(spark, "stream_post_movements", source_dir, out_dir)
    t = _static(spark, source_dir)
    streams.post_stream(streams.movement_stream(spark, source_dir, pattern), t["products"],
                        t["warehouses"], t["users"], t["stock_levels"], out)
    return read_batches(spark, f"{out}/ledger", VERDICT_SCHEMA).select(
        *VERDICT_SCHEMA.fieldNames())


def stream_low_stock_alerts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            pattern: str | None = None) -> DataFrame:
    """Alerts raised while streaming guarded posting."""
    out = _run_dir(spark, "stream_low_stock_alerts", source_dir, out_dir)
    t = _static(spark, source_dir)
    streams.post_stream(streams.movement_stream(spark, source_dir, pattern), t["products"],
                        t["warehouses"], t["users"], t["stock_levels"], out, alerts=True)
    schema = T.StructType([
        T.StructField("movement_id", T.LongType()), T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("current_quantity", T.LongType()),
        T.StructField("reorder_level", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2))])
    alerts = read_batches(spark, f"{out}/alerts", schema)
    return alerts.select("movement_id", "product_id", "product_name", "warehouse_id",
                         "warehouse_name", "current_quantity", "reorder_level", "unit_price")


def stream_process_transfers(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             movement_pattern: str | None = None,
                             transfer_pattern: str | None = None) -> DataFrame:
    """Transfer verdicts of streaming movements and transfers on shared balances."""
    out = _run_dir(spark, "stream_process_transfers", source_dir, out_dir)
    t = _static(spark, source_dir)
    streams.transfer_stream(streams.movement_stream(spark, source_dir, movement_pattern),
                            streams.transfer_file_stream(spark, source_dir, transfer_pattern),
                            t["products"], t["warehouses"], t["users"], t["stock_levels"], out)
    schema = T.StructType([
        T.StructField("transfer_id", T.LongType()), T.StructField("product_id", T.LongType()),
        T.StructField("from_warehouse_id", T.LongType()),
        T.StructField("to_warehouse_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
        T.StructField("accepted", T.BooleanType()), T.StructField("transfer_status", T.StringType())])
    return read_batches(spark, f"{out}/transfers", schema).drop("batch_id")


def stream_overdue_transfers(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             movement_pattern: str | None = None, transfer_pattern: str | None = None,
                             days: int = 7, now: str = "2026-07-01 00:00:00") -> DataFrame:
    """Open transfers whose goods did not reach their destination within ``days`` days, after streaming both tables."""
    out = _run_dir(spark, "stream_overdue_transfers", source_dir, out_dir)
    t = _static(spark, source_dir)
    streams.arrival_stream(streams.movement_stream(spark, source_dir, movement_pattern),
                           streams.transfer_file_stream(spark, source_dir, transfer_pattern),
                           t["products"], t["warehouses"], t["users"], out, days)
    watched = latest_per_key(read_batches(spark, f"{out}/watched", WATCHED_SCHEMA), ["transfer_id"])
    return watched.filter(f"due_at <= TIMESTAMP_NTZ '{now}' AND (arrived_at IS NULL OR arrived_at > due_at)").drop("arrived_at")


OVERDUE_TRANSFERS_SQL = f"""WITH {VALID_MOVEMENTS_CTE}, waiting AS (
  SELECT transfer_id, product_id, from_warehouse_id, to_warehouse_id, quantity, transfer_date + INTERVAL 7 DAY AS due_at
  FROM stock_transfers
  WHERE lower(strip_accents(transfer_status)) IN ('pending', 'in_transit') AND transfer_date IS NOT NULL AND quantity > 0
    AND transfer_id IS NOT NULL AND (reference_id IS NULL OR length(reference_id) <= 100)
    AND product_id IN (SELECT product_id FROM products) AND created_by IN (SELECT user_id FROM users)
    AND from_warehouse_id IN (SELECT warehouse_id FROM warehouses)
    AND to_warehouse_id IN (SELECT warehouse_id FROM warehouses))
SELECT * FROM waiting w
WHERE due_at <= TIMESTAMP '2026-07-01 00:00:00' AND NOT EXISTS (
  SELECT 1 FROM valid v WHERE v.movement_type = 'transfer_in' AND v.reference_id = 'TR-' || w.transfer_id
    AND v.movement_date <= w.due_at)"""
