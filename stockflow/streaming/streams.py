"""Structured Streaming jobs over an arriving movement (and transfer) feed.

Movement files are read as a file stream under the declared schema; products,
warehouses, users and opening balances are static tables. Every job keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` into a
folder per micro-batch id, overwriting it on a retry, so each sink write is
idempotent per batch and a restart from the checkpoint neither loses nor
double-counts rows. Re-sent movements are dropped with streaming
de-duplication on ``movement_id`` (its state lives in the state store).
Balances never expire, so there is no watermark: late rows always apply.

Guarded posting hands each micro-batch to the batch operators, together with the
live balances of the keys that it touches. Those balances are a table: every
micro-batch adds the keys it changed, and now and then all are written anew. So a
micro-batch may be of any size, and a key with much of it is posted by many tasks.
Within a micro-batch rows apply in id order, so delivering a table in id order
reproduces the batch results.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators import ledger, posting, reports
from stockflow.schemas import STOCK_MOVEMENTS, STOCK_TRANSFERS, TableSpec
from stockflow.sources.tables import landed, table_path

KEY = ["product_id", "warehouse_id"]


def file_stream(spark: SparkSession, folder: str, spec: TableSpec, pattern: str | None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table: all of its files, or those in ``folder`` that fit ``pattern``.

    Without a pattern the table must exist, as one file or as a folder of files.
    """
    reader = spark.readStream.schema(spec.schema)
    if pattern is None:
        table = table_path(folder, spec.name)
        files = spark.read.parquet(table).inputFiles()  # fails when there is no such table
        if len(files) == 1 and files[0].endswith(f"/{spec.name}.parquet"):
            pattern = f"{spec.name}.parquet"  # streams start from folders only
        else:
            folder = table
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(df: DataFrame, sink, checkpoint: str, output_mode: str = "append",
         available_now: bool = True):
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="0 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs of a sink folder, with their ``batch_id``.

    A stream that never ran a micro-batch has no sink folder; that reads as empty.
    """
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return (spark.read.schema(full).option("basePath", folder)
                .parquet(f"{folder}/batch_id=*"))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], full)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the latest micro-batch that emitted it."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return df.groupBy(*keys).agg(latest.alias("_r")).select(*keys, "_r.*")


def _accepted_stream(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                     users: DataFrame) -> DataFrame:
    checked = ledger.validate_movements(movements, products, warehouses, users)
    return (checked.filter(F.col("reject_reason").isNull())
            .select(*STOCK_MOVEMENTS.column_names).dropDuplicates(["movement_id"]))


# --- ingestion -----------------------------------------------------------------------------

def ingest_stream(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                  users: DataFrame, out: str, available_now: bool = True):
    """Validate arriving movements; append accepted ones to ``out/ledger`` and bad ones to a quarantine."""
    checked = (ledger.validate_movements(movements, products, warehouses, users)
               .dropDuplicates(["movement_id"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.filter(F.col("reject_reason").isNull())
                     .select(*STOCK_MOVEMENTS.column_names), f"{out}/ledger", batch_id)
        _write_batch(batch.filter(F.col("reject_reason").isNotNull())
                     .select("movement_id", F.col("reject_reason").alias("reason")),
                     f"{out}/quarantine", batch_id)
        batch.unpersist()

    return _run(checked, sink, f"{out}/checkpoint", "append", available_now)


# --- balances --------------------------------------------------------------------------------

def stock_levels_stream(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                        users: DataFrame, out: str, available_now: bool = True):
    """Keep every key's unguarded balance current; changed keys go to ``out/balances``."""
    valid = _accepted_stream(movements, products, warehouses, users)
    levels = ledger.rebuild_levels(valid)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/balances", batch_id)

    return _run(levels, sink, f"{out}/checkpoint", "update", available_now)


def daily_volume_stream(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                        users: DataFrame, out: str, available_now: bool = True):
    """Keep daily counts, units and value per warehouse, type and status current."""
    summary = reports.movement_daily_summary(
        _accepted_stream(movements, products, warehouses, users))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/volume", batch_id)

    return _run(summary, sink, f"{out}/checkpoint", "update", available_now)


# --- guarded posting -----------------------------------------------------------------------

VERDICT_SCHEMA = T.StructType([
    T.StructField("movement_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("warehouse_id", T.LongType()), T.StructField("movement_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("balance_before", T.LongType()), T.StructField("balance_after", T.LongType()),
])

BALANCE_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in (*KEY, "quantity")])
# After this many micro-batches all balances are written anew, so that later ones read few folders.
BATCHES_PER_SNAPSHOT = 50


def _write_all(outputs: dict[str, DataFrame], batch_id: int) -> None:
    """Write one micro-batch's results side by side, each to its own sink folder."""
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for done in [pool.submit(_write_batch, df, folder, batch_id) for folder, df in outputs.items()]:
            done.result()


def live_balances(opening: DataFrame, out: str, batch_id: int, touched: DataFrame | None = None) -> DataFrame:
    """The balance of every key, or of those in ``touched``, before micro-batch ``batch_id``.

    It is the one that the latest earlier micro-batch left, else the opening balance. Only
    earlier micro-batches are looked at, so a repeated one starts from the same balances.
    """
    spark = opening.sparkSession
    base = batch_id // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT - 1
    known = opening.dropDuplicates(KEY) if base < 0 else read_batches(
        spark, f"{out}/snapshots", BALANCE_SCHEMA).filter(F.col("batch_id") == base)
    since = read_batches(spark, f"{out}/balances", BALANCE_SCHEMA).filter(
        (F.col("batch_id") > base) & (F.col("batch_id") < batch_id))
    known = known.select(*KEY, F.col("quantity").cast("bigint").alias("quantity"), F.lit(-1).cast("bigint").alias("batch_id"))
    known = known.unionByName(since)
    if touched is not None:
        known = known.join(touched, touched.columns, "left_semi")
    return latest_per_key(known, KEY)


def _write_snapshot(opening: DataFrame, out: str, batch_id: int) -> None:
    if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
        everything = live_balances(opening, out, batch_id).withColumn("batch_id", F.lit(-1).cast("bigint"))
        now = read_batches(opening.sparkSession, f"{out}/balances", BALANCE_SCHEMA).filter(F.col("batch_id") == batch_id)
        _write_batch(latest_per_key(everything.unionByName(now), KEY), f"{out}/snapshots", batch_id)


def post_stream(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                users: DataFrame, opening: DataFrame, out: str, alerts: bool = False,
                available_now: bool = True):
    """Accept or refuse each arriving valid movement against its key's live balance.

    Appends verdicts to ``out/ledger``, refusals to ``out/quarantine``, changed balances to
    ``out/balances`` and, if asked, low-stock alerts for accepted movements to ``out/alerts``.
    """
    valid = _accepted_stream(movements, products, warehouses, users)

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = landed(batch.select("movement_id", *KEY, "movement_type", "quantity"), "arrived")
        before = live_balances(opening, out, batch_id, arrived.select(*KEY).distinct())
        posted = posting.post_movements(arrived, before)
        verdicts = posted.filter("kind = 'movement'").withColumnRenamed("id", "movement_id").select(
            *[F.col(f.name).cast(f.dataType) for f in VERDICT_SCHEMA.fields])
        outputs = {f"{out}/ledger": verdicts, f"{out}/balances": posting.final_balances(posted),
                   f"{out}/quarantine": verdicts.filter(~F.col("accepted")).select(
                       "movement_id", F.lit("insufficient_stock").alias("reason"))}
        if alerts:
            outputs[f"{out}/alerts"] = low_stock_alerts_of(verdicts, products, warehouses)
        _write_all(outputs, batch_id)
        _write_snapshot(opening, out, batch_id)

    return _run(valid, sink, f"{out}/checkpoint", "append", available_now)


def low_stock_alerts_of(verdicts: DataFrame, products: DataFrame, warehouses: DataFrame
                        ) -> DataFrame:
    """An alert per accepted movement leaving its key at or below the reorder level."""
    p = products.select("product_id", F.col("name").alias("product_name"), "reorder_level",
                        "unit_price")
    w = warehouses.select("warehouse_id", F.col("name").alias("warehouse_name"))
    return (verdicts.filter(F.col("accepted"))
            .select("movement_id", *KEY, F.col("balance_after").alias("current_quantity"))
            .join(p, "product_id")
            .filter(F.col("current_quantity") <= F.col("reorder_level"))
            .join(w, "warehouse_id")
            .select("movement_id", "product_id", "product_name", "warehouse_id",
                    "warehouse_name", "current_quantity", "reorder_level", "unit_price"))


# --- movements and transfers on shared balances ---------------------------------------------

def transfer_stream(movements: DataFrame, transfers: DataFrame, products: DataFrame,
                    warehouses: DataFrame, users: DataFrame, opening: DataFrame, out: str,
                    now: str = "2026-07-01 00:00:00", available_now: bool = True):
    """Post movements and pending transfers on shared live balances.

    Within a micro-batch all movements apply first, then the transfers. Appends the transfers'
    verdicts and new statuses to ``out/transfers``, and the movements that were accepted and both
    legs of each transfer applied to ``out/ledger``. Legs take negative movement ids made from the
    transfer's, as any positive one may still arrive.
    """
    valid = _accepted_stream(movements, products, warehouses, users)
    pending = posting.pending(posting.valid_transfers(transfers, products, warehouses, users)).dropDuplicates(["transfer_id"])
    both = valid.select(F.struct(*valid.columns).alias("movement")).unionByName(
        pending.select(F.struct(*pending.columns).alias("transfer")), allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = landed(batch, "arrived")
        # Both ids are always filled. Parquet keeps statistics of them, not of the structs, so each
        # side skips the rows of the other.
        moved = arrived.filter("movement.movement_id IS NOT NULL").select("movement.*")
        asked = arrived.filter("transfer.transfer_id IS NOT NULL").select("transfer.*")
        # A transfer's destination counts too, so all balances of a product are at hand.
        touched = moved.select("product_id").union(asked.select("product_id")).distinct()
        before = landed(live_balances(opening, out, batch_id, touched), "before")
        posted = posting.post_movements(moved, before)
        applied = landed(posting.apply_transfers(posting.final_balances(posted), asked), "applied")
        verdicts = applied.filter("kind = 'transfer'").select(
            F.col("id").alias("transfer_id"), "product_id", F.col("warehouse_id").alias("from_warehouse_id"),
            "to_warehouse_id", F.col("quantity").cast("int").alias("quantity"), "accepted",
            F.when(F.col("accepted"), "completed").otherwise("pending").alias("transfer_status"))
        legs = posting.transfer_legs(asked.join(verdicts.filter("accepted"), "transfer_id", "left_semi"), F.lit(now))
        legs = legs.withColumns({"movement_id": -2 * F.col("transfer_id") - F.col("leg"), "notes": F.lit(None).cast("string")})
        # Each movement has one verdict. The refused ones are in few files, the accepted ones in all.
        refused = posted.filter("kind = 'movement' AND NOT accepted").select(F.col("id").alias("movement_id"))
        entries = moved.join(refused, "movement_id", "left_anti").select(*STOCK_MOVEMENTS.column_names)
        _write_all({f"{out}/transfers": verdicts, f"{out}/balances": posting.final_balances(applied),
                    f"{out}/ledger": entries.union(legs.select(*STOCK_MOVEMENTS.column_names))}, batch_id)
        _write_snapshot(opening, out, batch_id)

    return _run(both, sink, f"{out}/checkpoint", "append", available_now)


WATCHED_SCHEMA = T.StructType([
    T.StructField("transfer_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("from_warehouse_id", T.LongType()), T.StructField("to_warehouse_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("due_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType())])


def arrival_stream(movements: DataFrame, transfers: DataFrame, products: DataFrame, warehouses: DataFrame,
                   users: DataFrame, out: str, days: int = 7, available_now: bool = True):
    """Keep for each open transfer when it is due and when its goods first arrived, in ``out/watched``.

    Both streams meet in one aggregation by transfer, so it does not matter which side comes first
    or how late: goods that arrived in time but are reported late still count. An arrival names its
    transfer in its reference. Each micro-batch writes the transfers that it changed.
    """
    route = ["product_id", "from_warehouse_id", "to_warehouse_id", "quantity"]
    due = F.col("transfer_date") + F.make_dt_interval(F.lit(days))
    asked = posting.validate_transfers(transfers, products, warehouses, users).filter(
        "reason IS NULL AND transfer_status IN ('pending', 'in_transit') AND transfer_date IS NOT NULL").select(
        "transfer_id", F.struct(*route, due.alias("due_at")).alias("transfer"))
    named = F.regexp_extract("reference_id", r"\ATR-(-?[0-9]+)\z", 1).try_cast("bigint")
    arrived = ledger.accepted_movements(movements, products, warehouses, users, dedupe=False).filter(
        "movement_type = 'transfer_in' AND movement_date IS NOT NULL").select(
        named.alias("transfer_id"), F.col("movement_date").alias("arrived_at"), "reference_id")
    arrived = arrived.filter(F.concat(F.lit("TR-"), F.col("transfer_id").cast("string")) == F.col("reference_id"))
    watched = (asked.unionByName(arrived.drop("reference_id"), allowMissingColumns=True).groupBy("transfer_id")
               .agg(F.max("transfer").alias("transfer"), F.min("arrived_at").alias("arrived_at"))
               .select("transfer_id", "transfer.*", "arrived_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/watched", batch_id)

    return _run(watched, sink, f"{out}/checkpoint", "update", available_now)


def movement_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, STOCK_MOVEMENTS, pattern, max_files_per_trigger)


def transfer_file_stream(spark: SparkSession, folder: str,
                         pattern: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, STOCK_TRANSFERS, pattern, max_files_per_trigger)

