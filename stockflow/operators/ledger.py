"""The stock ledger: validation, balances and keyed running figures.

A movement is valid when its required columns are filled, its quantity is
positive, its type and status are in their value lists (ignoring case and
accents), its reference fits 100 characters and its product, warehouse and
creator exist. Balances follow the ledger's posting rule: a key without a
balance takes ``+quantity`` from its first row whatever the type; afterwards
purchase, return and transfer_in add and sale, adjustment and transfer_out
subtract.

Running figures per (product, warehouse) use a two-level scan so that one hot
key never lands in a single task: rows are bucketed by ``movement_id`` range
inside their key, scanned per (key, bucket), and bucket totals are scanned per
key and joined back. Bucket width bounds the rows of any one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expressions import canonical_value, signed_quantity
from stockflow.schemas import MOVEMENT_STATUSES, MOVEMENT_TYPES, STOCK_MOVEMENTS
from stockflow.sources.tables import dealt, landed

KEY = ["product_id", "warehouse_id"]
MOVEMENT_COLUMNS = STOCK_MOVEMENTS.column_names

# Rows of one key within one scan bucket are at most this many (ids are unique).
DEFAULT_BUCKET_WIDTH = 1 << 20
# Movements that refer to the same parent are looked up in this many parts.
PARENT_PARTS = 16


def _join_parent(df: DataFrame, parent: DataFrame, parent_col: str, col: str, how: str,
                 flag: str | None = None, few: bool = False) -> DataFrame:
    """Join rows with the row of ``parent`` that ``col`` names; ``flag`` is true where there is one.

    One user or product may stand in a large share of the ledger. Each parent key is repeated
    for every part of the movements, so that no task gets all rows of such a key. The parents'
    keys are hashed and the movements stream past them, so that no task sorts movements. ``few``
    parents are left to the planner, which can send them to all tasks.
    """
    keys = parent.select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
    keys = keys.withColumn("_part", F.explode(F.array(*[F.lit(i) for i in range(PARENT_PARTS)])))
    if flag:
        keys = keys.withColumn(flag, F.lit(True))
    part = F.pmod(F.xxhash64("movement_id"), F.lit(PARENT_PARTS)).cast("int")
    return df.withColumn("_part", part).join(
        keys if few else keys.hint("shuffle_hash"), [col, "_part"], how).drop("_part")


def _with_broken_rule(movements: DataFrame) -> DataFrame:
    """Add ``_type`` and ``_status`` in declared spelling and ``_broken``, the first rule a row breaks by itself."""
    required = ["movement_id", "product_id", "warehouse_id", "quantity", "unit_price",
                "movement_type", "movement_status", "created_by"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    broken = (F.when(any_null, "not_null")
              .when(F.col("quantity") <= 0, "check")
              .when(F.col("_type").isNull() | F.col("_status").isNull(), "enum")
              .when(F.char_length("reference_id") > 100, "too_long"))
    return movements.withColumns({
        "_type": canonical_value("movement_type", MOVEMENT_TYPES),
        "_status": canonical_value("movement_status", MOVEMENT_STATUSES)}).withColumn("_broken", broken)


def validate_movements(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                       users: DataFrame) -> DataFrame:
    """Every movement row with ``reject_reason`` (NULL when valid).

    The reason is the first broken rule of: not_null, check (quantity > 0), enum,
    too_long (reference_id over 100 characters) and foreign_key. Valid rows carry
    their type and status in the declared lower-case spelling.
    """
    df = _with_broken_rule(movements)
    df = _join_parent(df, products, "product_id", "product_id", "left", "_p")
    df = _join_parent(df, warehouses, "warehouse_id", "warehouse_id", "left", "_w", few=True)
    df = _join_parent(df, users, "user_id", "created_by", "left", "_u")
    unknown = F.col("_p").isNull() | F.col("_w").isNull() | F.col("_u").isNull()
    out = df.withColumn("reject_reason", F.coalesce("_broken", F.when(unknown, "foreign_key")))
    out = out.withColumns({
        "movement_type": F.when(F.col("reject_reason").isNull(), F.col("_type"))
        .otherwise(F.col("movement_type")),
        "movement_status": F.when(F.col("reject_reason").isNull(), F.col("_status"))
        .otherwise(F.col("movement_status")),
    })
    return out.select(*MOVEMENT_COLUMNS, "reject_reason")


def accepted_movements(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                       users: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid movements, one per ``movement_id`` (rows sharing an id are copies).

    These are the rows that ``validate_movements`` gives no reason to reject. Rules on single
    rows are applied first, so only columns that the caller uses travel to the parents' keys.
    ``dedupe=False`` leaves re-sent copies in place for callers that shuffle by
    key anyway and can skip adjacent copies themselves.
    """
    valid = (_with_broken_rule(movements).filter(F.col("_broken").isNull())
             .withColumns({"movement_type": F.col("_type"), "movement_status": F.col("_status")})
             .select(*MOVEMENT_COLUMNS))
    valid = _join_parent(valid, products, "product_id", "product_id", "left_semi")
    valid = _join_parent(valid, warehouses, "warehouse_id", "warehouse_id", "left_semi", few=True)
    valid = _join_parent(valid, users, "user_id", "created_by", "left_semi").select(*MOVEMENT_COLUMNS)
    return one_per_movement(valid) if dedupe else valid


def one_per_movement(movements: DataFrame) -> DataFrame:
    """One row per ``movement_id``. Copies are few, so rows are dealt out by id before any are sorted."""
    return dealt(movements, "movement_id").dropDuplicates(["movement_id"])


def rejected_movements(validated: DataFrame) -> DataFrame:
    """Quarantine rows: the movement id and the rule it broke."""
    return (validated.filter(F.col("reject_reason").isNotNull())
            .select("movement_id", F.col("reject_reason").alias("reason")))


def _first_row_fix(movement_id: str = "movement_id") -> Column:
    """Per-key aggregate: how much the first row's +quantity rule adds to the signed sum."""
    return F.min_by(F.col("quantity").cast("bigint") - F.col("_delta"), F.col(movement_id))


def rebuild_levels(valid: DataFrame) -> DataFrame:
    """Final unguarded balance per key, starting from no balance.

    Equals the signed sum plus the first row's correction, so it is a plain
    aggregation with map-side combine: a hot key costs one partial row per task.
    """
    return (valid.withColumn("_delta", signed_quantity())
            .groupBy(*KEY)
            .agg((F.sum("_delta") + _first_row_fix()).alias("quantity")))


def ledger_sums(valid: DataFrame) -> DataFrame:
    """Per key: the plain signed sum, the first-row correction and the row count."""
    return (valid.withColumn("_delta", signed_quantity())
            .groupBy(*KEY)
            .agg(F.sum("_delta").alias("signed_sum"), _first_row_fix().alias("first_fix")))


def one_per_key(levels: DataFrame) -> DataFrame:
    """One balance per key. Balances are dealt out by key, so a join with sums of the ledger runs in as many tasks."""
    return dealt(levels, *KEY).dropDuplicates(KEY)


def refresh_levels(snapshot: DataFrame, batch: DataFrame, now: Column) -> DataFrame:
    """Merge a batch of movements into a balance snapshot without any guard.

    Existing keys add the batch's signed sum and take ``now``; new keys start from
    their first row at +quantity; keys without batch rows are unchanged.
    """
    sums = ledger_sums(batch)
    joined = one_per_key(snapshot).join(sums, KEY, "full_outer")
    has_batch = F.col("signed_sum").isNotNull()
    quantity = (F.when(~has_batch, F.col("quantity"))
                .when(F.col("quantity").isNull(), F.col("signed_sum") + F.col("first_fix"))
                .otherwise(F.col("quantity") + F.col("signed_sum")))
    return joined.select(*KEY, quantity.alias("quantity"),
                         F.when(has_batch, now).otherwise(F.col("last_updated"))
                         .alias("last_updated"))


def reconcile_levels(levels: DataFrame, valid: DataFrame) -> DataFrame:
    """Keys whose stored balance differs from the plain signed sum of the ledger."""
    sums = (valid.withColumn("_delta", signed_quantity()).groupBy(*KEY)
            .agg(F.sum("_delta").alias("ledger_quantity")))
    stored = one_per_key(levels).select(*KEY, F.col("quantity").alias("stored_quantity"))
    joined = stored.join(sums, KEY, "full_outer")
    return (joined.filter(~F.col("stored_quantity").eqNullSafe(F.col("ledger_quantity")))
            .select(*KEY, "stored_quantity", "ledger_quantity",
                    (F.coalesce("ledger_quantity", F.lit(0))
                     - F.coalesce("stored_quantity", F.lit(0))).alias("difference")))


def levels_as_of(levels: DataFrame, valid: DataFrame, as_of: Column) -> DataFrame:
    """Balances from opening levels plus the movements dated before ``as_of``."""
    used = valid.filter(F.col("movement_date").isNotNull() & (F.col("movement_date") < as_of))
    sums = ledger_sums(used)
    opening = one_per_key(levels).select(*KEY, F.col("quantity").alias("opening"))
    joined = opening.join(sums, KEY, "full_outer")
    quantity = (F.when(F.col("opening").isNull(), F.col("signed_sum") + F.col("first_fix"))
                .otherwise(F.col("opening") + F.coalesce("signed_sum", F.lit(0))))
    return joined.select(*KEY, quantity.alias("quantity"))


def keyed_scan(df: DataFrame, keys: list[str], order: str, value: str, how: str,
               out: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the sum or max of ``value`` over earlier rows of the same key.

    "Earlier" means a smaller ``order`` (which must be unique within a key); the
    first row of a key gets NULL. The scan runs per (key, order bucket) and adds
    each bucket's offset from a scan over per-bucket totals, so a single hot key
    is spread over many window partitions.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    combine = {"sum": lambda a, b: a + b, "max": lambda a, b: F.greatest(a, b)}[how]
    bucketed = dealt(df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width))), *keys, "_bucket")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", agg(value).over(inner))
    # Totals come from the windowed rows, which are already clustered by (key, bucket),
    # so they need no further shuffle; the input itself is read for either branch.
    totals = local.groupBy(*keys, "_bucket").agg(agg(value).alias("_total"))
    outer = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", agg("_total").over(outer).alias("_offset"))
    joined = local.join(offsets, [*keys, "_bucket"], "inner")
    res = (F.when(F.col("_offset").isNull(), F.col("_local"))
           .when(F.col("_local").isNull(), F.col("_offset"))
           .otherwise(combine(F.col("_offset"), F.col("_local"))))
    return joined.withColumn(out, res).drop("_bucket", "_local", "_offset")


def running_sums(df: DataFrame, keys: list[str], order: str, values: list[str],
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``<value>_before`` for each value: its sum over earlier rows of the same key, 0 for the first.

    Works like ``keyed_scan``, but computes its input once, however expensive it is.
    """
    place = [*keys, "_bucket"]
    earlier = Window.partitionBy(*place).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = dealt(df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width))), *place)
    rows = landed(rows.withColumns({f"_{v}": F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in values}), "sums")
    totals = rows.groupBy(*place).agg(*[F.sum(v).alias(v) for v in values])
    buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*place, *[F.coalesce(F.sum(v).over(buckets), F.lit(0)).alias(f"{v}_before") for v in values])
    joined = dealt(rows, *place).join(offsets, place)
    return joined.withColumns({f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in values}).drop(
        "_bucket", *[f"_{v}" for v in values])


def sums_in_order(df: DataFrame, order: list[Column], value: str) -> tuple[DataFrame, object]:
    """Add ``<value>_before``, its sum over all earlier rows of the whole table, and return its total too.

    Each task sorts one range of the order, which must be unique; the ranges' totals, one row
    each, are then summed up in turn. The total of an empty table is None.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    rows = landed(ranges, "ranges")
    totals = rows.groupBy("_range").agg(F.sum(value).alias("_total"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(earlier(Window.orderBy("_range"))), F.lit(0)).alias("_offset"))
    within = F.coalesce(F.sum(value).over(earlier(Window.partitionBy("_range").orderBy(*order))), F.lit(0))
    summed = rows.withColumn("_within", within).join(offsets, "_range")
    return (summed.withColumn(f"{value}_before", F.col("_offset") + F.col("_within")).drop("_range", "_within", "_offset"),
            rows.agg(F.sum(value)).first()[0])


def last_known(df: DataFrame, keys: list[str], position: str, value: str, bucket_width: int) -> DataFrame:
    """Fill ``value`` from the row of the same key with the largest value at or before each row's position.

    With a struct that starts with the position, this is an as-of lookup. A key's positions are cut
    into buckets; what is known at the end of a bucket is carried on between buckets, so no key is
    sorted by one task.
    """
    place = [*keys, "_bucket"]
    along = Window.partitionBy(*place).orderBy(position)
    so_far = along.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = dealt(df.withColumn("_bucket", F.floor(F.col(position) / F.lit(bucket_width))), *place)
    rows = landed(rows.withColumns({value: F.max(value).over(so_far), "_last": F.lead(F.lit(True)).over(along).isNull()}), "known")
    buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.filter("_last").select(*place, F.max(value).over(buckets).alias("_carried"))
    return dealt(rows.drop("_last"), *place).join(ends, place).withColumn(value, F.coalesce(value, "_carried")).drop(
        "_bucket", "_carried")


def running_balance(valid: DataFrame, opening: DataFrame | None = None,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Unguarded balance each movement sees and leaves on its key.

    Without an opening balance the key's first row sets ``+quantity`` and has a
    NULL ``balance_before``. Adds ``balance_before``, ``balance_after`` and ``_delta``.
    Per-key constants (the first-row correction and the opening balance) travel on
    the per-bucket table, so raw rows are only ever shuffled by (key, bucket).
    """
    df = dealt(valid.withColumn("_delta", signed_quantity())
               .withColumn("_bucket", F.floor(F.col("movement_id") / F.lit(bucket_width))), *KEY, "_bucket")
    inner = Window.partitionBy(*KEY, "_bucket").orderBy("movement_id").rowsBetween(
        Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.sum("_delta").over(inner))
    # Totals come from the windowed rows, which are already clustered by (key, bucket),
    # so they need no further shuffle; the input itself is read for either branch.
    totals = local.groupBy(*KEY, "_bucket").agg(
        F.sum("_delta").alias("_total"), _first_row_fix().alias("_bfix"),
        F.min("movement_id").alias("_bmin"))
    by_key = Window.partitionBy(*KEY).orderBy("_bucket")
    offsets = dealt(totals, *KEY).select(
        *KEY, "_bucket",
        F.sum("_total").over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
        F.first("_bfix").over(by_key).alias("_fix"),
        F.first("_bmin").over(by_key).alias("_first_id"))
    if opening is not None:
        open_q = opening.dropDuplicates(KEY).select(*KEY, F.col("quantity").alias("_open"))
        offsets = offsets.join(open_q, KEY, "left")
    else:
        offsets = offsets.withColumn("_open", F.lit(None).cast("bigint"))
    joined = local.join(offsets, [*KEY, "_bucket"], "inner")
    zero = F.lit(0).cast("bigint")
    before_sum = F.coalesce(F.col("_offset"), zero) + F.coalesce(F.col("_local"), zero)
    is_first = F.col("movement_id") == F.col("_first_id")
    no_open_before = F.when(is_first, F.lit(None).cast("bigint")).otherwise(
        before_sum + F.col("_fix"))
    before = F.when(F.col("_open").isNull(), no_open_before).otherwise(F.col("_open") + before_sum)
    after = F.when(F.col("_open").isNull() & is_first, F.col("quantity").cast("bigint")).otherwise(
        before + F.col("_delta"))
    return (joined.withColumns({"balance_before": before, "balance_after": after})
            .drop("_bucket", "_local", "_offset", "_fix", "_first_id", "_open"))


def first_overdraft(valid: DataFrame, opening: DataFrame,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per key, the first outbound row whose unguarded balance before it is below its quantity."""
    rb = running_balance(valid, opening, bucket_width)
    over = rb.filter(F.col("movement_type").isin("sale", "adjustment", "transfer_out")
                     & F.col("balance_before").isNotNull()
                     & (F.col("balance_before") < F.col("quantity")))
    first = F.min_by(F.struct("movement_id", "quantity", "balance_before"), F.col("movement_id"))
    return (over.groupBy(*KEY).agg(first.alias("f"))
            .select(*KEY, "f.movement_id", "f.quantity", "f.balance_before"))


def backdated_movements(valid: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Movements dated before some earlier-recorded movement of the same key."""
    scanned = keyed_scan(valid.select(*KEY, "movement_id", "movement_date"), KEY, "movement_id",
                         "movement_date", "max", "max_earlier_date", bucket_width)
    return (scanned.filter(F.col("movement_date") < F.col("max_earlier_date"))
            .select("movement_id", *KEY, "movement_date", "max_earlier_date"))


def monthly_statement(levels: DataFrame, valid: DataFrame) -> DataFrame:
    """Opening balance, units received and issued and closing balance per key and month.

    The ledger is dealt out and summed per key and month, without sorting it; only those sums,
    at most one per month, are then put in order. A key without a stored balance receives its
    first row whatever the type.
    """
    delta, quantity = signed_quantity(), F.col("quantity").cast("bigint")
    zero = F.lit(0).cast("bigint")
    dated = (valid.filter(F.col("movement_date").isNotNull())
             .withColumn("month", F.trunc(F.to_date("movement_date"), "month")))
    months = (dealt(dated, *KEY, "month").groupBy(*KEY, "month")
              .agg(F.sum(F.when(delta > 0, quantity).otherwise(zero)).alias("received"),
                   F.sum(F.when(delta < 0, quantity).otherwise(zero)).alias("issued"),
                   F.min("movement_id").alias("first"),
                   F.min_by(F.when(delta < 0, quantity).otherwise(zero), "movement_id").alias("first_issued")))
    stored = levels.dropDuplicates(KEY).select(*KEY, F.col("quantity").alias("stored"))
    by_key = Window.partitionBy(*KEY)
    turned = F.when(F.col("stored").isNull() & (F.col("first") == F.min("first").over(by_key)),
                    F.col("first_issued")).otherwise(zero)
    months = (dealt(months, *KEY).join(stored, KEY, "left").withColumn("turned", turned)
              .withColumns({"received": F.col("received") + F.col("turned"),
                            "issued": F.col("issued") - F.col("turned")}))
    so_far = by_key.orderBy("month")
    closing = F.coalesce("stored", zero) + F.sum(F.col("received") - F.col("issued")).over(so_far)
    return months.withColumn("closing", closing).select(
        *KEY, "month", (F.col("closing") - F.col("received") + F.col("issued")).alias("opening"),
        "received", "issued", "closing")
