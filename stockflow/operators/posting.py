"""Guarded posting of movements and transfers onto balances.

The stock guard is not a prefix sum: a refused row leaves the balance alone and
so changes what every later row sees. It can still be worked on in parallel. A
key's rows are cut into ranges of ids, and each range is summed up by its net
change and the lowest balance it needs at its start to refuse nothing. A range
that gets it takes its balances from sums over its rows. Only the others are
replayed row by row in id order, by ``mapInArrow`` over one shuffle and a sort.
Such a fold streams Arrow batches and carries only the balances of the current
product across batch boundaries, so no group is ever collected into memory.
Transfers are then folded the same way per product, over the resulting balances.

Rules: a key with no balance takes ``+quantity`` from its first accepted row
whatever the type (``strict=True`` starts it at 0 instead). An outbound row
(sale, adjustment, transfer_out) is refused when a balance exists and is smaller
than its quantity. A transfer is refused when its source has a balance smaller
than its quantity; otherwise the source, then the destination, move.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.expressions import canonical_value, movement_sign, signed_quantity
from stockflow.operators import ledger
from stockflow.schemas import OUTBOUND_TYPES, TRANSFER_STATUSES
from stockflow.sources.tables import landed

KEY = ["product_id", "warehouse_id"]

POSTED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),          # movement, transfer or balance
    T.StructField("id", T.LongType()),              # movement_id or transfer_id
    T.StructField("product_id", T.LongType()),
    T.StructField("warehouse_id", T.LongType()),    # the source for a transfer
    T.StructField("to_warehouse_id", T.LongType()),
    T.StructField("movement_type", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("accepted", T.BooleanType()),     # for balance rows: changed by this run
    T.StructField("balance_before", T.LongType()),
    T.StructField("balance_after", T.LongType()),
])

_OPENING, _MOVEMENT, _TRANSFER = 0, 1, 2


_ARROW_OUT = pa.schema([
    ("kind", pa.string()), ("id", pa.int64()), ("product_id", pa.int64()),
    ("warehouse_id", pa.int64()), ("to_warehouse_id", pa.int64()),
    ("movement_type", pa.string()), ("quantity", pa.int64()), ("accepted", pa.bool_()),
    ("balance_before", pa.int64()), ("balance_after", pa.int64())])


def _fold_rows(batches, strict: bool):
    """Fold sorted rows batch by batch, carrying the current product's balances.

    The Python loop only decides verdicts and balances; the columns that pass
    through (ids, keys, type, quantity) are taken from the input batch with one
    Arrow filter, so per-row work stays small.
    """
    product = None
    balances: dict[int, int] = {}
    touched: set[int] = set()
    last_phase = last_w = last_seq = None
    flushed_p, flushed_w, flushed_b, flushed_t = [], [], [], []

    def flush():
        for w, b in balances.items():
            flushed_p.append(product)
            flushed_w.append(w)
            flushed_b.append(b)
            flushed_t.append(w in touched)

    def balance_batch():
        n = len(flushed_p)
        none = pa.nulls(n, pa.int64())
        out = pa.RecordBatch.from_arrays([
            pa.array(["balance"] * n, pa.string()), none, pa.array(flushed_p, pa.int64()),
            pa.array(flushed_w, pa.int64()), none, pa.nulls(n, pa.string()), none,
            pa.array(flushed_t, pa.bool_()), none, pa.array(flushed_b, pa.int64())],
            schema=_ARROW_OUT)
        flushed_p.clear(); flushed_w.clear(); flushed_b.clear(); flushed_t.clear()
        return out

    for batch in batches:
        keep, accepted, before, after = [], [], [], []
        keep_append, acc_append = keep.append, accepted.append
        before_append, after_append = before.append, after.append
        for phase, p, w, to_w, seq, q, sign in zip(
                batch.column("_phase").to_pylist(), batch.column("product_id").to_pylist(),
                batch.column("warehouse_id").to_pylist(),
                batch.column("to_warehouse_id").to_pylist(), batch.column("_seq").to_pylist(),
                batch.column("quantity").to_pylist(), batch.column("_sign").to_pylist()):
            if p != product:
                if product is not None:
                    flush()
                product, balances, touched = p, {}, set()
                last_phase = last_w = last_seq = None
            if phase == _OPENING:
                balances.setdefault(w, q)
                keep_append(False)
                continue
            if seq == last_seq and w == last_w and phase == last_phase:
                keep_append(False)  # a re-sent copy of the row just folded
                continue
            last_phase, last_w, last_seq = phase, w, seq
            keep_append(True)
            if phase == _MOVEMENT:
                b = balances.get(w)
                if b is None and strict:
                    b = balances[w] = 0
                before_append(b)
                if sign < 0 and b is not None and b < q:
                    acc_append(False)
                    after_append(b)
                else:
                    b = q if b is None else b + sign * q
                    balances[w] = b
                    touched.add(w)
                    acc_append(True)
                    after_append(b)
            else:
                src = balances.get(w)
                before_append(src)
                after_append(None)
                if src is not None and src < q:
                    acc_append(False)
                else:
                    acc_append(True)
                    balances[w] = q if src is None else src - q
                    dst = balances.get(to_w)
                    balances[to_w] = q if dst is None else dst + q
                    touched.update((w, to_w))
        if accepted:
            sel = batch.filter(pa.array(keep, pa.bool_()))
            kind = pa.array(["movement" if ph == _MOVEMENT else "transfer"
                             for ph in sel.column("_phase").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([
                kind, sel.column("_seq"), sel.column("product_id"), sel.column("warehouse_id"),
                sel.column("to_warehouse_id"), sel.column("movement_type"),
                sel.column("quantity"), pa.array(accepted, pa.bool_()),
                pa.array(before, pa.int64()), pa.array(after, pa.int64())], schema=_ARROW_OUT)
        if flushed_p:
            yield balance_batch()
    if product is not None:
        flush()
        yield balance_batch()


def _opening_rows(opening: DataFrame) -> DataFrame:
    return opening.select(
        F.lit(_OPENING).alias("_phase"), "product_id", "warehouse_id",
        F.lit(None).cast("bigint").alias("to_warehouse_id"),
        F.lit(None).cast("bigint").alias("_seq"), F.col("quantity").cast("bigint"),
        F.lit(0).alias("_sign"), F.lit(None).cast("string").alias("movement_type"))


def _movement_rows(valid: DataFrame) -> DataFrame:
    return valid.select(
        F.lit(_MOVEMENT).alias("_phase"), "product_id", "warehouse_id",
        F.lit(None).cast("bigint").alias("to_warehouse_id"),
        F.col("movement_id").alias("_seq"), F.col("quantity").cast("bigint"),
        movement_sign().alias("_sign"), "movement_type")


def _transfer_rows(transfers: DataFrame) -> DataFrame:
    return transfers.select(
        F.lit(_TRANSFER).alias("_phase"), "product_id",
        F.col("from_warehouse_id").alias("warehouse_id"), "to_warehouse_id",
        F.col("transfer_id").alias("_seq"), F.col("quantity").cast("bigint"),
        F.lit(0).alias("_sign"), F.lit(None).cast("string").alias("movement_type"))


def _fold(rows: DataFrame, partition_cols: list[str], strict: bool) -> DataFrame:
    # Movements and openings sort by key then id; transfers come after them, in id order.
    w_sort = F.when(F.col("_phase") == _TRANSFER, F.lit(None).cast("bigint")).otherwise(
        F.col("warehouse_id"))
    grp = F.when(F.col("_phase") == _TRANSFER, 1).otherwise(0)
    # Hashing the columns here makes this a shuffle of its own: a union whose inputs are already
    # partitioned by them would be taken as it is, and runtime re-planning may deal them anew.
    ordered = (rows.repartition(F.xxhash64(*partition_cols))
               .sortWithinPartitions("product_id", grp, w_sort, "_phase", "_seq"))
    return ordered.mapInArrow(lambda it: _fold_rows(it, strict), POSTED_SCHEMA)


def _rows_by_range(valid: DataFrame, width: int) -> DataFrame:
    """Movements with the sum of the earlier changes in their key's range of ids, null for its first row.

    Copies of a row share its key and range, so one shuffle serves to drop them and to sum.
    """
    place = [*KEY, "_range"]
    rows = valid.select("movement_id", *KEY, "movement_type", F.col("quantity").cast("bigint").alias("quantity"),
                        F.floor(F.col("movement_id") / F.lit(width)).alias("_range"))
    rows = rows.repartition(*place).dropDuplicates([*place, "movement_id"]).withColumn("_delta", signed_quantity())
    earlier = Window.partitionBy(*place).orderBy("movement_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_before", F.sum("_delta").over(earlier))


def _range_summaries(rows: DataFrame, opening: DataFrame) -> DataFrame:
    """One row per key and range: its net ``gain``, the balance it ``needs`` and the unguarded one at its ``start``.

    A key without a balance starts at 0 here, and its first row, which adds its quantity whatever
    its type, needs nothing; ``turned`` is what that adds to the row's own change.
    """
    out, first = F.col("movement_type").isin(*OUTBOUND_TYPES), F.struct("quantity", "_delta")
    ranges = rows.groupBy(*KEY, "_range").agg(
        F.sum("_delta").alias("net"), F.max(F.when(out, F.col("quantity") - F.col("_before"))).alias("later"),
        F.min_by(first, "movement_id").alias("first"))
    by_range = Window.partitionBy(*KEY).orderBy("_range")
    ranges = ranges.join(opening.withColumnRenamed("quantity", "opening"), KEY, "left").withColumn(
        "new", F.col("opening").isNull() & (F.row_number().over(by_range) == 1))
    turned = F.when(F.col("new"), F.col("first.quantity") - F.col("first._delta")).otherwise(0)
    needs = F.when(F.col("new"), F.col("later") - turned).otherwise(
        F.greatest("later", F.when(F.col("first._delta") < 0, F.col("first.quantity"))))
    ranges = ranges.withColumns({"turned": turned, "needs": needs, "gain": F.col("net") + turned})
    start = F.coalesce("opening", F.lit(0)) + F.coalesce(
        F.sum("gain").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return ranges.select(*KEY, "_range", "new", "turned", "needs", "gain", start.alias("start"))


def post_movements(valid: DataFrame, opening: DataFrame, strict: bool = False,
                   range_width: int = ledger.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Guarded posting of valid movements onto opening balances, per key in id order.

    Returns ``POSTED_SCHEMA`` rows: one ``movement`` verdict per distinct movement
    and one ``balance`` row per key holding a balance afterwards (untouched
    opening keys and zero balances included). ``valid`` may still hold re-sent copies.

    Refused rows only ever leave more in stock, by an ``extra`` that stays the same until the
    next refusal. In each round every key passes over all ranges that refuse nothing with its
    extra and replays the next one; the number of ranges replayed at once doubles, so keys that
    are short all the time take few rounds.
    """
    opening = opening.select(*KEY, F.col("quantity").cast("bigint").alias("quantity")).dropDuplicates(KEY)
    rows = landed(_rows_by_range(valid, range_width), "movements")
    if strict:
        new = rows.select(*KEY).distinct().join(opening, KEY, "left_anti")
        opening = opening.union(new.select(*KEY, F.lit(0).cast("bigint")))
    left = _range_summaries(rows, opening).withColumn("extra", F.lit(0).cast("bigint"))
    calm, replayed, ends, at_once = [], [], [], 1
    while True:
        short = F.min(F.when(F.col("start") + F.col("extra") < F.col("needs"), F.col("_range"))).over(
            Window.partitionBy(*KEY))
        nth = F.count_if(F.col("_range") >= F.col("short")).over(Window.partitionBy(*KEY).orderBy("_range"))
        left = landed(left.withColumn("short", short).withColumn("nth", nth), "ranges")
        most = left.agg(F.max("nth")).first()[0] or 0
        calm.append(left.filter("short IS NULL OR _range < short"))
        if not most:
            break
        due = left.filter("_range >= short")
        now = due.filter(F.col("nth") <= at_once)
        openings = now.filter("nth = 1 AND NOT new").select(*KEY, (F.col("start") + F.col("extra")).alias("quantity"))
        again = landed(_fold(_opening_rows(openings).unionByName(
            _movement_rows(rows.join(now.select(*KEY, "_range"), [*KEY, "_range"]))), KEY, False), "replayed")
        replayed.append(again)
        end = again.filter("kind = 'balance'").select(*KEY, F.col("balance_after").alias("balance"), "accepted")
        ends.append(end.join(now.groupBy(*KEY).agg(F.max("_range").alias("_range")), KEY))
        if most <= at_once:
            break
        # What later ranges start with beyond the unguarded balance.
        later = due.filter(F.col("nth") > at_once).drop("nth", "short", "extra")
        first = F.first("start").over(Window.partitionBy(*KEY).orderBy("_range"))
        left = later.join(end, KEY).withColumn("extra", F.col("balance") - first).drop("balance", "accepted")
        at_once *= 2
    posted = _as_posted(rows, reduce(DataFrame.unionByName, calm), opening, ends)
    return reduce(DataFrame.unionByName, [posted, *[again.filter("kind = 'movement'") for again in replayed]])


def _as_posted(rows: DataFrame, calm: DataFrame, opening: DataFrame, ends: list[DataFrame]) -> DataFrame:
    """Verdicts of the ranges that refuse nothing, and the last balance of every key.

    ``ends`` has the balances that replayed ranges leave.
    """
    none = F.lit(None).cast("bigint")
    found = calm.select(*KEY, "_range", "new", "turned", (F.col("start") + F.col("extra")).alias("balance"), "gain")
    first = F.col("_before").isNull() & F.col("new")
    before = F.when(~first, F.col("balance") + F.coalesce("_before", F.lit(0)) + F.col("turned"))
    verdicts = rows.join(found, [*KEY, "_range"]).select(
        F.lit("movement").alias("kind"), F.col("movement_id").alias("id"), *KEY, none.alias("to_warehouse_id"),
        "movement_type", "quantity", F.lit(True).alias("accepted"), before.alias("balance_before"),
        F.coalesce(before + F.col("_delta"), F.col("quantity")).alias("balance_after"))
    last = reduce(DataFrame.unionByName, [
        opening.select(*KEY, none.alias("_range"), F.col("quantity").alias("balance"), F.lit(False).alias("accepted")),
        found.select(*KEY, "_range", (F.col("balance") + F.col("gain")).alias("balance"), F.lit(True).alias("accepted")),
        *[end.select(*KEY, "_range", "balance", "accepted") for end in ends]])
    last = last.groupBy(*KEY).agg(F.max(F.struct("_range", "balance")).alias("last"), F.max("accepted").alias("accepted"))
    return verdicts.unionByName(last.select(
        F.lit("balance").alias("kind"), none.alias("id"), *KEY, none.alias("to_warehouse_id"),
        F.lit(None).cast("string").alias("movement_type"), none.alias("quantity"), "accepted",
        none.alias("balance_before"), F.col("last.balance").alias("balance_after")))


def final_balances(posted: DataFrame) -> DataFrame:
    """The balance rows of a fold's output, as (product_id, warehouse_id, quantity)."""
    return posted.filter(F.col("kind") == "balance").select(
        *KEY, F.col("balance_after").alias("quantity"))


def post_then_transfer(valid: DataFrame, opening: DataFrame, transfers: DataFrame) -> DataFrame:
    """Post movements, then apply transfers in id order against the resulting balances.

    Movements fold per (product, warehouse) key, the finest grain the guard
    allows; only the resulting balances (one row per key) and the transfers are
    then shuffled by product, because both legs of a transfer touch the same
    product and so one task holds everything a transfer reads or writes. Returns
    the transfer verdicts and final balance rows.
    """
    return apply_transfers(final_balances(post_movements(valid, opening)), transfers)


def apply_transfers(levels: DataFrame, transfers: DataFrame) -> DataFrame:
    """Apply transfers in id order onto given balances (one per key, NULL-free)."""
    rows = _opening_rows(levels).unionByName(_transfer_rows(transfers))
    return _fold(rows, ["product_id"], False)


def validate_transfers(transfers: DataFrame, products: DataFrame, warehouses: DataFrame,
                       users: DataFrame) -> DataFrame:
    """Every transfer with ``reason``: the first rule it breaks, null when it is accepted.

    Accepted rows carry their status in the declared spelling, refused ones as stored.
    """
    required = ["transfer_id", "product_id", "from_warehouse_id", "to_warehouse_id", "quantity",
                "transfer_status", "created_by"]
    parents = {"product_id": (products, "product_id"), "from_warehouse_id": (warehouses, "warehouse_id"),
               "to_warehouse_id": (warehouses, "warehouse_id"), "created_by": (users, "user_id")}
    checked = transfers.withColumn("_status", canonical_value("transfer_status", TRANSFER_STATUSES))
    for column, (parent, key) in parents.items():
        known = parent.select(F.col(key).alias(column)).distinct().withColumn(f"_{column}", F.lit(True))
        checked = checked.join(known, column, "left")
    any_of = lambda tests: reduce(lambda a, b: a | b, tests)
    reason = (F.when(any_of([F.col(c).isNull() for c in required]), "not_null")
              .when(F.col("quantity") <= 0, "check").when(F.col("_status").isNull(), "enum")
              .when(F.char_length("reference_id") > 100, "too_long")
              .when(any_of([F.col(f"_{c}").isNull() for c in parents]), "foreign_key"))
    checked = checked.withColumn("reason", reason).withColumn(
        "transfer_status", F.when(F.col("reason").isNull(), F.col("_status")).otherwise(F.col("transfer_status")))
    return checked.select(*transfers.columns, "reason")


def valid_transfers(transfers: DataFrame, products: DataFrame, warehouses: DataFrame,
                    users: DataFrame) -> DataFrame:
    """Transfers with every required column, a positive quantity and existing parents."""
    required = ["transfer_id", "product_id", "from_warehouse_id", "to_warehouse_id", "quantity",
                "transfer_status", "created_by"]
    ok = F.col("quantity") > 0
    for c in required:
        ok = ok & F.col(c).isNotNull()
    wh = warehouses.select("warehouse_id").filter(F.col("warehouse_id").isNotNull()).distinct()
    return (transfers.filter(ok)
            .join(products.select("product_id").distinct(), "product_id", "left_semi")
            .join(wh.withColumnRenamed("warehouse_id", "from_warehouse_id"),
                  "from_warehouse_id", "left_semi")
            .join(wh.withColumnRenamed("warehouse_id", "to_warehouse_id"),
                  "to_warehouse_id", "left_semi")
            .join(users.select(F.col("user_id").alias("created_by")).distinct(),
                  "created_by", "left_semi")
            .select(*transfers.columns))


def pending(transfers: DataFrame) -> DataFrame:
    """Transfers whose status is pending, ignoring case."""
    return transfers.filter(F.lower("transfer_status") == "pending")


LEG_COLUMNS = ["transfer_id", "leg", "product_id", "warehouse_id", "quantity", "movement_type",
               "unit_price", "movement_status", "movement_date", "reference_id", "created_by"]


def transfer_legs(transfers: DataFrame, now: Column) -> DataFrame:
    """Two movements per transfer: transfer_out at the source, then transfer_in at the destination.

    Legs carry reference ``TR-<transfer_id>``, price 0.00, status completed and
    date ``now``; the transfer's own date, reference and notes are not copied.
    One scan, no shuffle: both legs come from one ``inline`` of a two-element array.
    """
    def leg(n: int, wh: str, mtype: str) -> Column:
        return F.struct(F.lit(n).alias("leg"), F.col(wh).alias("warehouse_id"),
                        F.lit(mtype).alias("movement_type"))

    return (transfers.select("*", F.inline(F.array(leg(1, "from_warehouse_id", "transfer_out"),
                                                    leg(2, "to_warehouse_id", "transfer_in"))))
            .select("transfer_id", "leg", "product_id", "warehouse_id", "quantity",
                    "movement_type", F.lit(0).cast("decimal(10,2)").alias("unit_price"),
                    F.lit("completed").alias("movement_status"),
                    now.cast("timestamp_ntz").alias("movement_date"),
                    F.concat(F.lit("TR-"), F.col("transfer_id").cast("string")).alias(
                        "reference_id"),
                    "created_by"))


def unbalanced_legs(transfers: DataFrame, valid: DataFrame, now: Column) -> DataFrame:
    """Groups of transfer legs whose units booked differ from those that completed transfers call for.

    A group is a reference, product, warehouse and direction; null is a reference of its own.
    Both sides are summed together with map-side combine, so nothing is joined.
    """
    group = ["reference_id", "product_id", "warehouse_id", "movement_type"]
    units = F.col("quantity").cast("bigint")
    expected = transfer_legs(transfers.filter(F.lower("transfer_status") == "completed"), now)
    booked = valid.filter(F.col("movement_type").isin("transfer_out", "transfer_in"))
    zero = F.lit(0).cast("bigint")
    legs = expected.select(*group, units.alias("expected"), zero.alias("booked")).unionByName(
        booked.select(*group, zero.alias("expected"), units.alias("booked")))
    return legs.groupBy(*group).agg(F.sum("expected").alias("expected_units"), F.sum("booked").alias("booked_units")).filter(
        "expected_units <> booked_units")
