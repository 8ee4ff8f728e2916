"""Guarded posting and transfers against hand-worked cases and a sequential model."""

import random

import pytest
from pyspark.sql import functions as F

import models
from compare import data_dir, duck
from stockflow.operators import posting
from stockflow.plans import stock

MOVE_SCHEMA = "movement_id long, product_id long, warehouse_id long, movement_type string, quantity int"
OPEN_SCHEMA = "product_id long, warehouse_id long, quantity long"
TRANSFER_SCHEMA = ("transfer_id long, product_id long, from_warehouse_id long, "
                   "to_warehouse_id long, quantity int")


def _post(spark, moves, opening=(), strict=False):
    mv = spark.createDataFrame(moves, MOVE_SCHEMA)
    op = spark.createDataFrame(list(opening), OPEN_SCHEMA)
    out = posting.post_movements(mv, op, strict=strict).collect()
    verdicts = {r.id: (r.accepted, r.balance_before, r.balance_after)
                for r in out if r.kind == "movement"}
    balances = {(r.product_id, r.warehouse_id): r.balance_after
                for r in out if r.kind == "balance"}
    return verdicts, balances


def test_first_outbound_row_on_a_new_key_adds_stock(spark):
    verdicts, balances = _post(spark, [(1, 1, 1, "sale", 5)])
    assert verdicts == {1: (True, None, 5)} and balances == {(1, 1): 5}


def test_strict_posting_refuses_an_outbound_first_row(spark):
    verdicts, balances = _post(spark, [(1, 1, 1, "sale", 5)], strict=True)
    assert verdicts == {1: (False, 0, 0)} and balances == {(1, 1): 0}


def test_guard_allows_reaching_zero_and_refuses_below(spark):
    rows = [(1, 1, 1, "purchase", 5), (2, 1, 1, "sale", 5), (3, 1, 1, "sale", 1)]
    verdicts, balances = _post(spark, rows)
    assert verdicts[2] == (True, 5, 0) and verdicts[3] == (False, 0, 0)
    assert balances == {(1, 1): 0}


def test_refused_row_does_not_change_what_later_rows_see(spark):
    rows = [(1, 1, 1, "purchase", 10), (2, 1, 1, "sale", 15), (3, 1, 1, "sale", 8)]
    verdicts, balances = _post(spark, rows)
    assert [verdicts[i][0] for i in (1, 2, 3)] == [True, False, True]
    assert balances == {(1, 1): 2}


def test_adjustment_subtracts_and_resent_copies_count_once(spark):
    rows = [(1, 1, 1, "purchase", 10), (2, 1, 1, "adjustment", 3), (2, 1, 1, "adjustment", 3),
            (3, 1, 1, "return", 2)]
    verdicts, balances = _post(spark, rows)
    assert len(verdicts) == 3 and balances == {(1, 1): 9}


def test_untouched_opening_keys_and_zero_balances_stay(spark):
    verdicts, balances = _post(spark, [(1, 1, 1, "sale", 4)], opening=[(1, 1, 4), (2, 2, 0)])
    assert verdicts == {1: (True, 4, 0)} and balances == {(1, 1): 0, (2, 2): 0}


def test_transfers_chain_through_warehouses(spark):
    # A holds 10; A->B 10, B->C 6, A->C 1: the last is refused.
    levels = spark.createDataFrame([(1, 1, 10)], OPEN_SCHEMA)
    trs = spark.createDataFrame([(1, 1, 1, 2, 10), (2, 1, 2, 3, 6), (3, 1, 1, 3, 1)],
                                TRANSFER_SCHEMA)
    out = posting.apply_transfers(levels, trs).collect()
    verdicts = {r.id: r.accepted for r in out if r.kind == "transfer"}
    balances = {r.warehouse_id: r.balance_after for r in out if r.kind == "balance"}
    assert verdicts == {1: True, 2: True, 3: False}
    assert balances == {1: 0, 2: 4, 3: 6}


def test_self_transfers(spark):
    levels = spark.createDataFrame([(1, 1, 10), (2, 1, 3)], OPEN_SCHEMA)
    trs = spark.createDataFrame([(1, 1, 1, 1, 4), (2, 2, 1, 1, 4), (3, 3, 1, 1, 4)],
                                TRANSFER_SCHEMA)
    out = posting.apply_transfers(levels, trs).collect()
    verdicts = {r.id: r.accepted for r in out if r.kind == "transfer"}
    balances = {r.product_id: r.balance_after for r in out if r.kind == "balance"}
    assert verdicts == {1: True, 2: False, 3: True}
    assert balances == {1: 10, 2: 3, 3: 8}


@pytest.mark.parametrize("seed", [1, 2])
def test_fold_matches_sequential_model_across_small_arrow_batches(spark, seed):
    rng = random.Random(seed)
    types = ["purchase", "sale", "return", "adjustment", "transfer_in", "transfer_out"]
    rows = []
    for mid in range(1, 3001):
        # One hot key carries most rows, so its history spans many Arrow batches.
        key = (7, 3) if rng.random() < 0.6 else (rng.randint(1, 30), rng.randint(1, 4))
        rows.append((mid, key[0], key[1], rng.choice(types), rng.randint(1, 40)))
    rows += [rows[i] for i in range(0, 3000, 97)]  # re-sent copies
    rng.shuffle(rows)
    opening = [(p, w, rng.randint(-5, 50)) for p in range(1, 31, 3) for w in (1, 2)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        verdicts, balances = _post(spark, rows, opening)
        s_verdicts, s_bal = _post(spark, rows, opening, strict=True)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    dicts = [dict(zip(["movement_id", "product_id", "warehouse_id", "movement_type", "quantity"],
                      r)) for r in rows]
    want_v, want_b = models.post(dicts, {(p, w): q for p, w, q in opening})
    assert verdicts == want_v and balances == want_b
    want_v, want_b = models.post(dicts, {(p, w): q for p, w, q in opening}, strict=True)
    assert s_verdicts == want_v and s_bal == want_b
    # Under strict posting no balance goes negative unless its opening balance was.
    negative_open = {(p, w) for p, w, q in opening if q < 0}
    key_of = {r[0]: (r[1], r[2]) for r in rows}
    assert all(after >= 0 for mid, (_, _, after) in s_verdicts.items()
               if key_of[mid] not in negative_open)


def _model_after_transfers(source):
    con = duck(source)
    valid = con.sql(f"{stock.INGEST_MOVEMENTS_SQL}").df()
    moves = valid[["movement_id", "product_id", "warehouse_id", "movement_type",
                   "quantity"]].to_dict("records")
    opening = {(r[0], r[1]): r[2] for r in con.sql(
        "SELECT product_id, warehouse_id, quantity FROM stock_levels").fetchall()}
    _, balances = models.post(moves, opening)
    trs = con.sql(f"WITH {stock.VALID_PENDING_TRANSFERS_CTE} SELECT * FROM pending_transfers"
                  ).df().to_dict("records")
    return models.transfer(trs, balances)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_process_transfers_matches_sequential_model(spark, folder):
    source = data_dir(folder)
    want_verdicts, want_balances = _model_after_transfers(source)
    got = {r.transfer_id: r.accepted for r in stock.process_transfers(spark, source).collect()}
    assert got == want_verdicts
    totals = {r.product_id: (r.total_units, r.warehouses_stocked)
              for r in stock.product_stock_totals(spark, source).collect()}
    for (p, _), q in want_balances.items():
        if p in totals:
            assert totals[p][0] == sum(v for (pp, _), v in want_balances.items() if pp == p)
    alerts = stock.low_stock_after_posting(spark, source).collect()
    products = {r[0]: r[1] for r in duck(source).sql(
        "SELECT product_id, reorder_level FROM products").fetchall()}
    warehouses = {r[0] for r in duck(source).sql("SELECT warehouse_id FROM warehouses").fetchall()}
    want_alerts = {k for k, q in want_balances.items()
                   if k[0] in products and k[1] in warehouses and q <= products[k[0]]}
    assert {(r.product_id, r.warehouse_id) for r in alerts} == want_alerts


def test_stream_process_transfers_equals_batch(spark):
    from stockflow.plans import streams
    source = data_dir("sf0.001")
    batch = {r.transfer_id: (r.accepted, r.transfer_status)
             for r in stock.process_transfers(spark, source).collect()}
    streamed = {r.transfer_id: (r.accepted, r.transfer_status)
                for r in streams.stream_process_transfers(spark, source).collect()}
    assert streamed == batch


def test_transfer_legs_shape(spark):
    legs = stock.transfer_legs(spark, data_dir("sf0.001"))
    by_leg = legs.groupBy("leg", "movement_type").count().collect()
    assert {(r.leg, r.movement_type) for r in by_leg} == {(1, "transfer_out"), (2, "transfer_in")}
    assert legs.filter(~F.col("reference_id").startswith("TR-")).count() == 0


def test_only_ranges_that_refuse_are_replayed(spark, monkeypatch):
    """A hot key that overdraws early; after that it has stock again, so its other rows need no replay."""
    seen, fold = [], posting._fold
    monkeypatch.setattr(posting, "_fold", lambda rows, *a: (seen.append(rows), fold(rows, *a))[1])
    rows = [(i, 7, 3, "sale" if i % 2 else "purchase", 5 if i % 2 else 6) for i in range(1, 1000)]
    rows += [(1000 + i, 8, 3, "purchase", 5) for i in range(50)]
    opening = [(7, 3, 0)]
    frame = lambda r, schema: spark.createDataFrame(r, schema)
    posted = posting.post_movements(frame(rows, MOVE_SCHEMA), frame(opening, OPEN_SCHEMA), range_width=100).collect()
    replayed = [r["_seq"] for rows in seen for r in rows.collect() if r["_seq"] is not None]
    assert sorted(replayed) == list(range(1, 100))
    dicts = [dict(zip(["movement_id", "product_id", "warehouse_id", "movement_type", "quantity"], r)) for r in rows]
    verdicts, balances = models.post(dicts, {(7, 3): 0})
    assert {r.id: (r.accepted, r.balance_before, r.balance_after) for r in posted if r.kind == "movement"} == verdicts
    assert {(r.product_id, r.warehouse_id): r.balance_after for r in posted if r.kind == "balance"} == balances


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("stock", [5, 60])
def test_many_ranges_match_the_sequential_model(spark, strict, stock):
    rng = random.Random(stock)
    rows = [(mid, *((7, 3) if rng.random() < 0.5 else (rng.randint(1, 9), 1)),
             rng.choice(["purchase", "sale", "sale", "adjustment", "return"]), rng.randint(1, stock)) for mid in range(600)]
    opening = [(1, 1, -20), (2, 1, 100), (3, 1, 0), (99, 1, 4)]
    posted = posting.post_movements(spark.createDataFrame(rows, MOVE_SCHEMA), spark.createDataFrame(opening, OPEN_SCHEMA),
                                    strict, range_width=40).collect()
    dicts = [dict(zip(["movement_id", "product_id", "warehouse_id", "movement_type", "quantity"], r)) for r in rows]
    verdicts, balances = models.post(dicts, {(p, w): q for p, w, q in opening}, strict)
    assert {r.id: (r.accepted, r.balance_before, r.balance_after) for r in posted if r.kind == "movement"} == verdicts
    assert {(r.product_id, r.warehouse_id): r.balance_after for r in posted if r.kind == "balance"} == balances
