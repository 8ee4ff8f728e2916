"""Side outputs that jobs write: new ids, updated statuses, snapshots and quarantines."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from stockflow.operators.audit import assign_ids
from stockflow.plans import stock, upkeep
from stockflow.plans.common import Tables


def test_assign_ids_are_consecutive_in_order(spark):
    df = spark.createDataFrame([(k,) for k in (50, 10, 40, 20, 30, 60, 70)], "k long").repartition(3)
    got = sorted((r.k, r.new_id) for r in assign_ids(df, "k", 100, "new_id").collect())
    assert got == [(10, 101), (20, 102), (30, 103), (40, 104), (50, 105), (60, 106), (70, 107)]


def test_process_transfers_writes_legs_statuses_and_snapshot(spark, scratch):
    source = data_dir("sf0.001")
    verdicts = stock.process_transfers(spark, source, out_dir=scratch).collect()
    accepted = {r.transfer_id for r in verdicts if r.accepted}
    ledger, before = spark.read.parquet(f"{scratch}/stock_movements"), Tables(spark, source)["stock_movements"]
    assert ledger.columns == before.columns and ledger.count() == before.count() + 2 * len(accepted)
    top = before.agg(F.max("movement_id")).first()[0]
    legs = ledger.filter(F.col("movement_id") > top).collect()
    assert sorted(r.movement_id for r in legs) == list(range(top + 1, top + 1 + 2 * len(accepted)))
    assert {r.reference_id for r in legs} == {f"TR-{i}" for i in accepted}
    out = {r.transfer_id: r.transfer_status
           for r in spark.read.parquet(f"{scratch}/stock_transfers").collect()}
    raw = {r.transfer_id: r.transfer_status
           for r in Tables(spark, source)["stock_transfers"].collect()}
    assert all(out[t] == ("completed" if t in accepted else raw[t]) for t in raw)
    snapshot = spark.read.parquet(f"{scratch}/stock_levels")
    assert snapshot.count() == snapshot.select("product_id", "warehouse_id").distinct().count()


def test_post_movements_writes_quarantine_and_snapshot(spark, scratch):
    source = data_dir("odd")
    verdicts = stock.post_movements(spark, source, out_dir=scratch)
    refused = {r.movement_id for r in verdicts.filter(~F.col("accepted")).collect()}
    quarantine = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {r.movement_id for r in quarantine} == refused
    assert {r.reason for r in quarantine} == {"insufficient_stock"}
    opening = Tables(spark, source)["stock_levels"].select("product_id", "warehouse_id")
    snapshot = spark.read.parquet(f"{scratch}/stock_levels")
    assert opening.join(snapshot, ["product_id", "warehouse_id"], "left_anti").count() == 0


def test_all_or_nothing_posting_refuses_an_overdrawing_batch(spark, scratch):
    with pytest.raises(stock.BatchRefused):
        stock.post_batch_or_fail(spark, data_dir("sf0.001"), out_dir=scratch)


def test_ingest_quarantines_every_invalid_row_once(spark, scratch):
    source = data_dir("odd")
    ledger = stock.ingest_movements(spark, source, out_dir=scratch)
    raw = Tables(spark, source)["stock_movements"]
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert ledger.count() == ledger.select("movement_id").distinct().count()
    assert (ledger.select("movement_id").union(quarantine.select("movement_id")).distinct().count()
            == raw.select("movement_id").distinct().count())
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {
        "not_null", "check", "enum", "too_long", "foreign_key"}


def test_ingest_validates_movements_before_the_second_write(spark, scratch, monkeypatch):
    """Both writes use the validated rows, so all of them must be cached when the second one starts."""
    cached, store_many = [], stock.store_many

    def seen(outputs):
        if any(path.endswith("/quarantine") for _, path, *_ in outputs):
            cached.extend(info.numCachedPartitions() == info.numPartitions() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo())
        return store_many(outputs)

    spark.catalog.clearCache()
    monkeypatch.setattr(stock, "store_many", seen)
    stock.ingest_movements(spark, data_dir("odd"), out_dir=scratch)
    assert cached and all(cached)


def test_apply_defaults_fills_only_omitted_columns(spark):
    from stockflow.operators.mutations import apply_defaults
    from stockflow.schemas import USERS
    # Made-up users for the test; the password is a placeholder, not a credential.
    batch = spark.createDataFrame(
        [(1, "a@shop.test", "xxxxxxxx", "A", "1", None)],
        "user_id long, usermail string, userpassword string, user_fullname string, "
        "user_phone string, is_active boolean")
    row = apply_defaults(batch, USERS, F.lit("2026-07-01 00:00:00")).first()
    assert row.user_roleid == 1 and row.is_deleted is False and row.is_active is None
    assert str(row.created_at) == "2026-07-01 00:00:00" and row.user_address is None


def test_update_where_leaves_unmatched_and_null_rows(spark):
    from stockflow.operators.mutations import update_where
    df = spark.createDataFrame([(1, True, "pending"), (2, False, "pending"), (3, None, "x")],
                               "id long, ok boolean, status string")
    got = {r.id: r.status for r in update_where(df, F.col("ok"),
                                                {"status": F.lit("completed")}).collect()}
    assert got == {1: "completed", 2: "pending", 3: "x"}


def test_ledger_lookup_prunes_months_and_matches_the_raw_lookup(spark, scratch):
    source = data_dir("odd")
    stock.ingest_movements(spark, source, out_dir=scratch)
    found = stock.find_in_ledger(spark, f"{scratch}/ledger", product_id=7, warehouse_id=3,
                                 movement_type="sale", start="2025-03-01 00:00:00",
                                 end="2025-04-01 00:00:00")
    import contextlib
    import io
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        found.explain()
    assert "PartitionFilters: [isnotnull(month" in buffer.getvalue()
    raw = stock.find_movements(spark, source)
    valid_ids = {r.movement_id for r in spark.read.parquet(f"{scratch}/ledger")
                 .select("movement_id").collect()}
    assert {r.movement_id for r in found.collect()} == {
        r.movement_id for r in raw.collect() if r.movement_id in valid_ids}


def test_a_batch_is_merged_into_a_snapshot_once(spark, scratch):
    source = data_dir("sf0.001")
    levels = lambda df: sorted(tuple(r) for r in df.select("product_id", "warehouse_id", "quantity").collect())
    first = levels(stock.refresh_stock_levels(spark, source, batch_id="a", out_dir=f"{scratch}/1"))
    again = stock.refresh_stock_levels(spark, source, batch_id="a", out_dir=f"{scratch}/2", snapshot_dir=f"{scratch}/1")
    assert levels(again) == first
    other = stock.refresh_stock_levels(spark, source, batch_id="b", out_dir=f"{scratch}/3", snapshot_dir=f"{scratch}/1")
    assert levels(other) != first
    last = stock.refresh_stock_levels(spark, source, batch_id="a", out_dir=f"{scratch}/4", snapshot_dir=f"{scratch}/3")
    assert levels(last) == levels(other)


def test_purging_writes_what_is_left(spark, scratch):
    source = data_dir("odd")
    outcomes = upkeep.purge_retired_records(spark, source, cutoff="2026-01-01 00:00:00", out_dir=scratch).collect()
    for name, key in (("products", "product_id"), ("warehouses", "warehouse_id"), ("users", "user_id")):
        gone = {r.record_id for r in outcomes if r.table_name == name and r.outcome == "deleted"}
        before = [r[key] for r in Tables(spark, source)[name].select(key).collect()]
        left = [r[key] for r in spark.read.parquet(f"{scratch}/{name}").select(key).collect()]
        assert sorted(left) == sorted(i for i in before if i not in gone)
