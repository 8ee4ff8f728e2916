"""Ledger scans, approximate reports and table loading."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck, rows_of_spark
from stockflow.operators import ledger, reports
from stockflow.plans import stock
from stockflow.plans.common import Tables
from stockflow.sources.tables import SchemaMismatch, load_table


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_bucketed_scans_do_not_depend_on_bucket_width(spark, width):
    t = Tables(spark, data_dir("odd"))
    valid = ledger.accepted_movements(t["stock_movements"], t["products"], t["warehouses"],
                                      t["users"])
    cols = ["movement_id", "balance_before", "balance_after"]
    narrow = ledger.running_balance(valid, t["stock_levels"], bucket_width=width).select(*cols)
    wide = ledger.running_balance(valid, t["stock_levels"]).select(*cols)
    assert rows_of_spark(narrow) == rows_of_spark(wide)
    over_n = ledger.first_overdraft(valid, t["stock_levels"], bucket_width=width)
    over_w = ledger.first_overdraft(valid, t["stock_levels"])
    assert rows_of_spark(over_n) == rows_of_spark(over_w)
    back_n = ledger.backdated_movements(valid, bucket_width=width)
    back_w = ledger.backdated_movements(valid)
    assert rows_of_spark(back_n) == rows_of_spark(back_w)


def test_rebuild_is_the_same_over_consecutive_id_ranges(spark):
    t = Tables(spark, data_dir("odd"))
    valid = ledger.accepted_movements(t["stock_movements"], t["products"], t["warehouses"],
                                      t["users"])
    whole = ledger.rebuild_levels(valid)
    cut = valid.agg(F.percentile_approx("movement_id", 0.5)).first()[0]
    first = ledger.rebuild_levels(valid.filter(F.col("movement_id") <= cut))
    second = valid.filter(F.col("movement_id") > cut)
    merged = ledger.refresh_levels(first.withColumn("last_updated", F.lit(None)), second,
                                   F.lit(None)).select("product_id", "warehouse_id", "quantity")
    assert rows_of_spark(merged) == rows_of_spark(whole)


def test_approximate_distinct_products_within_five_percent(spark):
    source = data_dir("odd")
    got = {(r.warehouse_id, r.month): r.products_moved
           for r in stock.approx_distinct_products(spark, source).collect()}
    exact = dict(((w, m), n) for w, m, n in duck(source).sql(
        f"WITH {stock.VALID_MOVEMENTS_CTE} SELECT warehouse_id, "
        "CAST(date_trunc('month', movement_date) AS DATE), COUNT(DISTINCT product_id) "
        "FROM valid WHERE movement_date IS NOT NULL GROUP BY ALL").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    source = data_dir("odd")
    got = stock.approx_quantity_quantiles(spark, source).collect()
    con = duck(source)
    for r in got:
        values = sorted(v for (v,) in con.sql(
            f"WITH {stock.VALID_MOVEMENTS_CTE} SELECT quantity FROM valid "
            f"WHERE movement_type = '{r.movement_type}'").fetchall())
        n = len(values)
        assert r.rows == n
        for f, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - f * n) for k in ranks) <= 0.01 * n + 1


def test_no_task_gets_all_movements_of_one_user_and_product(spark):
    t = Tables(spark, data_dir("sf0.001"))
    one = spark.range(1, 4001, 1, 4).selectExpr(
        "id AS movement_id", "7L AS product_id", "3L AS warehouse_id", "2 AS quantity", "1.5BD AS unit_price",
        "'sale' AS movement_type", "'completed' AS movement_status", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS movement_date",
        "'' AS reference_id", "'' AS notes", "1L AS created_by")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        valid = ledger.accepted_movements(one, t["products"], t["warehouses"], t["users"], dedupe=False)
        by_task = [r["count"] for r in valid.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(by_task) == 4000 and max(by_task) < 2000


def test_movements_are_not_sorted_to_find_products_and_users(spark, capsys):
    movements = spark.range(1, 9).selectExpr(
        "id AS movement_id", "id % 4 AS product_id", "3L AS warehouse_id", "2 AS quantity", "1.5BD AS unit_price",
        "'Sale' AS movement_type", "'completed' AS movement_status", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS movement_date",
        "'' AS reference_id", "'' AS notes", "IF(id = 5, 9L, 1L) AS created_by")
    parents = [spark.range(1, 4).withColumnRenamed("id", name) for name in ("product_id", "warehouse_id", "user_id")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        for found in (ledger.accepted_movements(movements, *parents, dedupe=False),
                      ledger.validate_movements(movements, *parents).filter("reject_reason IS NULL")):
            found.explain()
            plan = capsys.readouterr().out
            assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
            assert sorted((r.movement_id, r.movement_type) for r in found.collect()) == [
                (i, "sale") for i in (1, 2, 3, 6, 7)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_no_task_sorts_far_more_movements_than_others(spark):
    movements = spark.range(8000).selectExpr(
        "id AS movement_id", "id % 400 AS product_id", "3L AS warehouse_id", "2 AS quantity", "'sale' AS movement_type")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        for sorted_rows in (ledger.one_per_movement(movements.union(movements)), ledger.running_balance(movements),
                            ledger.keyed_scan(movements, ["product_id"], "movement_id", "quantity", "sum", "earlier")):
            by_task = [r["count"] for r in sorted_rows.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(by_task) == 8000 and max(by_task) < 1500
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_no_task_gets_far_more_balances_than_others(spark):
    movements = spark.range(8000).selectExpr(
        "id AS movement_id", "id AS product_id", "id % 3 AS warehouse_id", "2 AS quantity", "'sale' AS movement_type",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS movement_date")
    levels = spark.range(10).selectExpr("id AS product_id", "id % 3 AS warehouse_id", "5L AS quantity",
                                        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS last_updated")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        for balances in (ledger.monthly_statement(levels, movements), ledger.reconcile_levels(levels, movements),
                         ledger.refresh_levels(levels, movements, F.lit("2025-02-01").cast("timestamp_ntz"))):
            by_task = [r["count"] for r in balances.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(by_task) == 8000 and max(by_task) < 1500
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_products_are_compared_with_each_moved_product_once(spark, capsys):
    products = spark.range(4).selectExpr("id AS product_id", "'s' AS sku", "'n' AS name")
    moved = spark.range(1000).selectExpr("IF(id = 5, 2L, 1L) AS product_id")
    never = reports.never_stocked_products(products, spark.range(1).selectExpr("id AS product_id"), moved)
    never.explain()
    assert "HashAggregate(keys=[product_id" in capsys.readouterr().out
    assert [r.product_id for r in never.collect()] == [3]


def test_loader_refuses_missing_columns_and_wrong_types(spark, scratch):
    good = os.path.join(data_dir("sf0.001"), "warehouses.parquet")
    table = pq.read_table(good)
    pq.write_table(table.drop(["location"]), os.path.join(scratch, "warehouses.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column location"):
        load_table(spark, scratch, "warehouses")
    bad = table.set_column(0, "warehouse_id", table.column("warehouse_id").cast(pa.string()))
    pq.write_table(bad, os.path.join(scratch, "warehouses.parquet"))
    with pytest.raises(SchemaMismatch, match="warehouse_id"):
        load_table(spark, scratch, "warehouses")


def test_loader_widens_int_ids(spark, scratch):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "warehouses.parquet"))
    narrow = table.set_column(0, "warehouse_id", table.column("warehouse_id").cast(pa.int32()))
    pq.write_table(narrow, os.path.join(scratch, "warehouses.parquet"))
    df = load_table(spark, scratch, "warehouses")
    assert dict(df.dtypes)["warehouse_id"] == "bigint" and df.count() == table.num_rows
