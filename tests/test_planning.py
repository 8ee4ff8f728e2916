"""Product classes, demand forecasts, replenishment plans and merged products, on small tables and as laws."""

import random
from decimal import Decimal

from compare import data_dir, duck
from pyspark.sql import functions as F

from stockflow.operators import merging, planning
from stockflow.operators.ledger import sums_in_order
from stockflow.plans import planning as jobs
from stockflow.plans import upkeep
from stockflow.plans.common import Tables


def test_class_depends_on_what_better_products_sold(spark):
    products = spark.createDataFrame([(i,) for i in range(1, 7)], "product_id long")
    sales = spark.createDataFrame([(1, 1, Decimal(15)), (2, 8, Decimal(10)), (3, 1, Decimal(3)), (4, 1, Decimal(2)), (9, 1, Decimal(99))],
                                  "product_id long, quantity int, unit_price decimal(10,2)")
    found = lambda rows: {r.product_id: r.abc_class for r in planning.abc_classes(products, rows).collect()}
    # Product 2 holds exactly 80 %, so product 1 is no longer in class A; 95 % are reached before product 3.
    assert found(sales) == {2: "A", 1: "B", 3: "C", 4: "C", 5: "C", 6: "C"}
    assert set(found(sales.limit(0)).values()) == {"C"}
    assert planning.abc_classes(products.limit(0), sales).count() == 0


def test_sums_carry_over_between_ranges(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = spark.range(1, 1001).withColumn("v", F.col("id") % 7)
    spark.conf.set(setting, "false")
    try:
        summed, total = sums_in_order(rows, [F.col("v").desc(), F.col("id")], "v")
        found = {r.id: r.v_before for r in summed.collect()}
    finally:
        spark.conf.unset(setting)
    want, before = {}, 0
    for i in sorted(range(1, 1001), key=lambda i: (-(i % 7), i)):
        want[i] = before
        before += i % 7
    assert found == want and total == before


def test_plan_equals_a_unit_by_unit_model(spark):
    rng = random.Random(5)
    balances = [(p, w, rng.randint(-6, 14)) for p in range(40) for w in rng.sample(range(8), rng.randint(1, 7))]
    level = {p: rng.randint(0, 7) for p in range(39)}
    want = {}
    for p in level:
        rows = sorted((w, q) for q_p, w, q in balances if q_p == p and w != 7)
        missing = [w for w, q in rows for _ in range(level[p] + 1 - q)]
        spare = [w for w, q in rows for _ in range(q - level[p] - 1)]
        for n, w in enumerate(missing):
            key = (p, spare[n] if n < len(spare) else None, w)
            want[key] = want.get(key, 0) + 1
    frame = spark.createDataFrame(rng.sample(balances, len(balances)), "product_id long, warehouse_id long, quantity long")
    products = spark.createDataFrame(list(level.items()), "product_id long, reorder_level int")
    warehouses = spark.createDataFrame([(w,) for w in range(7)], "warehouse_id long")
    plan = planning.plan_replenishment(frame, products, warehouses).collect()
    assert {(r.product_id, r.from_warehouse_id, r.to_warehouse_id): r.units for r in plan} == want
    assert len(plan) == len(want)
    assert planning.plan_replenishment(frame.limit(0), products, warehouses).count() == 0


def test_large_moves_become_several_requests(spark):
    plan = spark.createDataFrame([(1, 2, 3, 5_000_000_000), (1, None, 3, 7), (1, 2, 4, 1)],
                                 "product_id long, from_warehouse_id long, to_warehouse_id long, units long")
    found = planning.transfer_requests(plan, 1, F.lit("2026-07-01 00:00:00")).collect()
    assert sorted((r.to_warehouse_id, r.quantity) for r in found) == [
        (3, 705032706), (3, 2147483647), (3, 2147483647), (4, 1)]


def test_planned_moves_are_stored_as_pending_transfers(spark, scratch):
    source = data_dir("odd")
    plan = jobs.plan_replenishment(spark, source, out_dir=scratch)
    before, after = Tables(spark, source)["stock_transfers"], spark.read.parquet(f"{scratch}/stock_transfers")
    top = before.agg(F.max("transfer_id")).first()[0]
    new = after.filter(F.col("transfer_id") > top)
    moves = plan.filter("from_warehouse_id IS NOT NULL")
    assert moves.count() > 0 and new.count() == moves.count() == new.select("transfer_id").distinct().count()
    assert new.filter("transfer_status = 'pending' AND created_by = 1").agg(F.sum("quantity")).first() == moves.agg(F.sum("units")).first()
    assert after.filter(F.col("transfer_id") <= top).exceptAll(before).isEmpty()


def test_forecast_beats_the_latest_period(spark):
    source = data_dir("sf0.01")
    found = {r.product_id: r.units for r in jobs.forecast_demand(spark, source).collect()}
    sold = dict()
    for product, before, after in duck(source).sql(f"""WITH {jobs.VALID_MOVEMENTS_CTE}
      SELECT product_id, coalesce(sum(quantity) FILTER (d >= -91 AND d < 0), 0), coalesce(sum(quantity) FILTER (d >= 0 AND d < 91), 0)
      FROM (SELECT *, date_diff('day', DATE '2026-04-01', movement_date::DATE) AS d FROM valid WHERE {jobs.COMPLETED_SALES})
      GROUP BY product_id HAVING min(d) < 0""").fetchall():
        sold[product] = (int(before), int(after))
    assert found.keys() == sold.keys() and min(found.values()) >= 0
    error = sum(abs(found[p] - after) for p, (_, after) in sold.items())
    assert error <= 0.7 * sum(abs(before - after) for before, after in sold.values())


def test_forecast_follows_what_worked_before(spark):
    """Sales that double each period are foretold by the latest one; an empty ledger gives no row."""
    rows = [(p, 16 >> i, f"2026-0{5 - i}-15 00:00:00") for p in range(5) for i in range(5)] + [(9, 3, None), (8, 3, "2026-06-01 00:00:00")]
    sales = spark.createDataFrame(rows, "product_id long, quantity int, at string").selectExpr(
        "product_id", "quantity", "CAST(at AS TIMESTAMP_NTZ) AS movement_date")
    cutoff = F.lit("2026-06-01 00:00:00").cast("timestamp_ntz")
    found = planning.forecast_demand(sales, cutoff, days=30).collect()
    assert {r.product_id: r.units for r in found} == dict.fromkeys(range(5), 16.0)
    assert planning.forecast_demand(sales.limit(0), cutoff).count() == 0


def test_merged_products_leave_nothing_behind(spark, scratch):
    source = data_dir("odd")
    merged = {r.product_id: r.kept_product_id for r in upkeep.merge_duplicate_products(spark, source, out_dir=scratch).collect()}
    old, new = Tables(spark, source), {n: spark.read.parquet(f"{scratch}/{n}") for n in ("products", *merging.PRODUCT_TABLES)}
    assert merged and all(df.filter(F.col("product_id").isin(list(merged))).isEmpty() for df in new.values())
    assert merging.duplicate_products(new["products"]).isEmpty()
    units = lambda df: df.agg(F.sum("quantity")).first()[0]
    assert units(new["stock_levels"]) == units(old["stock_levels"])
    for name in ("stock_movements", "stock_transfers", "product_feedback"):
        assert new[name].count() == old[name].count()


def test_balances_and_links_meet_on_the_product_that_stays(spark):
    merged = spark.createDataFrame([(5, 2, 0)], "product_id long, kept_product_id long, moved_rows long")
    ids = spark.createDataFrame([(5,), (2,), (3,)], "product_id long")
    links = [(1, "tag", 5, 7), (2, "tag", 2, 7), (3, "tag", 3, 7), (4, "tag", 3, 7), (5, "image", 5, None), (6, "image", 2, None),
             (7, "category", 5, 8), (8, "tag", 5, None), (9, "tag", 2, None)]
    tables = dict.fromkeys(merging.PRODUCT_TABLES, ids) | {
        "stock_levels": spark.createDataFrame([(5, 1, 4), (2, 1, 3), (5, 2, 1), (3, 1, 9)], "product_id long, warehouse_id long, quantity long")
        .withColumn("last_updated", F.lit(None).cast("timestamp_ntz")),
        "product_links": spark.createDataFrame(links, "link_id long, kind string, product_id long, code_id long")}
    new = merging.merge_references(merged, tables)
    assert {tuple(r)[:3] for r in new["stock_levels"].collect()} == {(2, 1, 7), (2, 2, 1), (3, 1, 9)}
    assert sorted(r.link_id for r in new["product_links"].collect()) == [1, 3, 4, 5, 6, 7, 8, 9]
    assert sorted(r.product_id for r in new["stock_transfers"].collect()) == [2, 2, 3]
