"""Costs, list prices and shortages on small ledgers with one hot product, cut into small buckets."""

import random
from decimal import Decimal

import pytest

from stockflow.operators import posting, pricing, shortage

MOVES = "movement_id long, product_id long, movement_type string, quantity int, unit_price decimal(10,2)"


@pytest.mark.parametrize("bucket", [7, 1 << 18])
def test_costs_equal_a_unit_by_unit_model(spark, monkeypatch, bucket):
    monkeypatch.setattr(pricing, "UNITS_PER_BUCKET", bucket)
    rng = random.Random(bucket)
    rows = [(i, 7 if rng.random() < 0.7 else rng.randint(1, 5), rng.choice(["purchase", "sale"]), rng.randint(1, 9),
             Decimal(rng.randint(0, 900)) / 100) for i in range(400)]
    rows += [(900, 70, "sale", 3, Decimal(1)), (901, 71, "sale", 2, Decimal(1)), (902, 71, "purchase", 1, Decimal(5))]
    bought, want = {}, {}
    for _, product, kind, quantity, price in rows:
        if kind == "purchase":
            bought.setdefault(product, []).extend([price] * quantity)
    for i, product, kind, quantity, _ in rows:
        if kind == "sale":
            units = bought.get(product, [])[:quantity]
            bought[product] = bought.get(product, [])[quantity:]
            want[i] = (quantity, len(units), sum(units))
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), MOVES)
    assert {r.movement_id: (r.quantity, r.units_costed, r.cost) for r in pricing.fifo_costs(shuffled).collect()} == want
    assert pricing.fifo_costs(shuffled.limit(0)).count() == 0


def test_prices_in_images(spark):
    images = {'{"unit_price": 12.345}': "12.35", '{"unit_price":"7.005", "x": [1]}': "7.01", '{"unit_price": 1} x': None,
              '{"unit_price": 1': None, '[1]': None, '{"a": 1}]': None, '{"unit_price": 1}, "b": 2': None, "null": None,
              '{"unit_price": "01"}': None, '{"unit_price": " 5"}': None, '{"unit_price": 1e3}': "1000.00", "": None,
              '{"unit_price": 99999999999}': None, '{"unit_price": true}': None, '{"a": {"unit_price": 1}}': None}
    found = spark.createDataFrame([(i,) for i in images], "image string").select("image", pricing.price_in("image").alias("p"))
    assert {r.image: r.p and str(r.p) for r in found.collect()} == images


def test_price_of_the_last_edit_counts(spark):
    """Prices that change twice in the second of a sale, before the first edit, and without edits."""
    image = lambda price: f'{{"unit_price": {price}}}'
    edits = [(1, "products", 7, "2025-01-02 00:00:00", image(1), image(2)), (2, "products", 7, "2025-01-03 00:00:00", image(2), image(3)),
             (3, "products", 7, "2025-01-03 00:00:00", image(3), image(4)), (3, "products", 7, "2025-01-03 00:00:00", image(3), image(4)),
             (4, "warehouses", 7, "2025-01-01 00:00:00", None, image(9)), (5, "products", 8, "2025-01-03 00:00:00", None, "cut {")]
    sales = [(1, 7, "2025-01-01 00:00:00"), (2, 7, "2025-01-02 12:00:00"), (3, 7, "2025-01-03 00:00:00"),
             (4, 7, "2026-01-01 00:00:00"), (5, 8, "2025-01-01 00:00:00"), (6, 8, "2025-02-01 00:00:00"), (7, 9, "2025-01-01 00:00:00")]
    frame = lambda rows, names, time: spark.createDataFrame(rows, names).withColumn(time, pricing.F.col(time).cast("timestamp_ntz"))
    found = pricing.list_prices(
        frame(sales, "movement_id long, product_id long, movement_date string", "movement_date").selectExpr("*", "1.00BD AS unit_price"),
        frame(edits, "audit_id long, table_name string, record_id long, action_timestamp string, old_values string, new_values string",
              "action_timestamp"),
        spark.createDataFrame([(9, Decimal(5))], "product_id long, unit_price decimal(10,2)"))
    assert {r.movement_id: r.list_price for r in found.collect()} == {1: 1, 2: 2, 3: 4, 4: 4, 5: None, 6: None, 7: 5}


def test_a_period_is_found_across_ranges(spark):
    rows = [(0, "purchase", 5), (3, "sale", 5), (14, "sale", 2), (35, "adjustment", 1), (48, "sale", 4), (77, "purchase", 3),
            (80, "sale", 4), (81, "sale", 3)]
    moves = spark.createDataFrame([(i, 1, 1, kind, q) for i, kind, q in rows],
                                  "movement_id long, product_id long, warehouse_id long, movement_type string, quantity int")
    levels = spark.createDataFrame([(2, 1, 0), (3, 1, 4)], "product_id long, warehouse_id long, quantity long")
    verdicts = posting.post_movements(moves, levels).filter("kind = 'movement'").withColumnRenamed("id", "movement_id")
    dated = moves.selectExpr("movement_id", "CAST(NULL AS TIMESTAMP_NTZ) AS movement_date")
    found = shortage.out_of_stock_periods(verdicts, levels, dated, bucket_width=10).collect()
    assert {(r.product_id, r.start_movement_id, r.end_movement_id, r.refused_sales, r.refused_units) for r in found} == {
        (1, 3, 77, 2, 6), (1, 81, None, 0, 0), (2, None, None, 0, 0)}
