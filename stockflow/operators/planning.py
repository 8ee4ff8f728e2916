"""What to watch, order and move next: product classes, demand forecasts and replenishment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.ledger import sums_in_order
from stockflow.sources.tables import landed

MONEY = "decimal(38,2)"
WEEKS_52 = 364
LARGEST_REQUEST = (1 << 31) - 1


def abc_classes(products: DataFrame, sales: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Class of each product by the share of all sales value that better selling products make up.

    A product is in class A when those before it hold less than ``a_percent`` of the total, so the
    one that crosses the limit still belongs to A. Without any sales all products are in class C.
    """
    value = sales.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("sales_value"))
    valued = products.select("product_id").join(value, "product_id", "left").select(
        "product_id", F.coalesce("sales_value", F.lit(0).cast(MONEY)).alias("sales_value"))
    ranked, total = sums_in_order(valued, [F.col("sales_value").desc(), F.col("product_id")], "sales_value")
    below = lambda percent: F.col("sales_value_before") * 100 < F.lit(total or 0) * percent
    return ranked.select("product_id", "sales_value", F.when(below(a_percent), "A").when(below(b_percent), "B")
                         .otherwise("C").alias("abc_class"))


def _guesses(units: list[Column], orders: list[Column], season: int) -> dict[str, Column]:
    """Ways to foretell a period's units from those of earlier ones, the latest first."""
    number, middle = len(units), len(units) // 2
    total = reduce(lambda a, b: a + b, units)
    mean = total / F.lit(number)
    by_size = F.array_sort(F.array(*units))
    order_size = F.coalesce(F.try_divide(total, reduce(lambda a, b: a + b, orders)), F.lit(0.0))
    return {
        "latest": units[0], "mean": mean,
        "median": (by_size[middle] + by_size[(number - 1) // 2]) / F.lit(2),
        # Half of all periods sell less than the mean where few orders make up the sales.
        "half_order_less": F.greatest(mean - order_size / 2, F.lit(0)),
        "order_less": F.greatest(mean - order_size, F.lit(0)),
        "season": units[season - 1] if 0 < season <= number else mean,
    }


def forecast_demand(sales: DataFrame, cutoff: Column, days: int = 91, periods: int = 5, trials: int = 2) -> DataFrame:
    """Units that each product will sell in the ``days`` from ``cutoff`` on, for products sold before.

    Sales before the cutoff are summed by product over the last ``periods`` stretches of that
    length. Several simple forecasts are tried on the latest ``trials`` stretches, from what was
    known before each; the one with the least total error over all products makes the forecast.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("movement_date"), cutoff)
    period = F.floor((micros - 1) / F.lit(days * 24 * 3600 * 1_000_000)).cast("int")
    past = sales.filter(F.col("movement_date") < cutoff).select("product_id", "quantity", period.alias("period"))
    within = lambda i, value: F.when(F.col("period") == i, value)
    history = landed(past.groupBy("product_id").agg(
        *[F.coalesce(F.sum(within(i, F.col("quantity").cast("double"))), F.lit(0.0)).alias(f"units_{i}") for i in range(periods)],
        *[F.count(within(i, F.lit(1))).alias(f"orders_{i}") for i in range(periods)]), "history")
    season = WEEKS_52 // days if WEEKS_52 % days == 0 else 0

    def known(before: int) -> dict[str, Column]:
        return _guesses([F.col(f"units_{i}") for i in range(before, periods)],
                        [F.col(f"orders_{i}") for i in range(before, periods)], season)

    errors = {name: reduce(lambda a, b: a + b, [F.abs(known(i + 1)[name] - F.col(f"units_{i}")) for i in range(trials)])
              for name in known(0)}
    totals = history.agg(*[F.round(F.sum(error), 3).alias(name) for name, error in errors.items()]).first().asDict()
    best = min(totals, key=lambda name: totals[name] or 0)
    return history.select("product_id", known(0)[best].cast("double").alias("units"))


def plan_replenishment(balances: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units to move or buy so that every balance rises above its product's reorder level.

    A product's missing units and its spare units are lined up, each by warehouse; units at the
    same place belong together, and missing units beyond the spare ones are bought, which a null
    source shows. Both lines are cut where either changes its warehouse, so no warehouse is
    compared with all others. A product has at most one balance per warehouse.
    """
    gap = F.col("quantity") - F.col("reorder_level").cast("bigint") - 1
    known = (balances.join(products.select("product_id", "reorder_level"), "product_id")
             .join(warehouses.select("warehouse_id"), "warehouse_id", "left_semi")
             .select("product_id", "warehouse_id", F.greatest(-gap, F.lit(0)).alias("missing"),
                     F.greatest(gap, F.lit(0)).alias("spare")))
    by_warehouse = Window.partitionBy("product_id").orderBy("warehouse_id")
    upto = lambda c: F.sum(c).over(by_warehouse)
    mark = lambda at, to, source: F.struct(at.alias("at"), to.alias("to"), source.alias("source"))
    here = F.struct(F.col("warehouse_id").alias("id"))
    nobody = F.struct(F.lit(None).cast("bigint").alias("id"))
    unchanged = F.lit(None).cast("struct<id:bigint>")
    lines = known.select("product_id", "warehouse_id", "missing", "spare", upto("missing").alias("missing_end"),
                         upto("spare").alias("spare_end"))
    # Each line ends with nobody; where the next warehouse starts at that place, it is larger than null.
    asked = F.when(F.col("missing") > 0, F.array(mark(F.col("missing_end") - F.col("missing"), here, unchanged),
                                                 mark(F.col("missing_end"), nobody, unchanged)))
    given = F.when(F.col("spare") > 0, F.array(mark(F.col("spare_end") - F.col("spare"), unchanged, here),
                                               mark(F.col("spare_end"), unchanged, nobody)))
    marks = lines.select("product_id", F.inline(F.coalesce(asked, given))).groupBy("product_id", "at").agg(
        F.max("to").alias("to"), F.max("source").alias("source"))
    along = Window.partitionBy("product_id").orderBy("at")
    cuts = marks.select("product_id", F.last("source", ignorenulls=True).over(along)["id"].alias("from_warehouse_id"),
                        F.last("to", ignorenulls=True).over(along)["id"].alias("to_warehouse_id"),
                        (F.lead("at").over(along) - F.col("at")).alias("units"))
    return cuts.filter("to_warehouse_id IS NOT NULL")


def transfer_requests(plan: DataFrame, created_by: int, now: Column) -> DataFrame:
    """Pending transfers that carry out the moves of a plan; what is to be bought is left out.

    A transfer counts its units as an int, so a move beyond that becomes several requests.
    """
    parts = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("units") - 1) / F.lit(LARGEST_REQUEST)))
    moves = plan.filter("from_warehouse_id IS NOT NULL").withColumn("part", F.explode(parts))
    quantity = F.least(F.col("units") - F.col("part") * LARGEST_REQUEST, F.lit(LARGEST_REQUEST)).cast("int")
    text = F.lit(None).cast("string")
    return moves.select(
        F.struct("product_id", "from_warehouse_id", "to_warehouse_id", "part").alias("place"), "product_id",
        "from_warehouse_id", "to_warehouse_id", quantity.alias("quantity"), now.cast("timestamp_ntz").alias("transfer_date"),
        F.lit("pending").alias("transfer_status"), text.alias("reference_id"), text.alias("notes"),
        F.lit(created_by).cast("bigint").alias("created_by"))
