"""Stock reports and lookups over balances, the ledger and transfers.

Joins are written as plain equi-joins and left to the planner: small dimension
tables (warehouses, for instance) are broadcast when their measured size is under
the broadcast threshold, and large sides are shuffled on the join key otherwise.
Aggregations are pushed below joins wherever the result allows, so only one row
per group crosses the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.expressions import ci_ai, ci_ai_in, signed_quantity

KEY = ["product_id", "warehouse_id"]


def stock_status(quantity: Column, reorder_level: Column) -> Column:
    """LOW at or below the reorder level, otherwise OK."""
    return F.when(quantity <= reorder_level, F.lit("LOW")).otherwise(F.lit("OK"))


def current_stock(levels: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stored balance of every stocked product in every known warehouse, with its status."""
    p = products.select("product_id", "sku", F.col("name").alias("product_name"), "reorder_level")
    w = warehouses.select("warehouse_id", F.col("name").alias("warehouse_name"))
    return (levels.select(*KEY, F.col("quantity").alias("current_quantity"))
            .join(p, "product_id").join(w, "warehouse_id")
            .select("product_id", "sku", "product_name", "warehouse_id", "warehouse_name",
                    "current_quantity", "reorder_level",
                    stock_status(F.col("current_quantity"), F.col("reorder_level"))
                    .alias("stock_status")))


def low_stock(balances: DataFrame, products: DataFrame, warehouses: DataFrame,
              quantity_col: str = "quantity") -> DataFrame:
    """Balances at or below their product's reorder level (inclusive; negatives included).

    The price is the product's; the reorder level is per product and compared per
    warehouse. Products are joined once and carry name, level and price together.
    """
    p = products.select("product_id", F.col("name").alias("product_name"), "reorder_level",
                        "unit_price")
    w = warehouses.select("warehouse_id", F.col("name").alias("warehouse_name"))
    return (balances.select(*KEY, F.col(quantity_col).alias("current_quantity"))
            .join(p, "product_id")
            .filter(F.col("current_quantity") <= F.col("reorder_level"))
            .join(w, "warehouse_id")
            .select("product_id", "product_name", "warehouse_id", "warehouse_name",
                    "current_quantity", "reorder_level", "unit_price"))


def balance_lookup(transfers: DataFrame, levels: DataFrame) -> DataFrame:
    """Each transfer with the stored balance of its product at the source warehouse."""
    lv = levels.dropDuplicates(KEY).select(
        "product_id", F.col("warehouse_id").alias("from_warehouse_id"),
        F.col("quantity").alias("current_qty"))
    return (transfers.join(lv, ["product_id", "from_warehouse_id"], "left")
            .select("transfer_id", "product_id", "from_warehouse_id", "quantity", "current_qty"))


def find_transfers(transfers: DataFrame, warehouses: DataFrame, statuses: list[str]) -> DataFrame:
    """Transfers in the given statuses (ignoring case and accents) with both warehouse names."""
    w = warehouses.select("warehouse_id", "name")
    src = w.select(F.col("warehouse_id").alias("from_warehouse_id"),
                   F.col("name").alias("from_warehouse_name"))
    dst = w.select(F.col("warehouse_id").alias("to_warehouse_id"),
                   F.col("name").alias("to_warehouse_name"))
    return (transfers.filter(ci_ai_in("transfer_status", statuses))
            .join(src, "from_warehouse_id", "left").join(dst, "to_warehouse_id", "left")
            .select("transfer_id", "product_id", "from_warehouse_id", "from_warehouse_name",
                    "to_warehouse_id", "to_warehouse_name", "quantity", "transfer_status",
                    "transfer_date"))


def find_movements(movements: DataFrame, product_id: int | None = None,
                   warehouse_id: int | None = None, created_by: int | None = None,
                   movement_type: str | None = None, reference_id: str | None = None,
                   start: str | None = None, end: str | None = None) -> DataFrame:
    """Ledger rows matching every given filter; dates are half-open [start, end).

    Equality and range filters on plain columns reach the Parquet scan as pushed
    filters; re-sent copies appear once.
    """
    df = movements
    for col, val in (("product_id", product_id), ("warehouse_id", warehouse_id),
                     ("created_by", created_by), ("reference_id", reference_id)):
        if val is not None:
            df = df.filter(F.col(col) == F.lit(val))
    if start is not None:
        df = df.filter(F.col("movement_date") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col("movement_date") < F.lit(end).cast("timestamp_ntz"))
    if movement_type is not None:
        df = df.filter(F.lower("movement_type") == movement_type.lower())
    return (df.select("movement_id", "product_id", "warehouse_id", "quantity", "unit_price",
                      "movement_type", "movement_status", "movement_date", "reference_id",
                      "created_by")
            .dropDuplicates(["movement_id"]))


def find_products(products: DataFrame, categories: DataFrame, sku: str | None = None,
                  min_price: str | None = None, max_price: str | None = None,
                  category_id: int | None = None, brand_id: int | None = None) -> DataFrame:
    """Products passing every given filter, with their category name (NULL when unknown)."""
    df = products
    if sku is not None:
        df = df.filter(ci_ai("sku") == sku)
    if min_price is not None:
        df = df.filter(F.col("unit_price") >= F.lit(min_price).cast("decimal(10,2)"))
    if max_price is not None:
        df = df.filter(F.col("unit_price") <= F.lit(max_price).cast("decimal(10,2)"))
    if category_id is not None:
        df = df.filter(F.col("category_id") == category_id)
    if brand_id is not None:
        df = df.filter(F.col("brand_id") == brand_id)
    cats = categories.select("category_id", F.col("name").alias("category_name")).dropDuplicates(
        ["category_id"])
    return (df.join(cats, "category_id", "left")
            .select("product_id", "sku", "name", "unit_price", "category_id", "category_name",
                    "brand_id"))


def warehouse_stock_value(levels: DataFrame, products: DataFrame, warehouses: DataFrame
                          ) -> DataFrame:
    """Units and value on hand per warehouse, priced at each product's unit price."""
    priced = (levels.filter(F.col("quantity") > 0)
              .join(products.select("product_id", "unit_price"), "product_id")
              .groupBy("warehouse_id")
              .agg(F.count("*").alias("stocked_keys"), F.sum("quantity").alias("units"),
                   F.sum(F.col("quantity") * F.col("unit_price")).alias("stock_value")))
    zero = F.lit(0).cast("bigint")
    return (warehouses.select("warehouse_id", F.col("name").alias("warehouse_name"))
            .join(priced, "warehouse_id", "left")
            .select("warehouse_id", "warehouse_name",
                    F.coalesce("stocked_keys", zero).alias("stocked_keys"),
                    F.coalesce("units", zero).alias("units"),
                    F.coalesce(F.col("stock_value").cast("decimal(38,2)"),
                               F.lit(0).cast("decimal(38,2)")).alias("stock_value")))


def transfer_backlog(transfers: DataFrame) -> DataFrame:
    """Open transfer work (pending, in transit) per route and status."""
    status = (F.when(F.lower("transfer_status") == "pending", F.lit("pending"))
              .when(F.lower("transfer_status") == "in_transit", F.lit("in_transit")))
    return (transfers.withColumn("status", status)
            .filter(F.col("status").isNotNull() & (F.col("quantity") > 0)
                    & F.col("from_warehouse_id").isNotNull()
                    & F.col("to_warehouse_id").isNotNull())
            .groupBy("from_warehouse_id", "to_warehouse_id", "status")
            .agg(F.count("*").alias("transfers"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.min("transfer_date").alias("oldest")))


def movement_daily_summary(valid: DataFrame) -> DataFrame:
    """Movements, units and exact value per day, warehouse, type and status."""
    return (valid.filter(F.col("movement_date").isNotNull())
            .groupBy(F.to_date("movement_date").alias("day"), "warehouse_id", "movement_type",
                     "movement_status")
            .agg(F.count("*").alias("movements"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)")
                 .alias("value")))


def top_moving_products(valid: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most units sold (completed sales); ties to the lower id.

    The limit is the report itself; Spark computes it as a per-partition top-k
    followed by a merge of k rows per partition.
    """
    sold = (valid.filter((F.col("movement_type") == "sale")
                         & (F.col("movement_status") == "completed"))
            .groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units_sold")))
    top = sold.orderBy(F.desc("units_sold"), F.asc("product_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("units_sold"), F.asc("product_id")))
    return top.select(rank.cast("int").alias("rank"), "product_id", "units_sold")


def dead_stock(levels: DataFrame, valid: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Positive stored balances with no sale of that key in the ``days`` before ``as_of``."""
    since = as_of - F.make_interval(days=F.lit(days))
    sales = (valid.filter((F.col("movement_type") == "sale") & F.col("movement_date").isNotNull()
                          & (F.col("movement_date") < as_of))
             .groupBy(*KEY).agg(F.max("movement_date").alias("last_sale")))
    return (levels.filter(F.col("quantity") > 0).join(sales, KEY, "left")
            .filter(F.col("last_sale").isNull() | (F.col("last_sale") < since))
            .select(*KEY, "quantity", "last_sale"))


def never_stocked_products(products: DataFrame, levels: DataFrame, valid: DataFrame) -> DataFrame:
    """Products that no balance and no accepted movement has touched."""
    return (products.join(levels.select("product_id"), "product_id", "left_anti")
            .join(valid.select("product_id").distinct(), "product_id", "left_anti")
            .select("product_id", "sku", "name"))


def approx_distinct_products(valid: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct products moved per warehouse and calendar month.

    By default the count is exact and computed in two aggregation stages: the
    (warehouse, month, product) triples are de-duplicated with map-side combine,
    then counted, so only one row per triple crosses the network. With ``rsd`` a
    HyperLogLog++ sketch estimates instead; it keeps memory per group fixed but
    on small groups its error can exceed a few percent.
    """
    dated = (valid.filter(F.col("movement_date").isNotNull())
             .select("warehouse_id",
                     F.trunc(F.to_date("movement_date"), "month").alias("month"), "product_id"))
    if rsd is not None:
        return dated.groupBy("warehouse_id", "month").agg(
            F.approx_count_distinct("product_id", rsd).alias("products_moved"))
    return (dated.distinct()
            .groupBy("warehouse_id", "month").agg(F.count("*").alias("products_moved")))


def approx_quantity_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of quantity per movement type (rank error 1/accuracy)."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy("movement_type")
            .agg(F.count("*").alias("rows"), q.alias("_q"))
            .select("movement_type", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def refusal_summary(verdicts: DataFrame) -> DataFrame:
    """Refused outbound movements and units per warehouse and type."""
    return (verdicts.filter(~F.col("accepted"))
            .groupBy("warehouse_id", "movement_type")
            .agg(F.count("*").alias("refused"),
                 F.sum(F.col("quantity").cast("bigint")).alias("refused_units")))


def product_stock_totals(products: DataFrame, balances: DataFrame) -> DataFrame:
    """Per product: units across warehouses and warehouses holding a positive balance."""
    per = (balances.groupBy("product_id")
           .agg(F.sum("quantity").alias("total_units"),
                F.count_if(F.col("quantity") > 0).alias("warehouses_stocked")))
    zero = F.lit(0).cast("bigint")
    return (products.select("product_id").join(per, "product_id", "left")
            .select("product_id", F.coalesce("total_units", zero).alias("total_units"),
                    F.coalesce("warehouses_stocked", zero).alias("warehouses_stocked")))


def signed_ledger_sum(valid: DataFrame) -> DataFrame:
    """Plain signed sum per key (no first-row rule)."""
    return valid.groupBy(*KEY).agg(F.sum(signed_quantity()).alias("quantity"))


def transfer_shortfalls(pending_transfers: DataFrame, levels: DataFrame) -> DataFrame:
    """Pending transfers whose stored source balance is below their quantity, with the gap.

    Keys without a stored balance are not short (the posting rule lets a first
    movement set the balance).
    """
    lv = levels.dropDuplicates(KEY).select(
        "product_id", F.col("warehouse_id").alias("from_warehouse_id"),
        F.col("quantity").alias("current_qty"))
    return (pending_transfers.join(lv, ["product_id", "from_warehouse_id"])
            .filter(F.col("current_qty") < F.col("quantity"))
            .select("transfer_id", "product_id", "from_warehouse_id", "to_warehouse_id",
                    "quantity", "current_qty",
                    (F.col("quantity") - F.col("current_qty")).alias("shortfall")))
