"""What sold goods cost to buy, and what they were listed for when they were sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.ledger import last_known, running_sums

MONEY = "decimal(38,2)"
UNITS_PER_BUCKET = 1 << 18
MICROSECONDS_PER_BUCKET = 24 * 3600 * 1_000_000
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def fifo_costs(movements: DataFrame) -> DataFrame:
    """Units costed and cost of each sale, first in, first out, over a product's warehouses.

    ``movements`` holds purchases and sales, one row per movement. Numbering a product's units
    turns each purchase and each sale into a range of numbers. The cost of a product's first n
    units bought grows evenly within a purchase, so a sale costs the difference between that
    sum at the end and at the start of its range. Each end looks up its purchase by number; no
    unit is spelled out, no range is compared with another, and a product that makes up much
    of the ledger is spread over many tasks.
    """
    quantity = F.col("quantity").cast("bigint")
    rows = movements.select("movement_id", "product_id", "movement_type", "unit_price", quantity.alias("units"),
                            (F.col("unit_price") * quantity).cast(MONEY).alias("value"))
    rows = running_sums(rows, ["product_id", "movement_type"], "movement_id", ["units", "value"])
    end = F.col("units_before") + F.col("units")
    bought = F.struct(F.col("units_before").alias("start"), end.alias("end"), F.col("value_before").alias("value"),
                      "unit_price")
    mark = lambda position, sign: F.struct(position.alias("position"), F.lit(sign).alias("sign"))
    purchase = F.col("movement_type") == "purchase"
    marks = F.when(purchase, F.array(mark(F.col("units_before"), 0))).otherwise(
        F.array(mark(F.col("units_before"), -1), mark(end, 1)))
    marks = rows.select("product_id", "movement_id", "units", F.when(purchase, bought).alias("bought"), F.inline(marks))
    found = last_known(marks, ["product_id"], "position", "bought", UNITS_PER_BUCKET).filter("sign <> 0")
    # Units sold beyond those bought cost nothing.
    upto = F.when(F.col("bought").isNull(), 0).otherwise(F.least("position", "bought.end"))
    value = F.coalesce(F.col("bought.value") + (upto - F.col("bought.start")) * F.col("bought.unit_price"), F.lit(0))
    return found.groupBy("movement_id", "product_id", F.col("units").cast("int").alias("quantity")).agg(
        F.sum(F.col("sign") * upto).alias("units_costed"),
        F.sum(F.col("sign") * value.cast(MONEY)).cast(MONEY).alias("cost"))


def price_in(image: str | Column) -> Column:
    """The unit_price of a record's JSON image, rounded to cents; null unless the image is an object with one.

    The parser stops after the first value. Parsed inside an array and inside an object, only one
    whole value passes both. Objects that repeat a key are not read.
    """
    image = F.col(image) if isinstance(image, str) else image
    one = F.try_parse_json(F.concat(F.lit("["), image, F.lit("]"))).isNotNull()
    value = F.try_parse_json(F.concat(F.lit('{"image":'), image, F.lit("}")))
    price = F.try_variant_get(value, "$.image.unit_price", "string")
    return F.when(one & price.rlike(JSON_NUMBER), price.try_cast("decimal(10,2)"))


def _microseconds(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})")


def list_prices(sales: DataFrame, audit_log: DataFrame, products: DataFrame) -> DataFrame:
    """Each dated sale with its product's list price at that moment, from the history of its edits.

    The price is that of the last edit at or before the sale; before the first edit it is what
    that edit replaced, and a product without edits has had its present price all along.
    """
    edits = audit_log.filter("table_name = 'products' AND action_timestamp IS NOT NULL").select(
        F.col("record_id").alias("product_id"), F.col("action_timestamp").alias("time"), "audit_id",
        "old_values", "new_values").dropDuplicates(["audit_id"])
    edits = edits.select("product_id", "time", F.struct("time", "audit_id", price_in("new_values").alias("price")).alias("edit"),
                         price_in("old_values").alias("old_price"))
    first = edits.groupBy("product_id").agg(F.min(F.struct("edit.time", "edit.audit_id", "old_price")).alias("first"))
    dated = sales.filter("movement_date IS NOT NULL").select(
        "movement_id", "product_id", "unit_price", F.col("movement_date").alias("time"))
    events = dated.unionByName(edits.select("product_id", "time", "edit"), allowMissingColumns=True)
    events = last_known(events.withColumn("at", _microseconds("time")), ["product_id"], "at", "edit", MICROSECONDS_PER_BUCKET)
    now = products.select("product_id", F.col("unit_price").alias("present")).dropDuplicates(["product_id"])
    price = (F.when(F.col("edit").isNotNull(), F.col("edit.price"))
             .when(F.col("first").isNotNull(), F.col("first.old_price")).otherwise(F.col("present")))
    # Products are hashed and sales stream past them, so no task sorts the sales of a product that sells much.
    return (events.filter("movement_id IS NOT NULL").join(first.hint("shuffle_hash"), "product_id", "left")
            .join(now.hint("shuffle_hash"), "product_id", "left")
            .select("movement_id", "product_id", "unit_price", price.alias("list_price")))
