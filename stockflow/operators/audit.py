"""Audit history: entries from snapshot diffs, per-field changes and point-in-time images.

Images are JSON objects kept as text. Field-level work parses them on the JVM
(``from_json`` to a string map); whether a stored image is one well-formed JSON
object is decided by the strict validator in ``stockflow.functions.json_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.json_text import JSON_OBJECT, json_kind

PRODUCT_IMAGE_COLUMNS = ("product_id", "name", "sku", "description", "category_id", "brand_id",
                         "unit_price", "reorder_level")
# Image fields written as JSON numbers; the others are JSON strings.
PRODUCT_NUMBER_FIELDS = ("product_id", "category_id", "brand_id", "unit_price", "reorder_level")


def product_image(prefix: str = "") -> Column:
    """The JSON image of a product row; NULL fields are written as JSON null."""
    fields = [F.col(f"{prefix}{c}").alias(c) for c in PRODUCT_IMAGE_COLUMNS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def audit_changes(before: DataFrame, after: DataFrame, user_id: int, now: Column,
                  table_name: str = "products", key: str = "product_id") -> DataFrame:
    """INSERT, UPDATE and DELETE entries turning ``before`` into ``after``.

    One full outer join on the key; a row is an UPDATE only when its image
    changed. Images are serialised by one function, so equal values give equal
    text and the comparison is exact.
    """
    b = before.select(F.col(key).alias("_k"), product_image().alias("old_values"))
    a = after.select(F.col(key).alias("_k"), product_image().alias("new_values"))
    j = b.join(a, "_k", "full_outer")
    action = (F.when(F.col("old_values").isNull(), "INSERT")
              .when(F.col("new_values").isNull(), "DELETE")
              .when(F.col("old_values") != F.col("new_values"), "UPDATE"))
    return (j.withColumn("action_type", action).filter(F.col("action_type").isNotNull())
            .select(F.col("_k").alias("record_id"), F.lit(table_name).alias("table_name"),
                    "action_type", F.lit(user_id).cast("bigint").alias("user_id"),
                    now.cast("timestamp_ntz").alias("action_timestamp"), "old_values",
                    "new_values"))


def assign_ids(df: DataFrame, order_by: str, start: Column | int,
               id_col: str) -> DataFrame:
    """Consecutive ids ``start + 1, start + 2, ...`` in ``order_by`` order, without a global window.

    Rows are range-partitioned and sorted, numbered within each partition, and
    shifted by the row counts of the partitions before them (one small row per
    partition). The numbered frame is checkpointed first so both passes see the
    same partitioning.
    """
    ranged = (df.repartitionByRange(order_by).sortWithinPartitions(order_by)
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    per_part = (ranged.groupBy((F.col("_mid") / F.lit(1 << 33)).cast("bigint").alias("_part"))
                .agg(F.count("*").alias("_n"), F.min("_mid").alias("_first")))
    offsets = per_part.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0).cast("bigint")).alias("_before"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.withColumn("_part", (F.col("_mid") / F.lit(1 << 33)).cast("bigint"))
            .join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base + F.col("_before") + (F.col("_mid") - F.col("_first"))
                                 + 1).cast("bigint"))
            .drop("_mid", "_part", "_first", "_before"))


def audit_field_diffs(audit_log: DataFrame) -> DataFrame:
    """One row per changed top-level field of every audit entry.

    A NULL image counts as an empty object; an entry with a non-null image that is
    not one well-formed JSON object is skipped. Strings come unquoted, other
    values as compact JSON text; absent fields and JSON null give NULL.

    After one de-duplication of re-sent entries everything is row-local: the union
    of both images' keys is exploded and each side's value looked up, so no
    per-field shuffle or join is needed.
    """
    entries = audit_log.select("audit_id", "old_values", "new_values").dropDuplicates(["audit_id"])
    ok = ((F.col("old_values").isNull() | (json_kind("old_values") == JSON_OBJECT))
          & (F.col("new_values").isNull() | (json_kind("new_values") == JSON_OBJECT)))
    empty = F.create_map().cast("map<string,string>")
    parsed = entries.filter(ok).select(
        "audit_id",
        F.map_entries(F.coalesce(F.from_json("old_values", "map<string,string>"), empty))
        .alias("_o"),
        F.map_entries(F.coalesce(F.from_json("new_values", "map<string,string>"), empty))
        .alias("_n"))
    fields = F.array_distinct(F.concat(F.col("_o.key"), F.col("_n.key")))
    exploded = parsed.select("audit_id", "_o", "_n", F.explode(fields).alias("field"))

    def last_value(side: str) -> Column:
        # A key repeated inside one image keeps its last value, as JSON parsers do.
        hits = F.filter(F.col(side), lambda e: e["key"] == F.col("field"))
        return F.try_element_at(hits, F.lit(-1))["value"]

    return (exploded.select("audit_id", "field", last_value("_o").alias("old_value"),
                            last_value("_n").alias("new_value"))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def audit_as_of(audit_log: DataFrame, table_name: str, as_of: Column) -> DataFrame:
    """Each record's latest image at ``as_of``; records deleted by then are left out.

    The latest entry per record is a ``max_by`` aggregation on
    (action_timestamp, audit_id), combined map-side, so a record with a long
    history does not gather into one task.
    """
    entries = audit_log.filter((F.col("table_name") == table_name)
                               & (F.col("action_timestamp") <= as_of))
    latest = (entries.groupBy("record_id")
              .agg(F.max_by(F.struct("audit_id", "action_timestamp", "action_type", "new_values"),
                            F.struct("action_timestamp", "audit_id")).alias("e")))
    return (latest.filter(F.upper("e.action_type") != "DELETE")
            .select("record_id", "e.audit_id", "e.action_timestamp",
                    F.col("e.new_values").alias("image")))


def audit_activity_by_user(audit_log: DataFrame) -> DataFrame:
    """Audit entries per day, user, table and (upper-cased) action."""
    return (audit_log.filter(F.col("action_timestamp").isNotNull())
            .select("audit_id", "action_timestamp", "user_id", "table_name", "action_type")
            .dropDuplicates(["audit_id"])
            .groupBy(F.to_date("action_timestamp").alias("day"), "user_id", "table_name",
                     F.upper("action_type").alias("action"))
            .agg(F.count("*").alias("entries")))
