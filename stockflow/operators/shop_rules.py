"""Rules of the shop and customer login tables.

Several of these tables hold rows of different kinds, so most rules apply to some kinds only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.expressions import ci_ai
from stockflow.schemas import SHOP_TABLES, TEXT_MAX_BYTES

#: Conditions that break a rule, by table: (rule, column, condition). Nulls break only not_null.
ROW_RULES = {
    "product_feedback": [
        ("too_long", "review_text", f"octet_length(review_text) > {TEXT_MAX_BYTES}"),
        ("check", "rating", "rating NOT BETWEEN 1 AND 5")],
    "product_links": [
        ("not_null", "code_id", "code_id IS NULL AND kind IN ('category', 'tag')"),
        ("not_null", "image_url", "image_url IS NULL AND kind = 'image'"),
        ("too_long", "image_url", "char_length(image_url) > 255")],
    "shop_codes": [
        ("not_null", "authority_id", "authority_id IS NULL AND kind = 'role'"),
        ("too_long", "name", "char_length(name) > CASE WHEN kind IN ('category', 'tag') THEN 50"
                             " WHEN kind IN ('role', 'authority') THEN 20 END"),
        ("too_long", "description", f"octet_length(description) > {TEXT_MAX_BYTES}")],
    "shop_customers": [
        ("not_null", "role_id", "role_id IS NULL"),
        ("too_long", "customer_mail", "char_length(customer_mail) > 50"),
        ("too_long", "customer_name", "char_length(customer_name) > 50"),
        ("too_long", "customer_password", "char_length(customer_password) > 255")],
}

#: (table, column, which rows, parent table, parent key, which parent rows).
REFERENCES = [
    ("product_feedback", "product_id", "true", "products", "product_id", "true"),
    ("product_feedback", "customer_id", "true", "shop_customers", "customer_id", "true"),
    ("product_links", "product_id", "true", "products", "product_id", "true"),
    ("product_links", "code_id", "kind = 'category'", "shop_codes", "code_id", "kind = 'category'"),
    ("product_links", "code_id", "kind = 'tag'", "shop_codes", "code_id", "kind = 'tag'"),
    ("shop_customers", "role_id", "true", "shop_codes", "code_id", "kind = 'role'"),
    ("shop_codes", "authority_id", "kind = 'role'", "shop_codes", "code_id", "kind = 'authority'"),
]


def _violations(rows: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    key = SHOP_TABLES[table].key[0]
    return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                       F.col(key).cast("string").alias("row_key"))


def _repeats(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows whose values a row with a lower key has too; a value's lowest key is found map-side first."""
    first = rows.groupBy(*columns).agg(F.min(key).alias("_first"))
    return rows.join(first, columns).filter(F.col(key) > F.col("_first"))


def shop_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, rule, column and row that breaks it; each table is read once for all row rules."""
    found = []
    for table, rules in ROW_RULES.items():
        broken = F.array_compact(F.array(*[
            F.when(F.expr(condition), F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
            for rule, column, condition in rules]))
        found.append(tables[table].select(F.lit(table).alias("table_name"), F.inline(broken), F.col(
            SHOP_TABLES[table].key[0]).cast("string").alias("row_key")))
    for table, column, rows, parent, key, parents in REFERENCES:
        known = tables[parent].filter(parents).select(F.col(key).alias(column)).distinct()
        asked = tables[table].filter(rows).filter(F.col(column).isNotNull())
        found.append(_violations(asked.join(known, column, "left_anti"), table, "foreign_key", column))
    links = tables["product_links"].filter("kind IN ('category', 'tag') AND code_id IS NOT NULL")
    found.append(_violations(_repeats(links.select("link_id", "kind", "product_id", "code_id"), "link_id",
                                      ["kind", "product_id", "code_id"]), "product_links", "unique", "code_id"))
    passwords = tables["shop_customers"].select("customer_id", ci_ai("customer_password").alias("word")).filter("word IS NOT NULL")
    found.append(_violations(_repeats(passwords, "customer_id", ["word"]), "shop_customers", "unique", "customer_password"))
    return reduce(DataFrame.unionByName, found)
