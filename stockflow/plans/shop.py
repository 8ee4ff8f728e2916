"""Shop jobs: catalog, reviews, wishes and customer rights, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import shop, shop_rules
from stockflow.plans.common import Tables, job_dir, store


def product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shop catalog: every product with its categories, tags and images."""
    t = Tables(spark, source_dir)
    return shop.product_catalog(t["products"], t["product_links"], t["shop_codes"])


def review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, mean rating and star counts per product."""
    return shop.review_summary(Tables(spark, source_dir)["product_feedback"])


def wishlist_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most wished-for products, to plan purchases."""
    t = Tables(spark, source_dir)
    return shop.wishlist_demand(t["product_feedback"], t["products"])


def also_wished_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommendations: products that the same customers wish for."""
    return shop.also_wished_products(Tables(spark, source_dir)["product_feedback"])


def customer_authorities(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every customer login may do."""
    t = Tables(spark, source_dir)
    return shop.customer_authorities(t["shop_customers"], t["shop_codes"])


PRODUCT_CATALOG_SQL = """
WITH named AS (
  SELECT l.product_id, l.kind, c.name AS value
  FROM (SELECT DISTINCT product_id, kind, code_id FROM product_links WHERE kind IN ('category', 'tag')) l
  JOIN shop_codes c ON c.code_id = l.code_id AND c.kind = l.kind
  UNION ALL
  SELECT product_id, kind, image_url FROM product_links WHERE kind = 'image' AND image_url IS NOT NULL)
SELECT p.product_id, p.name, p.unit_price,
       coalesce((SELECT list(value ORDER BY value) FROM named n WHERE n.product_id = p.product_id AND kind = 'category'), []) AS categories,
       coalesce((SELECT list(value ORDER BY value) FROM named n WHERE n.product_id = p.product_id AND kind = 'tag'), []) AS tags,
       coalesce((SELECT list(value ORDER BY value) FROM named n WHERE n.product_id = p.product_id AND kind = 'image'), []) AS images
FROM products p
"""

REVIEW_SUMMARY_SQL = """
SELECT product_id, count(*) AS reviews, count(*) FILTER (rating BETWEEN 1 AND 5) AS rated,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
       count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5
FROM product_feedback WHERE kind = 'review' GROUP BY product_id
"""

WISHLIST_DEMAND_SQL = """
SELECT row_number() OVER (ORDER BY count(DISTINCT customer_id) DESC, product_id) AS rank,
       product_id, name, count(DISTINCT customer_id) AS customers
FROM product_feedback JOIN products USING (product_id)
WHERE kind = 'wish' GROUP BY product_id, name ORDER BY rank LIMIT 20
"""

ALSO_WISHED_PRODUCTS_SQL = """
WITH wishes AS (SELECT DISTINCT product_id, customer_id FROM product_feedback WHERE kind = 'wish')
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS rank
FROM wishes a JOIN wishes b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id QUALIFY rank <= 10
"""

CUSTOMER_AUTHORITIES_SQL = """
SELECT c.customer_id, r.name AS role_name,
       CASE WHEN a.code_id IS NOT NULL THEN coalesce(a.authority_read, true) END AS can_read,
       CASE WHEN a.code_id IS NOT NULL THEN coalesce(a.authority_write, false) END AS can_write,
       CASE WHEN a.code_id IS NOT NULL THEN coalesce(a.authority_update, false) END AS can_update,
       CASE WHEN a.code_id IS NOT NULL THEN coalesce(a.authority_delete, false) END AS can_delete
FROM shop_customers c
LEFT JOIN shop_codes r ON r.kind = 'role' AND r.code_id = c.role_id
LEFT JOIN shop_codes a ON a.kind = 'authority' AND a.code_id = r.authority_id
"""


def shop_integrity_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every broken rule of the shop and customer login tables; writes the violations table."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "shop_integrity_report", source_dir, out_dir)
    return store(shop_rules.shop_violations(t.subset([*shop_rules.ROW_RULES, "products"])), f"{out}/violations")


SHOP_INTEGRITY_REPORT_SQL = """WITH f AS (SELECT 'product_feedback' AS t, feedback_id AS k, * FROM product_feedback),
l AS (SELECT 'product_links' AS t, link_id AS k, * FROM product_links),
c AS (SELECT 'shop_codes' AS t, code_id AS k, * FROM shop_codes),
u AS (SELECT 'shop_customers' AS t, customer_id AS k, *, lower(strip_accents(customer_password)) AS word FROM shop_customers),
found AS (
  SELECT t, 'not_null' AS rule, 'role_id' AS col, k FROM u WHERE role_id IS NULL
  UNION ALL SELECT t, 'not_null', 'authority_id', k FROM c WHERE kind = 'role' AND authority_id IS NULL
  UNION ALL SELECT t, 'not_null', 'code_id', k FROM l WHERE kind IN ('category', 'tag') AND code_id IS NULL
  UNION ALL SELECT t, 'not_null', 'image_url', k FROM l WHERE kind = 'image' AND image_url IS NULL
  UNION ALL SELECT t, 'too_long', 'name', k FROM c
    WHERE (kind IN ('category', 'tag') AND length(name) > 50) OR (kind IN ('role', 'authority') AND length(name) > 20)
  UNION ALL SELECT t, 'too_long', 'customer_mail', k FROM u WHERE length(customer_mail) > 50
  UNION ALL SELECT t, 'too_long', 'customer_name', k FROM u WHERE length(customer_name) > 50
  UNION ALL SELECT t, 'too_long', 'customer_password', k FROM u WHERE length(customer_password) > 255
  UNION ALL SELECT t, 'too_long', 'image_url', k FROM l WHERE length(image_url) > 255
  UNION ALL SELECT t, 'too_long', 'review_text', k FROM f WHERE strlen(review_text) > 65535
  UNION ALL SELECT t, 'too_long', 'description', k FROM c WHERE strlen(description) > 65535
  UNION ALL SELECT t, 'check', 'rating', k FROM f WHERE rating < 1 OR rating > 5
  UNION ALL SELECT t, 'unique', 'customer_password', k FROM u
    WHERE EXISTS (SELECT 1 FROM u o WHERE o.word = u.word AND o.k < u.k)
  UNION ALL SELECT t, 'unique', 'code_id', k FROM l
    WHERE EXISTS (SELECT 1 FROM l o WHERE o.kind = l.kind AND o.product_id = l.product_id AND o.code_id = l.code_id AND o.k < l.k)
  UNION ALL SELECT t, 'foreign_key', 'product_id', k FROM f WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT t, 'foreign_key', 'product_id', k FROM l WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT t, 'foreign_key', 'customer_id', k FROM f WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers)
  UNION ALL SELECT t, 'foreign_key', 'code_id', k FROM l WHERE kind IN ('category', 'tag') AND code_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM c WHERE c.code_id = l.code_id AND c.kind = l.kind)
  UNION ALL SELECT t, 'foreign_key', 'role_id', k FROM u WHERE role_id NOT IN (SELECT code_id FROM c WHERE kind = 'role')
  UNION ALL SELECT t, 'foreign_key', 'authority_id', k FROM c WHERE kind = 'role'
    AND authority_id NOT IN (SELECT code_id FROM c WHERE kind = 'authority'))
SELECT t AS table_name, rule, col AS column_name, CAST(k AS VARCHAR) AS row_key FROM found"""
