"""Jobs over the category hierarchy and the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import catalog
from stockflow.operators.mutations import apply_defaults
from stockflow.plans.common import Tables, job_dir, store, store_many
from stockflow.schemas import PRODUCTS


def category_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.category_tree(Tables(spark, source_dir)["categories"])


def category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    tree = catalog.category_tree(t["categories"])
    return catalog.category_rollup(tree, t["products"], t["stock_levels"])


def match_categories(spark: SparkSession, source_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Assign each product its best keyword category; write products with the match."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "match_categories", source_dir, out_dir)
    matches = store(catalog.match_categories(t["products"], t["category_keywords"],
                                             t["categories"]), f"{out}/matches")
    store(t["products"].join(matches.select("product_id", "matched_category_id"), "product_id",
                             "left"), f"{out}/products")
    return matches


def purge_deleted_categories(spark: SparkSession, source_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Delete unreferenced deleted categories, clearing references; write both tables."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "purge_deleted_categories", source_dir, out_dir)
    outcomes, cats, prods = catalog.purge_deleted_categories(t["categories"], t["products"],
                                                            t["category_keywords"])
    written, _, _ = store_many([(outcomes, f"{out}/outcomes"), (cats, f"{out}/categories"),
                                (prods, f"{out}/products")])
    return written


def insert_categories(spark: SparkSession, source_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Insert the categories table as a batch; write accepted rows and a quarantine."""
    t = Tables(spark, source_dir)
    out = job_dir(spark, "insert_categories", source_dir, out_dir)
    verdicts = store(catalog.insert_categories(t["categories"]), f"{out}/verdicts")
    store_many([
        (t["categories"].join(verdicts.filter(F.col("accepted")).select("category_id"),
                              "category_id", "left_semi"), f"{out}/categories"),
        (verdicts.filter(~F.col("accepted")).select("category_id", "reason"),
         f"{out}/quarantine")])
    return verdicts


def insert_products(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    now: str = "2026-07-01 00:00:00", batch: DataFrame | None = None) -> DataFrame:
    """Insert a batch of products, by default the products table: accept or refuse each, with the reason.

    Columns that the batch lacks take their defaults. Writes the accepted products and the refused
    ones with their reason.
    """
    t = Tables(spark, source_dir)
    out = job_dir(spark, "insert_products", source_dir, out_dir)
    rows = apply_defaults(t["products"] if batch is None else batch, PRODUCTS, F.lit(now))
    verdicts = store(catalog.insert_products(rows, t["categories"]), f"{out}/verdicts")
    store_many([(rows.join(verdicts.filter("accepted"), "product_id", "left_semi"), f"{out}/products"),
                (rows.join(verdicts.filter("NOT accepted").select(F.col("product_id").alias("_id"), "reason"),
                           F.col("product_id").eqNullSafe(F.col("_id"))).drop("_id"), f"{out}/quarantine")])
    return verdicts


def misspelt_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words in product texts that miss a category keyword by one letter, to mend the texts."""
    t = Tables(spark, source_dir)
    return catalog.misspelt_keywords(t["products"], t["category_keywords"], t["categories"])


def touch_products(before: DataFrame, after: DataFrame, now: str = "2026-07-01 00:00:00"
                   ) -> DataFrame:
    """``updated_at`` of every product after an edit from ``before`` to ``after``."""
    return catalog.touch_updated_at(before, after, F.lit(now).cast("timestamp_ntz"))


# --- reference SQL (DuckDB) --------------------------------------------------------------

CATEGORY_TREE_SQL = """WITH RECURSIVE t(category_id, root_id, depth, path) AS (
  SELECT category_id, category_id, 0, [category_id] FROM categories WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, t.root_id, t.depth + 1, list_append(t.path, c.category_id)
  FROM categories c JOIN t ON c.parent_id = t.category_id WHERE c.category_id <> c.parent_id)
SELECT c.category_id, t.root_id, CAST(t.depth AS INTEGER) AS depth, t.path
FROM categories c LEFT JOIN t USING (category_id)"""

CATEGORY_ROLLUP_SQL = f"""WITH tree AS ({CATEGORY_TREE_SQL}),
reached AS (SELECT * FROM tree WHERE root_id IS NOT NULL),
units AS (SELECT product_id, SUM(quantity) AS u FROM stock_levels GROUP BY product_id),
belongs AS (SELECT p.product_id, unnest(r.path) AS ancestor
            FROM products p JOIN reached r ON r.category_id = p.category_id),
per AS (SELECT b.ancestor, COUNT(DISTINCT b.product_id) AS products, SUM(un.u) AS units
        FROM belongs b LEFT JOIN units un USING (product_id) GROUP BY b.ancestor)
SELECT r.category_id, coalesce(per.products, 0)::BIGINT AS products,
       coalesce(per.units, 0)::BIGINT AS units
FROM reached r LEFT JOIN per ON per.ancestor = r.category_id"""

PURGE_DELETED_CATEGORIES_SQL = """WITH doomed AS (
  SELECT DISTINCT category_id,
         category_id IN (SELECT category_id FROM category_keywords WHERE category_id IS NOT NULL)
           AS used
  FROM categories WHERE is_delete)
SELECT d.category_id, CASE WHEN d.used THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN d.used THEN 0 ELSE (SELECT COUNT(*) FROM products p
                                     WHERE p.category_id = d.category_id) END::BIGINT
         AS products_cleared,
       CASE WHEN d.used THEN 0 ELSE (SELECT COUNT(*) FROM categories c
                                     WHERE c.parent_id = d.category_id) END::BIGINT
         AS children_cleared
FROM doomed d"""

MATCH_CATEGORIES_SQL = """WITH kw AS (
  SELECT DISTINCT k.category_id,
         regexp_extract_all(lower(replace(trim(k.keyword), 'İ', 'i')), '[\\p{L}\\p{Nd}]+') AS w
  FROM category_keywords k JOIN categories c ON c.category_id = k.category_id
  WHERE k.keyword IS NOT NULL AND NOT coalesce(c.is_delete, false)
), phrases AS (
  SELECT DISTINCT category_id, array_to_string(w, ' ') AS phrase, len(w) AS n FROM kw
  WHERE len(w) >= 1
), pw AS (
  SELECT product_id,
         regexp_extract_all(lower(replace(name || ' ' || coalesce(description, ''), 'İ', 'i')),
                            '[\\p{L}\\p{Nd}]+') AS w
  FROM products
), grams AS (
  SELECT DISTINCT pw.product_id, array_to_string(pw.w[i : i + n.n - 1], ' ') AS phrase
  FROM pw, (SELECT DISTINCT n FROM phrases) n, range(1, len(pw.w) - n.n + 2) r(i)
), scores AS (
  SELECT g.product_id, ph.category_id, COUNT(DISTINCT ph.phrase) AS score
  FROM grams g JOIN phrases ph USING (phrase) GROUP BY g.product_id, ph.category_id
), best AS (
  SELECT product_id, category_id, score,
         row_number() OVER (PARTITION BY product_id ORDER BY score DESC, category_id) AS k
  FROM scores)
SELECT p.product_id, b.category_id AS matched_category_id,
       CAST(b.score AS INTEGER) AS matched_keywords
FROM products p LEFT JOIN best b ON b.product_id = p.product_id AND b.k = 1"""

INSERT_PRODUCTS_SQL = """WITH judged AS (
  SELECT product_id, lower(strip_accents(sku)) AS word, CASE
    WHEN product_id IS NULL OR name IS NULL OR sku IS NULL OR unit_price IS NULL OR reorder_level IS NULL THEN 'not_null'
    WHEN length(name) > 100 OR length(sku) > 50 THEN 'too_long'
    WHEN category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories) THEN 'foreign_key' END AS early
  FROM products), told AS (
  SELECT *, coalesce(early, CASE WHEN product_id > min(product_id) FILTER (early IS NULL) OVER (PARTITION BY word)
                                 THEN 'unique' END) AS reason FROM judged)
SELECT product_id, reason IS NULL AS accepted, reason FROM told"""
