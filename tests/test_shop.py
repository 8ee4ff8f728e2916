"""Shop reports on small rows built here; all names and URLs are made up for the test."""

from stockflow.operators import shop


def test_repeated_links_count_once_and_equal_images_stay(spark):
    products = spark.createDataFrame([(1, "lamp", 1.0), (2, "saw", 2.0)], "product_id long, name string, unit_price double")
    links = spark.createDataFrame(
        [(1, "category", 10, None), (1, "category", 10, None), (1, "category", 11, None), (1, "tag", 10, None),
         (1, "image", None, "b"), (1, "image", None, "b"), (1, "image", None, None), (9, "image", None, "c")],
        "product_id long, kind string, code_id long, image_url string")
    codes = spark.createDataFrame([(10, "category", "home"), (11, "category", "Home")], "code_id long, kind string, name string")
    got = {r.product_id: (r.categories, r.tags, r.images) for r in shop.product_catalog(products, links, codes).collect()}
    assert got == {1: (["Home", "home"], [], ["b", "b"]), 2: ([], [], [])}


def test_also_wished_products_rank_by_shared_customers(spark):
    rows = [("wish", p, c) for p, c in [(1, 1), (1, 1), (2, 1), (1, 2), (2, 2), (3, 2), (4, 9)]] + [("review", 4, 1)]
    feedback = spark.createDataFrame(rows, "kind string, product_id long, customer_id long")
    got = {tuple(r) for r in shop.also_wished_products(feedback, k=1).collect()}
    assert got == {(1, 1, 2, 2), (2, 1, 1, 2), (3, 1, 1, 1)}
