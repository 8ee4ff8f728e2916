"""Category batch inserts against a sequential model, with made-up edge cases."""

import pytest

from compare import data_dir, duck
from stockflow.operators import catalog
from stockflow.plans.common import Tables

CAT_SCHEMA = "category_id long, name string, parent_id long"


def _fold_name(s):
    # Case- and accent-insensitive comparison for the model: İ -> i, then fold.
    import unicodedata
    s = s.replace("İ", "i")
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    return s.casefold()


def model_insert(rows):
    accepted, names, verdicts = set(), set(), {}
    for cid, name, parent in sorted(rows, key=lambda r: r[0]):
        if name is None:
            verdicts[cid] = "not_null"
        elif len(name) > 100:
            verdicts[cid] = "too_long"
        elif _fold_name(name) in names:
            verdicts[cid] = "unique"
        elif not (parent is None or parent == cid or (parent < cid and parent in accepted)):
            verdicts[cid] = "foreign_key"
        else:
            verdicts[cid] = None
            accepted.add(cid)
            names.add(_fold_name(name))
    return verdicts


def _run(spark, rows):
    df = spark.createDataFrame(rows, CAT_SCHEMA)
    return {r.category_id: r.reason for r in catalog.insert_categories(df).collect()}


def test_made_up_batch(spark):
    rows = [
        (1, "Tools", None), (2, "TOOLS", None), (3, "Hand tools", 1), (4, "Power", 9),
        (5, "İnce", 3), (6, "ince", None), (7, "ınce", None), (8, None, None),
        (9, "x" * 101, None), (10, "Child of refused", 2), (11, "Self", 11),
        (12, "Child of child", 10), (13, "Tools ", None),
    ]
    got = _run(spark, rows)
    assert got == model_insert(rows)
    assert got[2] == "unique" and got[6] == "unique" and got[7] is None and got[13] is None
    assert got[4] == "foreign_key" and got[10] == "foreign_key" and got[12] == "foreign_key"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_categories_table_as_a_batch(spark, folder):
    rows = duck(data_dir(folder)).sql("SELECT category_id, name, parent_id FROM categories").fetchall()
    assert _run(spark, rows) == model_insert(rows)


def test_a_very_deep_tree_takes_few_steps(spark, monkeypatch):
    steps, landed = [], catalog.landed
    monkeypatch.setattr(catalog, "landed", lambda df, name: (steps.append(name), landed(df, name))[1])
    rows = [(i, i - 1 if i else None) for i in range(3000)] + [(5000, 5001), (5001, 5000), (5002, 5001), (6000, 6000), (6001, 7)]
    tree = {r.category_id: r for r in catalog.category_tree(spark.createDataFrame(rows, "category_id long, parent_id long")).collect()}
    assert len(steps) <= 15 and tree[2999].path == list(range(3000)) and tree[2999].depth == 2999
    assert tree[6001].path == [*range(8), 6001] and tree[6001].root_id == 0
    assert all(tree[i].path is None and tree[i].depth is None for i in (5000, 5001, 5002, 6000))


def test_misspelt_words_are_one_letter_away(spark):
    texts = ["Red hamer", "hammer hamster HAMMERS", "a saw sawn sa s", "hanmer ahmmer", "İnce ınce"]
    keywords = ["hammer", "Red Saw", "ince", "lost"]
    products = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, texts[0]])],
                                     "product_id long, name string, description string")
    words = spark.createDataFrame([(1, k) for k in keywords[:3]] + [(2, keywords[3]), (1, None)], "category_id long, keyword string")
    found = catalog.misspelt_keywords(products, words, spark.createDataFrame([(1, False), (2, True)], "category_id long, is_delete boolean"))
    known = {"hammer", "red", "saw", "ince"}
    letters = "abcdefghijklmnopqrstuvwxyzı"
    said = [{w for w in t.replace("İ", "i").lower().split()} for t in [*texts, texts[0]]]
    want = set()
    for k in known:
        near = ({k[:i] + k[i + 1:] for i in range(len(k))} | {k[:i] + c + k[i:] for i in range(len(k) + 1) for c in letters}
                | {k[:i] + c + k[i + 1:] for i in range(len(k)) for c in letters})
        want |= {(w, k, sum(w in s for s in said)) for w in near - known if any(w in s for s in said)}
    assert {tuple(r) for r in found.collect()} == want and len(want) >= 5


def test_products_take_defaults_on_insert(spark, scratch):
    from stockflow.plans import catalog as jobs

    batch = spark.createDataFrame([(1, "Saw", "A"), (2, "Axe", "a"), (None, "x", "y")], "product_id long, name string, sku string")
    found = jobs.insert_products(spark, data_dir("sf0.001"), scratch, batch=batch).collect()
    assert {r.product_id: r.reason for r in found} == {1: None, 2: "unique", None: "not_null"}
    row = spark.read.parquet(f"{scratch}/products").first()
    assert (str(row.unit_price), row.reorder_level, str(row.created_at)) == ("0.00", 5, "2026-07-01 00:00:00")
    assert {r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {"unique", "not_null"}


def test_products_that_share_an_id_mention_each_phrase_once(spark):
    """Their texts count together, and no phrase reaches from one into the next."""
    products = spark.createDataFrame(
        [(1, "Red pump", "steel"), (1, "Red pump", "steel"), (1, "hose red", None), (2, "cold", None), (2, None, None),
         (3, "pump", "hose"), (None, "red", None)], "product_id bigint, name string, description string")
    keywords = spark.createDataFrame(
        [(10, "red"), (10, "pump"), (5, "hose"), (5, "RED"), (5, "red "), (20, "steel hose"), (20, "red red"), (20, "red"),
         (30, "old"), (30, None), (30, " ")], "category_id bigint, keyword string")
    categories = spark.createDataFrame([(5, None), (10, False), (20, False), (30, False)], "category_id bigint, is_delete boolean")
    found = catalog.match_categories(products, keywords, categories)
    assert sorted(map(tuple, found.filter("product_id IS NOT NULL").collect()), key=str) == [
        (1, 5, 2), (1, 5, 2), (1, 5, 2), (2, None, None), (2, None, None), (3, 5, 1)]
    assert [tuple(r) for r in found.filter("product_id IS NULL").collect()] == [(None, None, None)]
    assert catalog.match_categories(products, keywords.limit(0), categories).filter("matched_keywords IS NOT NULL").isEmpty()


def test_matches_are_counted_without_shuffling_phrases_of_products(spark, capsys):
    t = Tables(spark, data_dir("sf0.001"))
    catalog.match_categories(t["products"], t["category_keywords"], t["categories"]).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(product_id" in line]
    assert shuffles and not [line for line in shuffles if "phrase" in line]
