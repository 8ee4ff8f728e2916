"""Ranked documents against scoring every document; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from stockflow.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_score(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, length = len(held), sum(c.total() for _, c in held)
    found = {}
    for item, text in items:
        scores = []
        for i, counts in held:
            m, score = 75 + 25 * counts.total() * total // length, 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for _, c in held) + 1)))
                score += w * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_terms_of_odd_texts(monkeypatch):
    text = "Ärger ÄRGER a1_b c\x7f\x80 İ; x" * 3
    want = Counter(t.encode() for t in terms(text))
    assert lexical.term_counts(text) == want
    monkeypatch.setattr(lexical, "CHUNK", 5)
    assert lexical.term_counts(text) == want
    assert not lexical.term_counts(None) and not lexical.term_counts(" .-") and not lexical.term_counts("")


@pytest.mark.parametrize("leaf, trie, batch", [(32, 1 << 14, 10_000), (2, 50, 70)])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, leaf, trie, batch):
    monkeypatch.setattr(lexical, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical, "TRIE_DOCUMENTS", trie)
    monkeypatch.setattr(lexical, "QUERY_BYTES", 400 if leaf == 2 else 1 << 24)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.03)), 299)] for _ in range(n))
    docs = [(i, draw(rng.randrange(60))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(60)] + [(400, None), (401, ""), (402, "w1 " * 4000), (403, " .,")]
    items = [(i, draw(12)) for i in range(20)] + [(20, None), (21, "none of these"), (22, "w1 w1 w250"), (23, docs[5][1])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = lexical.rank_documents(
            spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS score", "3 AS item"),
            spark.createDataFrame([*items, items[0]], "item_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == every_score(docs, items, 20)


def test_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert [lexical.rank_documents(d, i).count() for d, i in ((none, none), (one, none), (none, one), (one, one))] == [0, 0, 0, 1]


def test_search_skips_most_documents():
    """Documents that share only common terms are not scored once better ones are known."""
    import numpy as np

    rng = np.random.default_rng(1)
    rows = [np.unique(np.concatenate([rng.integers(0, 900, 3), rng.integers(900, 1000, 30)])) for _ in range(4000)]
    for i in range(30):
        rows[i * 7] = np.arange(0, 20)
    weights = np.linspace(9000, 50, 1000).astype(np.int64)
    queries = lexical.Queries(weights, np.concatenate([np.arange(0, 20), np.arange(900, 920)]), np.zeros(40, np.int64), 20)
    trie = lexical.Trie(np.arange(4000), np.full(4000, 100), rows, [np.ones(len(r), np.int64) for r in rows])
    assert trie.search(queries) < 400
    assert queries.ids[0].tolist() == [i * 7 for i in range(20)]
