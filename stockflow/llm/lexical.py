"""Rank documents for texts by shared terms, over tries of documents.

Each document is cut down to the terms that some query holds, rarest first. Documents that begin
with the same terms share a path of a trie, so a subtree holds similar documents, and all its
terms below a node are commoner than those above. The largest count of each term and the smallest
length in a subtree bound what any of its documents can score. A depth-first search passes down
only the queries whose bound reaches their k-th best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.common import land

#: Letters and digits of ASCII and all other characters make up terms; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
CHUNK = 1 << 22
#: Texts of queries are searched for in groups of about so many bytes, each in a pass over the documents.
QUERY_BYTES = 1 << 24
TRIE_DOCUMENTS = 1 << 14
LEAF_DOCUMENTS = 32


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in a whole text, as UTF-8; null has none."""
    data, counts, at = (text or "").encode().translate(TERM_BYTES), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK)  # a chunk ends between terms
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


@dataclass
class Queries:
    """Terms of some queries, numbered from the rarest, and where each query's terms lie in ``terms``."""

    weights: np.ndarray
    terms: np.ndarray
    owner: np.ndarray
    k: int
    scores: list[np.ndarray] = field(default_factory=list)
    ids: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.count = int(self.owner.max(initial=-1)) + 1
        self.floor = np.ones(self.count, np.int64)  # scores have to be above 0
        self.scores = [np.empty(0, np.int64)] * self.count
        self.ids = [np.empty(0, np.int64)] * self.count

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the query's k best documents; equal scores go to smaller ids."""
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.floor[query] = scores[best[-1]]


def term_scores(weights: np.ndarray, counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What terms add to a score; it grows with the count and falls with the length."""
    return weights * (1_000_000_000 * counts // (1000 * counts + 12 * length))


class Trie:
    """Documents as rows of (terms ascending, counts), in the order of their terms."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]):
        order = sorted(range(len(ids)), key=lambda i: terms[i].astype(">u4").tobytes())
        self.ids, self.lengths = ids[order], lengths[order]
        self.sizes = np.array([len(terms[i]) for i in order], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.terms = np.concatenate([terms[i] for i in order]).astype(np.int64)
        self.counts = np.concatenate([counts[i] for i in order]).astype(np.int64)

    def search(self, queries: Queries) -> int:
        """Offer to the queries all documents that can be among their best; returns how many were scored."""
        place = np.full(len(queries.weights) + 1, -1, np.int64)  # of a term in the node at hand
        scored = 0
        stack = [(0, len(self.ids), 0, np.arange(queries.count), queries.terms, queries.owner)]
        while stack:
            low, high, depth, alive, terms, owner = stack.pop()
            inside = slice(self.starts[low], self.starts[high])
            here, where = np.unique(self.terms[inside], return_inverse=True)
            most = np.zeros(len(here) + 1, np.int64)  # one more for terms that are not here
            np.maximum.at(most, where, self.counts[inside])
            weights = np.append(queries.weights[here], 0)
            place[here] = np.arange(len(here))
            local = place[terms]
            place[here] = -1
            bound = np.bincount(owner, term_scores(weights, most, self.lengths[low:high].min())[local], queries.count)
            # Sums of doubles are exact up to 2^53; scores beyond that get some leeway.
            keep = bound[alive] * (1 + 1e-9) >= queries.floor[alive]
            if not keep.any():
                continue
            if not keep.all():
                alive = alive[keep]
                use = np.isin(owner, alive)
                terms, owner, local = terms[use], owner[use], local[use]
            if high - low > LEAF_DOCUMENTS and (below := self._children(low, high, depth)):
                stack += [(a, b, d, alive, terms, owner) for a, b, d in reversed(below)]
                continue
            scored += (high - low) * len(alive)
            table = np.zeros((high - low, len(here) + 1), np.int64)
            rows = np.repeat(np.arange(high - low), self.sizes[low:high])
            table[rows, where] = term_scores(queries.weights[self.terms[inside]], self.counts[inside],
                                             np.repeat(self.lengths[low:high], self.sizes[low:high]))
            used = local >= 0  # a query without any has a bound of 0 and is gone
            first = np.flatnonzero(np.diff(owner[used], prepend=-1))
            scores = np.add.reduceat(table[:, local[used]], first, axis=1)
            for column, query in enumerate(owner[used][first]):
                good = scores[:, column] >= queries.floor[query]
                if good.any():
                    queries.offer(query, scores[good, column], self.ids[low:high][good])
        return scored

    def _children(self, low: int, high: int, depth: int) -> list[tuple[int, int, int]]:
        """The parts of a node by their next term; copies of one document are cut into leaves."""
        while True:
            deep = self.sizes[low:high] > depth
            term = np.where(deep, self.terms[np.minimum(self.starts[low:high] + depth, len(self.terms) - 1)], -1)
            cuts = low + np.flatnonzero(np.diff(term, prepend=-2))
            if len(cuts) > 1:
                return [(a, b, depth + 1) for a, b in zip(cuts, [*cuts[1:], high])]
            if not deep.any():
                return [(a, min(a + LEAF_DOCUMENTS, high), depth) for a in range(low, high, LEAF_DOCUMENTS)]
            depth += 1


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Columns item_id, rank (from 1), the document's id and score: the k best documents of each item.

    A score sums, over the item's terms with repeats, the term's weight by rarity times its count
    in the document, damped by the document's length against the average. Documents that share no
    term are left out; equal scores go to smaller ids. Null and empty texts have no terms and take
    no part. Items of equal id count as one that holds all their texts, equal ones once. Repeated
    documents are ranked apart. Without documents or items the result is empty.
    """
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("said")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("said"))).first()[0] or 0
    groups = math.ceil(size / QUERY_BYTES)
    found = [_rank_group(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                         items.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == g), k) for g in range(groups)]
    result = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    for part in found:
        result = result.union(part)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return result.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _rank_group(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Each task's best documents for a group of items that fits into memory."""
    spark = docs.sparkSession
    wanted: dict[int, Counter] = {}
    for item, text in items.collect():  # about QUERY_BYTES at most
        wanted.setdefault(item, Counter()).update(term_counts(text))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    known = spark.sparkContext.broadcast(numbers)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                all_counts = term_counts(text.as_py())
                if all_counts:
                    shared = all_counts.keys() & known.value.keys()
                    ids.append(doc_id)
                    lengths.append(all_counts.total())
                    terms.append([known.value[t] for t in shared])
                    counts.append([all_counts[t] for t in shared])
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                                   pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                                  names=["id", "length", "terms", "counts"])

    short = land(docs.mapInArrow(shorten, "id long, length long, terms array<int>, counts array<long>"), "terms")
    total, length = short.agg(F.count("*"), F.sum("length")).first()
    held = dict(short.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarest = sorted(range(len(numbers)), key=lambda t: (held.get(t, 0), t))
    order = np.empty(len(numbers), np.int64)
    order[rarest] = np.arange(len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(t, 0) + 1))) for t in rarest], np.int64)
    item_ids = list(wanted)
    terms = [order[[numbers[t] for t in wanted[i].elements()]] for i in item_ids]
    owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    asked = spark.sparkContext.broadcast((order, weights, np.concatenate([*terms, np.empty(0, np.int64)]).astype(np.int64), owner))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order, weights, terms, owner = asked.value
        queries = Queries(weights, terms, owner, k)
        for batch in batches:
            rows = [np.asarray(t, np.int64) for t in batch["terms"]]
            new = [order[t] for t in rows]
            sorting = [np.argsort(t) for t in new]
            lengths = 75 + 25 * batch["length"].to_numpy(np.int64) * total // length
            for at in range(0, len(batch), TRIE_DOCUMENTS):
                part = slice(at, at + TRIE_DOCUMENTS)
                Trie(batch["id"].to_numpy(np.int64)[part], lengths[part], [t[s] for t, s in zip(new[part], sorting[part])],
                     [np.asarray(c, np.int64)[s] for c, s in zip(batch["counts"][part], sorting[part])]).search(queries)
        for item, scores, ids in zip(item_ids, queries.scores, queries.ids):
            yield pd.DataFrame({"item": item, "id": ids, "score": scores})

    return short.where(F.size("terms") > 0).select("id", "length", "terms", "counts").mapInPandas(
        search, "item long, id long, score long")
