"""Exact top-k search by inner product with multi-resolution segment statistics.

All vectors are turned into the main directions of a sample, which changes no inner product but
puts most of it into the first components. Segments of a vector are summed up by their means and
deviations: each leading component is a segment of its own, the rest is one. Two vectors' inner
product is at most the products of the means plus those of the deviations, summed over segments,
so their distance has a lower bound that costs a part of the exact one. Candidates pass from
coarse to finer segments; exact products are computed for those that are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The share of components that are segments of their own, from coarse to fine.
RESOLUTIONS = (0.5, 0.75)
SAMPLE_ROWS = 4096
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
EXACT_AS_DOUBLE = 2.0 ** 53


def main_directions(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose first columns hold most of the sample's length."""
    scale = np.abs(sample).max(initial=0) or 1.0
    return np.linalg.eigh((sample / scale).T @ (sample / scale))[1][:, ::-1]


def summarize(vectors: np.ndarray, leading: int) -> np.ndarray:
    """The leading components, and the scaled mean and the deviation of the rest.

    Products of these rows bound inner products from above.
    """
    rest = vectors[:, leading:]
    if not rest.shape[1]:
        return vectors
    mean = rest.mean(1, keepdims=True)
    return np.hstack([vectors[:, :leading], mean * np.sqrt(rest.shape[1]), np.linalg.norm(rest - mean, axis=1, keepdims=True)])


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int, directions: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query row, vector row and score of each query's k best, and how many products were computed.

    Ties go to smaller ids; ``vectors`` are in order of ids. Both sides hold whole numbers.
    """
    size = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    exact = np.float64 if size < EXACT_AS_DOUBLE else np.int64
    q, v = queries.astype(exact), vectors.astype(exact)
    turn = np.eye(vectors.shape[1]) if directions is None else directions
    turned_q, turned_v = queries.astype(np.float64) @ turn, vectors.astype(np.float64) @ turn
    levels = [(summarize(turned_q, m), summarize(turned_v, m)) for m in (int(r * v.shape[1]) for r in RESOLUTIONS)]
    coarse = levels[0][0] @ levels[0][1].T
    # Turning rounds, by far less than this share of the vectors' lengths.
    slack = 1e-9 * np.linalg.norm(turned_q, axis=1) * np.linalg.norm(turned_v, axis=1).max(initial=0) + 1e-6
    rows, columns, scores, computed = [], [], [], 0
    for i in range(len(q)):
        others = np.flatnonzero(ids != query_ids[i])
        if len(others) > k:
            # The exact scores of the k most promising candidates give a floor for all others.
            lead = others[np.argpartition(-coarse[i, others], k - 1)[:k]]
            floor = float((v[lead] @ q[i]).min()) - slack[i]
            others = others[coarse[i, others] >= floor]
            for fine_q, fine_v in levels[1:]:
                others = others[fine_v[others] @ fine_q[i] >= floor]
        if len(others):
            computed += len(others)
            score = v[others] @ q[i]
            kth = np.partition(score, -k)[-k] if len(others) > k else score.min()
            best = np.flatnonzero(score >= kth)
            best = best[np.argsort(-score[best], kind="stable")][:k]
            rows.append(np.full(len(best), i))
            columns.append(others[best])
            scores.append(score[best].astype(np.int64))
    none = [np.empty(0, np.int64)]
    return np.concatenate(rows or none), np.concatenate(columns or none), np.concatenate(scores or none), computed


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows packed into blocks of about ``size``: block number, vector length, ids and numbers as bytes."""
    blocks = max(1, math.ceil(rows.count() / size))

    def join(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        numbers = np.stack(part["whole"].to_numpy()).astype("<i8")
        return pd.DataFrame({f"{name}_block": [part["block"].iat[0]], "dims": [numbers.shape[1]],
                             f"{name}_ids": [part["id"].to_numpy("<i8").tobytes()], name: [numbers.tobytes()]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return dealt.groupBy("block", F.size("whole")).applyInPandas(
        join, f"{name}_block long, dims long, {name}_ids binary, {name} binary")


def _sample(rows: DataFrame, total: int, size: int = SAMPLE_ROWS) -> DataFrame:
    """About ``size`` of the ``total`` rows. Each task draws its share, so together they send no more than that."""
    return rows.sample(min(1.0, size / max(total, 1)), seed=0)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """Columns query_id, rank (from 1), the id and score: each query's k nearest other vectors.

    Components become floor(scale * x); the score is the integer inner product, ties go to the
    smaller id. Queries are compared with all vectors of their length except the one with their
    own id. Vectors that are null, empty or hold a null or non-finite component take no part.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def whole(df: DataFrame) -> DataFrame:
        usable = F.coalesce(~F.exists(vector_col, bad) & (F.size(vector_col) > 0), F.lit(False))
        numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
        return df.where(usable).select(F.col(id_col).cast("long").alias("id"), numbers.alias("whole"))

    # Any orthogonal directions give right results, so those of a sample of bounded size do.
    total = vectors.count()
    sample = _sample(whole(vectors), total).select("whole").toPandas()["whole"]
    directions = {dims: main_directions(np.stack([x for x in sample if len(x) == dims]).astype(np.float64))
                  for dims in set(map(len, sample))}
    asked, all_rows = _blocks(whole(queries), QUERY_BLOCK, "query"), _blocks(whole(vectors), CANDIDATE_BLOCK, "vector")
    # Query blocks are few and go to every slot; candidate blocks go to one slot per query block.
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    slots = max(1, math.ceil(total / CANDIDATE_BLOCK))
    asked = asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    all_rows = all_rows.withColumn("slot", F.pmod("vector_block", F.lit(slots)).cast("int")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1))))
    pairs = asked.join(all_rows, ["query_block", "slot", "dims"]).select(
        "dims", "query_ids", "query", "vector_ids", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, query_ids, query, ids, vector in batch.itertuples(index=False):
                query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                row, column, score, _ = best_of_block(
                    np.frombuffer(query, "<i8").reshape(-1, dims), query_ids,
                    np.frombuffer(vector, "<i8").reshape(-1, dims), ids, k, directions.get(dims))
                yield pd.DataFrame({"query_id": query_ids[row], "id": ids[column], "score": score})

    found = pairs.mapInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
