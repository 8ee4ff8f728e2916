"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Centroids are fitted on a bounded sample; every vector belongs to its nearest one. A vector
also visits each later cell that can hold a partner: for unit vectors with cosine t, the
distance is sqrt(2 - 2t), so a partner beyond the border between two centroids is only
possible within that distance of the border. Every linked pair therefore meets in exactly
one cell, and the result equals a comparison of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import connected_components, land, merge_roots

SIMILARITY = 0.93
SAMPLE_ROWS = 20_000
ROWS_PER_CELL = 20_000
MOST_CELLS = 1024
BLOCK_ROWS = 4096
TILE_ROWS = 512


def usable(vector: str):
    """True for vectors with a direction: not null, only finite components, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length 1 in double precision; scaled first, so that squares stay finite."""
    m = np.stack(vectors.to_numpy()).astype(np.float64)
    m /= np.abs(m).max(1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def fit_cells(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Unit centroids of spherical k-means."""
    centroids = vectors[np.random.default_rng(seed).choice(len(vectors), min(cells, len(vectors)), False)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def _cells_of(vectors: np.ndarray, centroids: np.ndarray, similarity: float) -> tuple:
    """Row, cell and home flag: each vector's own cell and the later ones that it visits."""
    near = vectors @ centroids.T
    home = near.argmax(1)
    apart = np.linalg.norm(centroids[home][:, None] - centroids[None], axis=2)
    reach = math.sqrt(max(0.0, 2 - 2 * similarity)) * apart + 1e-9
    visit = (near[np.arange(len(near)), home][:, None] - near <= reach)
    visit &= np.arange(len(centroids)) > home[:, None]
    row, cell = np.nonzero(visit)
    at_home = np.ones(len(near) + len(row), bool)
    at_home[len(near):] = False
    return np.concatenate([np.arange(len(near)), row]), np.concatenate([home, cell]), at_home


def _compare(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links found in one block or between two: per vector their number and one to follow."""
    between = rows["low"].iat[0] != rows["high"].iat[0]
    unit, home = _unit(rows["embedding"]), rows["home"].to_numpy()
    copies, own = rows["copies"].to_numpy(), rows["own"].to_numpy()
    root, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for at in range(0, len(rows), TILE_ROWS):
        a, b = np.nonzero(unit[at:at + TILE_ROWS] @ unit[at:].T >= similarity)
        a, b = a + at, b + at
        pair = (a < b) & (home[a] | home[b]) & ((own[a] != own[b]) if between else True)
        a, b = a[pair], b[pair]
        links += np.bincount(a, copies[b], len(rows)).astype(np.int64)
        links += np.bincount(b, copies[a], len(rows)).astype(np.int64)
        root = merge_roots(root, a, b)
    found, first = np.flatnonzero(links), rows["first"].to_numpy()
    return pd.DataFrame({"a": first[found], "b": first[root[found]], "links": links[found]})


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    group_col: str = "label", similarity: float = SIMILARITY) -> DataFrame:
    """Columns: the id, n_links, component_id and kept, one row per vector.

    Only vectors of equal, non-null group and equal length are compared. n_links counts the
    other vectors at ``similarity`` or above, component_id is the smallest id that links reach,
    and kept marks the one vector to keep of each component. Vectors that are null, zero or hold
    a null or non-finite component link with nothing. Equal vectors are compared once.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"),
                          F.col(vector_col).alias("embedding"))
    rows = rows.withColumn("ok", usable("embedding") & F.col("group").isNotNull())
    # Two independent 64-bit hashes stand for the vector where rows only need to meet.
    same = [F.xxhash64(F.lit(i), "group", "embedding").alias(f"h{i}") for i in (1, 2)]
    distinct = land(rows.where("ok").groupBy(*same).agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("group").alias("group"),
        F.first("embedding").alias("embedding")), "vectors").withColumn("dims", F.size("embedding"))
    found = land(_links(distinct, similarity), "vector-links")
    parts = connected_components(found, "a", "b")
    sums = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = (distinct.select("h1", "h2", "first", "copies")
              .join(sums, F.col("first") == F.col("a"), "left")
              .join(parts, F.col("first") == F.col("node"), "left")
              .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "first").alias("component")))
    marked = rows.select("id", "ok", *same).withColumns({h: F.when(F.col("ok"), F.col(h)) for h in ("h1", "h2")})
    component = F.coalesce("component", "id")
    return marked.join(groups, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _links(distinct: DataFrame, similarity: float) -> DataFrame:
    """Columns a, b, links: for each linked vector and block its links and a connected vector."""
    centroids = {}
    for dims, n in distinct.groupBy("dims").count().collect():
        sample = distinct.where(F.col("dims") == dims).orderBy(F.xxhash64("first")).limit(SAMPLE_ROWS)
        cells = min(MOST_CELLS, math.ceil(n / ROWS_PER_CELL))
        centroids[dims] = fit_cells(_unit(sample.select("embedding").toPandas()["embedding"]), cells)
    sent = distinct.sparkSession.sparkContext.broadcast(centroids)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                row, cell, home = _cells_of(_unit(part["embedding"]), sent.value[dims], similarity)
                yield part[["first", "group", "copies", "dims", "embedding"]].iloc[row].assign(cell=cell, home=home)

    kinds = dict(distinct.dtypes)
    placed = distinct.select("first", "group", "copies", "dims", "embedding").mapInPandas(
        place, f"first {kinds['first']}, group {kinds['group']}, copies long, dims int, "
               f"embedding {kinds['embedding']}, cell long, home boolean")
    placed = land(placed, "cells")
    where = ["group", "dims", "cell"]
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    split = placed.join(placed.groupBy(*where).agg(F.count("*").alias("n")).where("n > 1"), where).select(
        *where, "first", "copies", "embedding", "home",
        F.pmod(F.xxhash64("first"), blocks).alias("own"), other.alias("other"))
    split = split.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return split.groupBy(*where, "low", "high").applyInPandas(
        lambda rows: _compare(rows, similarity), f"a {kinds['first']}, b {kinds['first']}, links long")
