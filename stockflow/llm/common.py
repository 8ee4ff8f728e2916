"""Steps that several operations share: cutting lineage, local merging, connected components."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import work_dir


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and return the written table.

    Later steps start from these files, so an expensive step runs once and a lost
    executor costs only the tasks it was running.
    """
    path = f"{work_dir(df.sparkSession)}/stockflow/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the rows ``a[i]`` and ``b[i]``; ``root`` maps each row to its group's first row."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while True:
            shorter = root[root]
            if np.array_equal(shorter, root):
                break
            root = shorter


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns node, component: each linked node with the smallest node it can reach.

    Alternates two star operations until nothing changes: every node first points its
    larger neighbours, then its smaller ones, at the smallest node it knows. The number
    of edges never grows, a hub is only ever joined and aggregated, and the number of
    rounds is logarithmic in the longest chain. Nodes without an edge are not returned.
    """
    pairs = edges.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
    pairs = land(pairs.where("hi > lo").distinct(), "edges")
    state = _signature(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.min("lo").alias("m"))
        smallest = smallest.select("hi", F.least("hi", "m").alias("m"))
        large = both.where("lo > hi").join(smallest, "hi").selectExpr("lo AS hi", "m AS lo")
        large = large.union(pairs.join(smallest, "hi").selectExpr("hi", "m AS lo")).distinct()
        nearest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(nearest, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
        pairs = land(small.select("e.*").where("hi > lo").distinct(), "edges")
        state, before = _signature(pairs), state
        if state == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct())


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
