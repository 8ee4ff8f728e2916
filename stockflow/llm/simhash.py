"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints within ``max_bits`` differing bits are linked. The 64 bits are dealt into
``max_bits`` bands and some more, so two linked fingerprints agree entirely in as many bands as
there are more. Each choice of that many bands has a vantage-point tree over the Hamming distance
in these bands: every level sends a fingerprint to the branch of its distance from the level's
vantage point. By the triangle inequality, fingerprints at distance 0 in the bands lie equally far
from every vantage point, so all other branches are pruned, no search ball crosses a branch's
border, and each fingerprint is in one leaf per tree. Within the leaves all 64 bits are compared.
The more fingerprints there are, the more bands have to agree, so leaves stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.common import connected_components, land, merge_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK_ROWS = 4096
TASK_ROWS = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A bit is set when over half of the shingle hashes have it. UTF-8 bytes lower-case and
    split exactly the ASCII letters and white space.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8)
    ones, total = np.zeros(64, np.int64), len(hashes) // 8
    for at in range(0, len(hashes), 1 << 20):
        ones += np.unpackbits(hashes[at:at + (1 << 20)]).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns: the id and fp (long), one row per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(fps, pa.int64())], names=[id_col, "fp"])

    schema = T.StructType([docs.schema[id_col], T.StructField("fp", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(read, schema)


def leaves(distinct: DataFrame, max_bits: int = MAX_BITS, agreeing: int = 1) -> DataFrame:
    """Columns fp, leaf: the leaf of each fingerprint in the tree of each choice of ``agreeing`` bands.

    The vantage points of a band are 0 and its single bits: the distances from these tell all
    values apart. A path through the tree is kept as a hash, whose rare ties cost a comparison.
    """
    bands, paths = max_bits + agreeing, []
    for band in range(bands):
        low, high = 64 * band // bands, 64 * (band + 1) // bands
        part = F.shiftrightunsigned("fp", low).bitwiseAND((1 << (high - low)) - 1)
        points = [0, *(1 << bit for bit in range(high - low))]
        paths.append(F.xxhash64(*[F.bit_count(part.bitwiseXOR(F.lit(point))) for point in points]))
    choices = combinations(range(bands), agreeing)
    trees = [F.xxhash64(F.lit(tree), *[F.col("paths")[band] for band in choice]) for tree, choice in enumerate(choices)]
    return distinct.select("fp", F.array(*paths).alias("paths")).select("fp", F.explode(F.array(*trees)).alias("leaf"))


def bands_to_agree(count: int, max_bits: int = MAX_BITS) -> int:
    """How many bands have to agree so that a leaf of ``count`` scattered fingerprints fits into a block."""
    agreeing = 1
    while agreeing < 4 and count > BLOCK_ROWS << 64 * agreeing // (max_bits + agreeing):
        agreeing += 1
    return agreeing


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each leaf, as few as connect what belongs together."""
    leaf, fp = rows["task_leaf"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
    order = np.argsort(leaf, kind="stable")
    leaf, fp = leaf[order], fp[order]
    root, at, step = np.arange(len(fp)), np.arange(len(fp)), 0
    while len(at):
        step += 1
        at = at[at < len(fp) - step]
        at = at[leaf[at] == leaf[at + step]]
        near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= rows.attrs["max_bits"]]
        root = merge_roots(root, near, near + step)
    linked = np.flatnonzero(root != np.arange(len(fp)))
    return pd.DataFrame({"a": fp[linked].view(np.int64), "b": fp[root[linked]].view(np.int64)})


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns node, component: each fingerprint that has another within ``max_bits`` bits.

    ``distinct`` has one row per fp. A leaf above BLOCK_ROWS is compared in pairs of blocks,
    each in a task of its own, so one crowded leaf does not hold up a single task.
    """
    agreeing = bands_to_agree(distinct.count(), max_bits)
    placed = land(leaves(distinct, max_bits, agreeing), "leaves")
    sizes = placed.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("fp"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    split = placed.join(sizes, "leaf").select("fp", "leaf", own.alias("own"), other.alias("other"))
    split = split.select("fp", F.xxhash64("leaf", F.least("own", "other"),
                                          F.greatest("own", "other")).alias("task_leaf"))
    tasks = max(1, math.ceil(placed.count() / TASK_ROWS))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows.attrs["max_bits"] = max_bits
        return _links(rows)

    found = split.groupBy(F.pmod("task_leaf", F.lit(tasks))).applyInPandas(compare, "a long, b long")
    return connected_components(found, "a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns: the id, fingerprint (16 hex digits) and component_id, one row per document.

    component_id is the smallest id that links reach, the document's own included; keep the
    documents where both ids are equal to keep one of each group. Texts without words share
    fingerprint 0. Copies meet in one fingerprint before anything is compared.
    """
    marked = land(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = land(marked.groupBy("fp").agg(F.min(id_col).alias("first")), "distinct")
    groups = link_fingerprints(distinct, max_bits)
    grouped = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(first, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group, the one of the smallest id; columns as in ``docs``.

    Of rows with equal ids in a group one stays as well. A null id counts as larger than any.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"))
    whole = land(whole, "numbered")
    doc_id, text = F.col("doc")[id_col], F.col("doc")[text_col]
    order = F.struct(doc_id.isNull().alias("unknown"), doc_id.alias("id"), "row")
    groups = near_duplicates(whole.select(order.alias("place"), text.alias("text")), "place", "text", **options)
    kept = groups.where("place = component_id").select("place.row")
    return whole.join(kept, "row", "left_semi").select(*[F.col("doc")[c].alias(c) for c in docs.columns])
