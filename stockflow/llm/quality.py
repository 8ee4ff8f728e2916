"""Grade documents by ordinal regression on human ratings.

A cumulative-link model has one weight per hashed text feature and ordered thresholds between
grades: P(grade <= k) is the logistic function of threshold k minus the text's score. All
grades share the weights, so the few ratings of a rare grade still place its threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 18
TRAINING_ROWS = 8000
TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
CAPITALS = re.compile("[A-ZÀ-Þ]+")


def features(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct words and symbols of a text, and of its shape.

    The shape is the share of capitals, of symbols and of repeated words, in steps, which also
    tells texts apart whose words were never rated. A null text is empty.
    """
    import xxhash

    text = text or ""
    tokens = TOKEN.findall(text.lower())
    distinct = set(tokens)
    letters = sum(map(len, tokens)) or 1
    shape = [round(20 * min(1.0, sum(map(len, CAPITALS.findall(text))) / letters)),
             round(20 * sum(not t[0].isalnum() for t in tokens) / (len(tokens) or 1)),
             round(4 * np.log2((len(tokens) or 1) / (len(distinct) or 1)))]
    distinct.update(f"{name} {step}" for name, step in zip(("capitals", "symbols", "repeats"), shape))
    return np.unique([xxhash.xxh32_intdigest(t) % BUCKETS for t in distinct])


@dataclass
class GradeModel:
    """weights per bucket and ordered thresholds; grades are 0 to the number of thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[found].sum(), -50, 50)))


def fit(rows: list[np.ndarray], grades: np.ndarray, highest: int = 1, rounds: int = 40, rate: float = 0.1,
        decay: float = 1e-3, seed: int = 5) -> GradeModel:
    """Maximum likelihood by AdaGrad in small batches; ``grades`` are whole numbers from 0.

    Grades go up to ``highest`` at least, whether or not it occurs.
    """
    top = int(grades.max(initial=max(1, highest)))
    weights, thresholds = np.zeros(BUCKETS), np.linspace(-1, 1, top) if top > 1 else np.zeros(1)
    seen, seen_thresholds = np.full(BUCKETS, 1e-2), np.full(top, 1e-2)
    rng = np.random.default_rng(seed)
    for _ in range(rounds if rows else 0):
        for batch in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 64)):
            flat = np.concatenate([rows[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            score = np.bincount(owner, weights[flat], len(batch))
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            grade = grades[batch]
            low, high = (1 / (1 + np.exp(np.clip(score - edges[grade + i], -50, 50))) for i in (0, 1))
            low, high = np.where(grade == 0, 0.0, low), np.where(grade == top, 1.0, high)
            # The gradient of -log(high - low), with logistic slopes p (1 - p).
            inside = np.maximum(high - low, 1e-9)
            slope_high, slope_low = high * (1 - high) / inside, low * (1 - low) / inside
            push = np.bincount(flat, (slope_high - slope_low)[owner], BUCKETS) / len(batch)
            used = np.unique(flat)
            step = push[used] + decay * weights[used]
            seen[used] += step ** 2
            weights[used] -= rate * step / np.sqrt(seen[used])
            move = np.zeros(top)
            np.add.at(move, grade[grade < top], -slope_high[grade < top] / len(batch))
            np.add.at(move, grade[grade > 0] - 1, slope_low[grade > 0] / len(batch))
            seen_thresholds += move ** 2
            thresholds = np.sort(thresholds - rate * move / np.sqrt(seen_thresholds))
    return GradeModel(weights, thresholds)


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          grade_col: str = "grade", most: int = TRAINING_ROWS, highest: int = 1) -> GradeModel:
    """Fit on at most ``most`` rated documents, chosen by a hash of their ids.

    The driver gets their feature buckets, not their texts. Ratings without a grade or a
    document are skipped; without any rating every document gets the same grade. ``highest`` is
    the top grade, which need not occur.
    """
    chosen = ratings.select(F.col(id_col).alias("_rated"), F.col(grade_col).cast("int").alias("grade")).dropna()
    chosen = chosen.orderBy(F.xxhash64("_rated"), "_rated").limit(most)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "found": [features(t) for t in batch[text_col]]})

    # At most ``most`` ids and grades are sent to all tasks.
    rated = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_rated"))
    sample = rated.select("grade", text_col).mapInPandas(read, "grade int, found array<int>").toPandas()
    return fit([np.asarray(x, np.int64) for x in sample["found"]], sample["grade"].to_numpy(np.int64), highest)


def grade(docs: DataFrame, model: GradeModel, wanted: int, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Columns: the id, expected_grade, tail_probability of at least grade ``wanted``, and kept.

    kept marks documents that reach ``wanted`` more likely than not. One row per document; null
    and empty texts are graded by their shape alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tails = np.array([sent.value.tails(features(t)) for t in batch[text_col]]).reshape(len(batch), -1)
            tail = tails[:, wanted - 1]
            yield pd.DataFrame({id_col: batch[id_col], "expected_grade": tails.sum(1),
                                "tail_probability": tail, "kept": tail >= 0.5})

    schema = T.StructType([docs.schema[id_col], T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("tail_probability", T.DoubleType()), T.StructField("kept", T.BooleanType())])
    return docs.select(id_col, text_col).mapInPandas(read, schema)
