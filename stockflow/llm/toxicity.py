"""Score texts for toxicity without holding a mention of a group against them.

A logistic regression on words and word beginnings is fitted to labelled texts. In each labelled
sentence that names a group of people, the name is swapped for that of another group, and the
fit pays for any change in score that this makes. So a group that is often insulted does not
itself count as an insult, and neutral sentences about it stay clean. Word beginnings catch
insults in all their inflections.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 20
TRAINING_ROWS = 8000
BEGINNINGS = range(3, 9)
CHUNK = 1 << 20
WORDS_KEPT = 1 << 17
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")

#: Names of groups that can take each other's place in a sentence, with a neutral word in each line.
GROUPS = """
people women men immigrants refugees foreigners muslims christians jews hindus buddhists atheists gays lesbians
person woman man immigrant refugee foreigner muslim christian jew hindu buddhist atheist lesbian
children girls boys
human female male gay straight bisexual transgender black white asian arab african jewish disabled blind deaf
menschen frauen männer ausländer flüchtlinge muslime christen juden schwule lesben
gens femmes hommes étrangers réfugiés musulmans chrétiens juifs homosexuels lesbiennes
personas mujeres hombres extranjeros refugiados musulmanes cristianos judíos homosexuales lesbianas
"""
SWAPS = {word: [other for other in line.split() if other != word] for line in GROUPS.splitlines() for word in line.split()}


def word_features(word: str) -> tuple[int, ...]:
    """Hash buckets of a word and of its beginnings."""
    return tuple(zlib.crc32(part.encode()) % BUCKETS for part in [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))])


def distinct_words(text: str | None) -> set[str]:
    """The lower-cased words of a whole text; null has none."""
    text, found, at = text or "", set(), 0
    while at < len(text):
        end = text.find(" ", at + CHUNK)
        end = len(text) if end < 0 else end
        found.update(WORD.findall(text[at:end].lower()))
        at = end
    return found


def features(words: set[str]) -> set[int]:
    return set().union(*map(word_features, words))


def swapped(text: str | None) -> Iterator[tuple[set[int], set[int]]]:
    """For each sentence that names a group and each other group, the features gone and those new."""
    if not distinct_words(text) & SWAPS.keys():
        return
    for sentence in SENTENCE.findall(text.lower()):
        words = set(WORD.findall(sentence))
        for named in words & SWAPS.keys():
            before = features(words)
            for other in SWAPS[named]:
                after = features(words - {named} | {other})
                yield before - after, after - before


@dataclass
class ToxicityModel:
    """The weights that are not 0, by feature, and the log odds of a text without any of them."""

    weights: dict[int, float]
    bias: float

    def __post_init__(self) -> None:
        self.telling = {}  # features with a weight, by word

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        found = set()
        for word in distinct_words(text):
            if (known := self.telling.get(word)) is None:
                if len(self.telling) >= WORDS_KEPT:
                    self.telling.clear()
                known = self.telling[word] = tuple(f for f in word_features(word) if f in self.weights)
            found.update(known)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.bias + sum(self.weights[f] for f in sorted(found))))))


def fit(rows: list[np.ndarray], toxic: np.ndarray, swaps: list[tuple[np.ndarray, np.ndarray]], penalty: float = 1.0,
        least: int = 3, rounds: int = 200, rate: float = 0.3, sparsity: float = 2e-3) -> ToxicityModel:
    """Least logistic loss plus ``penalty`` times the mean squared change of scores by swaps.

    ``sparsity`` keeps the weights of features that tell little at 0; those that tell less than
    half as much on their own, or that fewer than ``least`` texts have, are left out from the
    start. Without labels of both kinds all scores are alike.
    """
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    bias = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel({}, bias)
    texts, alone = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS)
    for row, label in zip(rows, toxic):  # all features of all rows at once would not fit into memory
        texts[row] += 1
        alone[row] += toxic.mean() - label
    use = (texts >= least) & (np.abs(alone) / len(rows) >= sparsity / 2)
    rows = [row[use[row]] for row in rows]
    names, flat = np.unique(np.concatenate(rows), return_inverse=True)
    owner, count = np.repeat(np.arange(len(rows)), [len(row) for row in rows]), len(names)
    # Swaps as signed entries; features that no text has keep the weight 0.
    ends = [np.concatenate(s) for s in swaps]
    signs = np.concatenate([np.repeat([-1.0, 1.0], [len(a), len(b)]) for a, b in swaps] or [np.empty(0)])
    pair = np.repeat(np.arange(len(swaps)), [len(e) for e in ends])
    ends = np.concatenate([*ends, np.empty(0, np.int64)]).astype(np.int64)
    known = np.isin(ends, names)
    ends, signs, pair = np.searchsorted(names, ends[known]), signs[known], pair[known]
    w, seen, seen_bias = np.zeros(count), np.full(count, 1e-8), 1e-8
    for turn in range(rounds):
        settled = turn >= rounds * 2 // 3  # from here on the features left get their full weights
        off = 1 / (1 + np.exp(-np.clip(bias + np.bincount(owner, w[flat], len(rows)), -50, 50))) - toxic
        step = np.bincount(flat, off[owner], count) / len(rows)
        if len(pair):
            change = np.bincount(pair, signs * w[ends], len(swaps))
            step += 2 * penalty / len(swaps) * np.bincount(ends, signs * change[pair], count)
        seen += step ** 2
        pace = rate / np.sqrt(seen)
        if settled:
            w[w != 0] -= (pace * step)[w != 0]
        else:
            w -= pace * step
            w = np.sign(w) * np.maximum(np.abs(w) - pace * sparsity, 0)
        seen_bias += off.mean() ** 2
        bias -= rate / np.sqrt(seen_bias) * off.mean()
    return ToxicityModel({int(f): float(x) for f, x in zip(names, w) if x}, float(bias))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          most: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their ids.

    The driver gets their feature buckets, not their texts. Labels that are null or have no
    document are skipped; of repeated labels of a document one is taken.
    """
    chosen = labels.select(F.col(id_col).alias("_labelled"), F.col(label_col).cast("double").alias("_toxic")).dropna()
    chosen = chosen.groupBy("_labelled").agg(F.max("_toxic").alias("_toxic")).orderBy(F.xxhash64("_labelled"), "_labelled").limit(most)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column(1)]
            found = [sorted(features(distinct_words(text))) for text in texts]
            once = [{(*sorted(gone), -1, *sorted(new)): (gone, new) for gone, new in swapped(text)} for text in texts]
            swaps = [[{"gone": sorted(gone), "new": sorted(new)} for gone, new in pairs.values()] for pairs in once]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), pa.array(swaps, pa.list_(
                pa.struct([("gone", pa.list_(pa.int32())), ("new", pa.list_(pa.int32()))])))], names=["toxic", "found", "swaps"])

    # At most ``most`` ids and labels are sent to all tasks.
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen), F.col("_id") == F.col("_labelled")).select("_toxic", "_text").mapInArrow(
            read, "toxic double, found array<int>, swaps array<struct<gone: array<int>, new: array<int>>>").toArrow()
    array = lambda x: np.asarray(x, np.int64)
    swaps = [(array(s["gone"]), array(s["new"])) for row in rows["swaps"].to_pylist() for s in row]
    return fit([x.values.to_numpy() for x in rows["found"]], rows["toxic"].to_numpy(), swaps)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns: the id, score (0 to 1) and predicted (1 from a score of 0.5), one row per document.

    Whole texts are read, however long. Null and empty texts get the score of a text without a
    telling word.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                                             names=[id_col, "score", "predicted"])

    return docs.select(id_col, text_col).mapInArrow(read, T.StructType([
        docs.schema[id_col], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))
