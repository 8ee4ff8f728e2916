"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over hashed byte
trigrams tells the languages with a 1 from those with a 0. A text's margins for all bits are
decoded to the codeword with the smallest logistic loss, so single wrong bits are outvoted;
a close second marks the text as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 13
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
#: Shorter texts, of a few words, are too short to tell languages apart surely; they are not ambiguous.
AMBIGUOUS_FROM = 40
CHUNK = 1 << 22


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the lower-cased text's byte trigrams, by hash bucket."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 2, CHUNK):
        part = data[at:at + CHUNK + 2].astype(np.int32)
        mixed = part[:-2] * 1009 + part[1:-1] * 9176 + part[2:] * 40503
        counts += np.bincount((mixed ^ (mixed >> 11)) & (BUCKETS - 1), minlength=BUCKETS)
    return counts


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 per language: the best separated of some random codes."""
    if languages == 1:
        return np.ones((1, 1), np.int8)
    rng, best, width = np.random.default_rng(seed), None, max(7, math.ceil(10 * math.log2(languages)))
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.int8), (languages, width))
        code[0, np.abs(code.sum(0)) == languages] *= -1  # a bit must tell some languages apart
        apart = width - np.abs(code.astype(int) @ code.T)[~np.eye(languages, dtype=bool)].min()
        distance = ((width - code.astype(int) @ code.T) / 2)[~np.eye(languages, dtype=bool)].min()
        if best is None or (distance, apart) > best[:2]:
            best = (distance, apart, code)
    return best[2]


@dataclass
class LanguageModel:
    """languages, their codewords, and each bit's log odds per trigram bucket."""

    languages: list[str]
    code: np.ndarray
    odds: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its share of belief, from 0 to 1, and whether it is ambiguous.

        That is a text of more than a few words whose two best languages are about as likely.
        Without a letter the language is ``und`` with share 0; of equal languages the first by name
        is taken.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        counts = trigram_counts(text)
        margins = self.odds @ counts / math.sqrt(counts.sum())
        loss = np.logaddexp(0, -self.code * margins).mean(1)
        belief = np.exp(loss.min() - loss)
        close = len(loss) > 1 and 1 / np.sort(belief)[-2:].sum() < AMBIGUOUS_BELOW and counts.sum() >= AMBIGUOUS_FROM
        return self.languages[int(loss.argmin())], float(1 / belief.sum()), bool(close)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the bit classifiers on all rows that have a text and a language.

    Tasks send one sum of trigram counts per language; the driver gets at most
    BUCKETS rows per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = trigram_counts(text.as_py())
                sums[lang] = sums[lang] + counts if lang in sums else counts
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()),
                                   pa.array(counts[used], pa.int64())], names=["lang", "bucket", "n"])

    rows = labelled.select(F.col(text_col), F.col(lang_col)).dropna()
    totals = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((1, BUCKETS)))
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, totals["lang"]), totals["bucket"]] += totals["n"]
    shares, code = counts / counts.sum(1, keepdims=True), codewords(len(languages))
    odds = np.zeros((code.shape[1], BUCKETS))
    for bit in range(code.shape[1]):
        ones = code[:, bit] > 0
        if 0 < ones.sum() < len(languages):
            odds[bit] = np.log(shares[ones].mean(0)) - np.log(shares[~ones].mean(0))
    return LanguageModel(languages, code, odds)


def identify_rows(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with lang_pred, score (0 to 1) and ambiguous added.

    A null text or one without a letter is ``und`` with score 0 and not ambiguous. Whole texts
    are read, however long. Columns that already have one of the three names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    at, sent = docs.columns.index(text_col), docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(text.as_py()) for text in batch.column(at)]
            lang, score, close = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(close, pa.bool_())], names=[*batch.schema.names, "lang_pred", "score", "ambiguous"])

    return docs.mapInArrow(read, T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Columns: the id, lang_pred, score and ambiguous of ``identify_rows``, one row per document."""
    return identify_rows(docs.select(id_col, text_col), model, text_col).drop(text_col)


def training_rows(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The three quarters of the documents, by checksum of the id, that may be learned from."""
    return docs.where(F.crc32(F.col(id_col).cast("string")) % 4 != 2)
