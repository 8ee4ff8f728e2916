"""Pack tokenized documents into training sequences of a fixed length.

Texts become token ids, longer documents are cut into full pieces, and the pieces are
packed by the sum-of-squares rule: each piece goes where the squared counts of open
sequences per remaining gap become smallest. That keeps every gap size in supply, so
nearly all sequences end up full. Pieces are dealt by hash into shards of bounded text
size and each shard is packed by one task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARD_BYTES = 32 << 20
REMEMBERED_WORDS = 250_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand
    for themselves, the others for the code points from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Remembered(dict):
    """Computes missing entries and keeps the recently used ones, in two generations.

    When the younger generation is full it becomes the older one; entries still in use move
    back on their next use, so frequent words stay and memory is bounded.
    """

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= 64:
            self[key] = value
        return value


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, each distinct word encoded once.

    For vocabularies that lower-case the text, drop white space and never join ids across
    it, the ids of a text are those of its words in turn. Words of ordinary letters go
    straight to the vocabulary's merge model, all others through the whole tokenizer.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            split = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts = regex.compile(split).findall
        self.letters = _byte_letters()
        self.part_ids = _Remembered(self._of_part, remembered)
        self.word_ids = _Remembered(self._of_word, remembered)

    def _of_part(self, part: str) -> bytes:
        spelled = part if part.isascii() else "".join(map(self.letters.get, part.encode()))
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])

    def _of_word(self, word: str) -> bytes:
        if word.isascii():  # most words are letters, perhaps with one mark after them
            if word.isalpha():
                return self.part_ids[word.lower()]
            if word[:-1].isalpha() and word[-1] in ".,;:!?":
                return self.part_ids[word[:-1].lower()] + self.part_ids[word[-1]]
        if word and ("<|" in word or not word.isprintable() or max(word) > "ɏ"):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return b"".join(map(self.part_ids.__getitem__, self.parts(word.lower())))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _encoder(path: str, remembered: int) -> WordEncoder:
    return WordEncoder(path, remembered)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Each document's token ids and a closing ``end_id``, cut into pieces of ``capacity``.

    Columns: the id, piece (int, from 0), start (ids of the document before the piece),
    length and ids (binary, little-endian unsigned 32-bit). A null or empty text gives
    one piece that holds ``end_id`` alone. Repeated documents give repeated pieces.
    ``tokenizer_file`` must exist on every executor. Each Python worker keeps the ids of
    some times ``remembered`` words: fewer take less memory and more time.
    """
    closing = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file, remembered).encode
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                whole = encode(text.as_py() or "") + closing
                for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(whole[at:at + 4 * capacity])
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], names=[id_col, "piece", "start", "length", "ids"])

    schema = T.StructType([docs.schema[id_col], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def place_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the order given.

    Moving a sequence from gap g to gap g - s changes the sum of squared counts by
    2 (count[g - s] - count[g] + 1), or by 1 - 2 count[g] when it fills up.
    """
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        gap, least = capacity, 2 * count[capacity - size] + 1 if size < capacity else 0
        gaps = np.flatnonzero(count[size:capacity]) + size
        if len(gaps):
            change = 2 * (count[gaps - size] - count[gaps] + 1)
            if gaps[0] == size:
                change[0] = 1 - 2 * count[size]
            best = int(change.argmin())
            if change[best] <= least:
                gap = int(gaps[best])
        if gap == capacity:
            sequence, opened = opened, opened + 1
        else:
            sequence = open_at[gap].pop()
            count[gap] -= 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > size:
            open_at[gap - size].append(sequence)
            count[gap - size] += 1
    return sequences, offsets


def pack(pieces: DataFrame, shards: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to rows that have a length from 1 to ``capacity``.

    Offsets in a sequence follow each other without gaps from 0. Every row stays, repeated
    ones too; columns already named sequence_id or offset are replaced. Each of ``shards``
    hash shards is packed on its own, largest pieces first, at the cost of a few sequences
    that are not full per shard.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def place(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop(columns="_shard").sort_values("length", ascending=False, kind="stable")
        sequence, offset = place_by_sum_of_squares(shard["length"].to_numpy(), capacity)
        return shard.assign(sequence_id=(key[0] << 36) + sequence, offset=offset)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    keys = [c for c, kind in pieces.dtypes if kind != "binary"]
    sharded = pieces.withColumn("_shard", F.pmod(F.xxhash64(*keys), F.lit(shards)))
    return sharded.groupBy("_shard").applyInPandas(place, schema)


def shard_count(docs: DataFrame, text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> int:
    """Shards needed so that each holds about ``shard_bytes`` of text, however long the documents."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, math.ceil(total / shard_bytes))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
                   remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Token pieces of all documents (see ``token_pieces``) with their place in a sequence."""
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, capacity, remembered=remembered)
    return pack(pieces, shard_count(docs, text_col), capacity)
