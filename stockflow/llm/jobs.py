"""Jobs over a folder of tables: each applies one operation to a whole table.

Every function takes the session and the folder that holds ``documents.parquet`` and its
neighbours, and returns one row per document, piece, conversation or vector. Results are
digests that other systems can compare: ids, counts, positions and checksums, not texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm import (chat, credentials, embeddings, language, lexical, licenses, mixing, packing, quality, repair,
                           search, simhash, toxicity)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences.

    Packs all documents into sequences of 4096 tokens; the ids appear as their CRC-32.
    """
    docs = read(spark, sf_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, packing.shard_count(docs))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at 1.5 times the corpus size."""
    return mixing.mix(read(spark, sf_dir, "documents")).drop("epochs")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, sf_dir, "documents")
    model = language.train(language.training_rows(docs))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language.identify(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in every document: counts, positions and a digest of the strong ones."""
    found = credentials.scan(read(spark, sf_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(joined(strong), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Turns, learned text and length of every conversation, read back from its formatted text.

    Each row is a message; rows of equal turn keep an order by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("position"))
    events = events.select("*", F.col("position").alias("seq"), F.lit("message").alias("kind"))
    done = chat.format_conversations(events)
    done = done.withColumns({"turns": chat.turns_of(F.col("formatted")),
                             "text": chat.learned_text(F.col("formatted"), F.col("learned"))})
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("text").cast("long").alias("loss_chars"), F.sha2("text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every vector among those of its label."""
    return embeddings.near_duplicates(read(spark, sf_dir, "embeddings"))


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good, learned from the labels."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    grades = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return quality.grade(docs, quality.train(docs, labels.withColumn("grade", grades), highest=2), wanted=2)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    vectors = read(spark, sf_dir, "embeddings")
    return search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def file_licenses(files: DataFrame) -> DataFrame:
    """Declared or inherited licence of every file of a source tree (doc_id, path, text)."""
    return licenses.scan(files)


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns of every conversation.

    ``conversations`` names the conversations to report; those without a turn have nothing to repair.
    """
    report, repaired = repair.repair(turns)
    line = F.struct("place", "step", F.concat_ws(":", "role", "text").alias("line"))
    in_order = lambda lines: F.array_join(F.transform(F.array_sort(F.collect_list(lines)), lambda x: x["line"]), "\n")
    pieces = repaired.groupBy("conv_id", F.shiftright("place", repair.PIECE_BITS).alias("place")).agg(
        in_order(line).alias("line"))
    digests = pieces.groupBy("conv_id").agg(F.sha2(in_order(F.struct("place", "line")), 256).alias("repaired_sha256"))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = conversations.select("conv_id").distinct()
    for i, found in enumerate((report, digests)):
        found = found.withColumnRenamed("conv_id", f"_conv{i}")
        every = every.join(found, F.col("conv_id").eqNullSafe(F.col(f"_conv{i}")), "left")
    return every.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to find what leaked into the corpus."""
    return lexical.rank_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
