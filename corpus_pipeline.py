"""From raw documents to packed training sequences, in stages that each read the last one's table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm import credentials, jobs, language, mixing, packing, simhash
from stockflow.session import work_dir

#: Python workers still hold memory of earlier stages when they pack, so they remember fewer words.
REMEMBERED_WORDS = 100_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or that mix languages; all stay where no language is known."""
    model = language.train(language.training_rows(docs))
    if not model.languages:
        return docs
    found = language.identify_rows(docs, model)
    return found.where("lang_pred <> 'und' AND NOT ambiguous").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in all documents."""
    return credentials.masked_documents(docs)


def in_target_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut sources to their target weights."""
    return mixing.mixed_documents(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), remembered=REMEMBERED_WORDS)


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("secrets", without_secrets),
    ("mix", in_target_shares),
    ("pack", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's table is written to the work folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/stockflow/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
