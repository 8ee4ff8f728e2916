"""Shared pieces of the jobs: lazy table access and result writing."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stockflow.session import output_dir
from stockflow.sources.tables import load_table, write_table


class Tables:
    """Tables of one input folder, each loaded (and schema-checked) on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def subset(self, names) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def job_dir(spark: SparkSession, job: str, source_dir: str, out_dir: str | None) -> str:
    """``out_dir`` when given (reruns overwrite it), else a fresh run folder for this call.

    A fresh folder per call keeps DataFrames returned by earlier calls readable:
    they point at files a later run would otherwise replace.
    """
    return out_dir or f"{output_dir(spark, job, source_dir)}/run-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier run) and return the written table.

    Reading the written copy back cuts the lineage: later steps start from files
    in the shared folder rather than recomputing the plan.
    """
    write_table(df, path, partition_by)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def store_many(outputs: list[tuple]) -> list[DataFrame]:
    """Write independent results concurrently and return the written tables in order.

    ``outputs`` holds (df, path) or (df, path, partition_by) entries. Each write is
    its own Spark job; submitting them from separate threads lets the scheduler
    run their tasks side by side instead of one job after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = [pool.submit(store, *entry) for entry in outputs]
        return [f.result() for f in futures]
