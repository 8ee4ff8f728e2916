"""Load tables under their declared schema and write typed copies.

Files are never read with schema inference. Before a table is read, the column
names and types in its Parquet footer are checked against the spec; a missing
column or a type that cannot be read as the declared one fails the load.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockflow.schemas import SHOP_TABLES, TABLES, TableSpec
from stockflow.session import work_dir


class SchemaMismatch(ValueError):
    """A table's files do not fit its declared schema."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _readable_as(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(declared, T.LongType) and isinstance(found, (T.IntegerType, T.ShortType,
                                                               T.ByteType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        return (found.scale == declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale)
    return False


def check_file_schema(found: T.StructType, spec: TableSpec) -> None:
    """Raise SchemaMismatch when a declared column is missing or of an incompatible type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for name, declared in spec.columns:
        if name not in by_name:
            problems.append(f"missing column {name}")
        elif not _readable_as(by_name[name], declared):
            problems.append(f"column {name} is {by_name[name].simpleString()}, "
                            f"declared {declared.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(problems))


def check_every_file(spark: SparkSession, source_dir: str, name: str) -> None:
    """Raise SchemaMismatch when any single file of a table does not fit its declared schema.

    Spark takes a table's schema from one of its files and reads columns that others lack as
    null. This reads the footer of each, several at a time; use it when a table is taken in.
    """
    files = spark.read.parquet(table_path(source_dir, name)).inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            try:
                check_file_schema(found, TABLES[name])
            except SchemaMismatch as error:
                raise SchemaMismatch(f"{file}: {error}") from error


def load_table(spark: SparkSession, source_dir: str, name: str,
               spec: TableSpec | None = None) -> DataFrame:
    """Read one table with its declared schema after checking the files fit it."""
    spec = spec or TABLES.get(name) or SHOP_TABLES[name]
    path = table_path(source_dir, name)
    found = spark.read.parquet(path).schema
    check_file_schema(found, spec)
    # Read each declared column with the type the file stores (checked compatible
    # above), then cast to the declared type, so any widening is explicit.
    stored = {f.name: f.dataType for f in found.fields}
    read_schema = T.StructType([T.StructField(n, stored[n], True) for n, _ in spec.columns])
    df = spark.read.schema(read_schema).parquet(path)
    return df.select([df[n].cast(t).alias(n) if stored[n] != t else df[n] for n, t in spec.columns])


def load_tables(spark: SparkSession, source_dir: str, names: list[str] | None = None
                ) -> dict[str, DataFrame]:
    return {n: load_table(spark, source_dir, n) for n in (names or list(TABLES))}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result as Parquet, replacing whatever an earlier run left at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by ``write_table`` with its known schema."""
    return spark.read.schema(schema).parquet(path)


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder in the shared work folder and return it.

    Steps that use it several times read these files instead of computing it anew, and a lost
    executor costs only the tasks it was running.
    """
    path = f"{work_dir(df.sparkSession)}/stockflow/steps/{name}-{uuid.uuid4().hex}"
    write_table(df, path)
    return read_written(df.sparkSession, path, df.schema)


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by ``columns`` to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Spark merges the parts of a shuffle by their compressed size, so a task may get far more rows
    than it should sort. It keeps a number of parts that is given, so a task's memory stays small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
