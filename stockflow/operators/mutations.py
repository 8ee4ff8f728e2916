"""Row-level changes expressed as new DataFrames: defaults on insert and conditional updates.

Parquet files are never edited in place; a change produces a new table that the
caller writes to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.schemas import NOW, TableSpec


def apply_defaults(batch: DataFrame, spec: TableSpec, now: Column) -> DataFrame:
    """Fill columns the batch omits with their declared default, in declared column order.

    Only absent columns are filled: a column the batch carries keeps its values,
    explicit NULLs included. ``now`` is used for defaults that are the insert time.
    Columns without a default that the batch omits are added as NULL.
    """
    present = set(batch.columns)
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif spec.defaults.get(name) == NOW:
            cols.append(now.cast(dtype).alias(name))
        else:
            cols.append(F.lit(spec.defaults.get(name)).cast(dtype).alias(name))
    return batch.select(*cols)


def update_where(table: DataFrame, predicate: Column, assignments: dict[str, Column]
                 ) -> DataFrame:
    """Set columns on the rows matching ``predicate``; other rows are unchanged.

    A NULL predicate counts as not matching, as in SQL ``UPDATE ... WHERE``.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return table.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})
