"""Strict JSON well-formedness, vectorised over Arrow batches.

Spark's JSON readers are lenient about text after the first value and reject
repeated object keys, so neither decides "one complete well-formed JSON text".
The standard-library parser is strict about both; it runs once per value inside
an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Classes returned by json_kind.
NOT_JSON = 0
JSON_OBJECT = 1
JSON_OTHER = 2


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _kind(text: str | None) -> int | None:
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return NOT_JSON
    return JSON_OBJECT if isinstance(value, dict) else JSON_OTHER


@F.pandas_udf(T.IntegerType())
def _json_kind_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([_kind(t) for t in texts], dtype="Int32")


def json_kind(c: str | Column) -> Column:
    """NULL for NULL, else 0 (not one well-formed JSON text), 1 (an object) or 2 (another value)."""
    return _json_kind_udf(F.col(c) if isinstance(c, str) else c)


def surely_json(c: str | Column) -> Column:
    """True for most well-formed JSON texts, without Python; false or NULL for all others.

    The built-in parser stops after the first value. Parsed inside an array and inside an object,
    only one whole value passes both. It refuses some well-formed texts, such as objects that
    repeat a key, so texts that do not pass are left to ``json_kind``.
    """
    text = F.col(c) if isinstance(c, str) else c
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))).isNotNull()
    return inside("[", "]") & inside('{"value":', "}")
