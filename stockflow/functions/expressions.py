"""Column expressions: value-list matching, signed quantities and row keys.

Equality that ignores case and accents uses Spark's ``UNICODE_CI_AI`` collation:
``İ`` equals ``i``, ``ş`` equals ``s``, dotless ``ı`` differs from ``i`` and white
space counts. The expressions stay JVM-side, inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.schemas import INBOUND_TYPES, OUTBOUND_TYPES

CI_AI = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_ai(c: str | Column) -> Column:
    """The string under the case- and accent-insensitive collation."""
    return F.collate(_col(c), CI_AI)


def ci_ai_in(c: str | Column, values: Iterable[str]) -> Column:
    """True when the value equals one of ``values`` ignoring case and accents; NULL for NULL.

    Values already in a declared spelling take a plain hash-set lookup; only the
    others pay for the collation comparison. The result is the same either way.
    """
    values = list(values)
    return F.when(_col(c).isin(values), F.lit(True)).otherwise(ci_ai(c).isin(values))


def canonical_value(c: str | Column, values: Iterable[str]) -> Column:
    """The declared spelling of a value-list entry, or NULL when it matches none."""
    values = list(values)
    col = ci_ai(c)
    slow = None
    for v in values:
        slow = F.when(col == v, F.lit(v)) if slow is None else slow.when(col == v, F.lit(v))
    return F.when(_col(c).isin(values), _col(c)).otherwise(slow)


def is_inbound(movement_type: str | Column) -> Column:
    """Declared-spelling type adds stock."""
    return _col(movement_type).isin(list(INBOUND_TYPES))


def is_outbound(movement_type: str | Column) -> Column:
    """Declared-spelling type removes stock (and is inspected by the stock guard)."""
    return _col(movement_type).isin(list(OUTBOUND_TYPES))


def movement_sign(movement_type: str | Column = "movement_type") -> Column:
    """1 for inbound types, -1 for outbound ones, 0 otherwise."""
    return (F.when(is_inbound(movement_type), F.lit(1))
            .when(is_outbound(movement_type), F.lit(-1)).otherwise(F.lit(0)))


def signed_quantity(movement_type: str | Column = "movement_type",
                    quantity: str | Column = "quantity") -> Column:
    """+quantity for inbound types, -quantity for outbound ones, 0 otherwise, as a long."""
    q = _col(quantity).cast("bigint")
    return (F.when(is_inbound(movement_type), q)
            .when(is_outbound(movement_type), -q)
            .otherwise(F.lit(0).cast("bigint")))


def row_key(*cols: str | Column) -> Column:
    """Key values as decimal text joined by '|', with an empty part for NULL."""
    return F.concat_ws("|", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
