"""Column expressions shared by the operators."""

from stockflow.functions.expressions import (canonical_value, ci_ai, ci_ai_in, is_inbound,
                                             is_outbound, movement_sign, row_key,
                                             signed_quantity)

__all__ = ["canonical_value", "ci_ai", "ci_ai_in", "is_inbound", "is_outbound", "movement_sign",
           "row_key", "signed_quantity"]
