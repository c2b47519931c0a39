"""Labelling helpers: first-match bands and comparison labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, edges: Sequence[tuple[object, object, str]], otherwise: str) -> Column:
    """Label ``value`` with the first ``(low, high, label)`` whose inclusive range holds it.

    ``low`` or ``high`` may be None for an open end; a NULL value falls through
    to ``otherwise``, as a CASE with an ELSE branch does.
    """
    expr = None
    for low, high, label in edges:
        if low is None:
            cond = value < F.lit(high)
        elif high is None:
            cond = value > F.lit(low)
        else:
            cond = value.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def compare_label(diff: Column, above: str, below: str, equal: str) -> Column:
    """``above`` if diff > 0, ``below`` if < 0, else ``equal`` (NULL included)."""
    return F.when(diff > 0, F.lit(above)).when(diff < 0, F.lit(below)).otherwise(F.lit(equal))


def trend_label(diff: Column) -> Column:
    """Year-over-year change label: Increase, Decrease or No Change."""
    return compare_label(diff, "Increase", "Decrease", "No Change")
