"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Force ``expr`` to be evaluated once per row, on the executors, at this point in the plan.

    The optimizer inlines a column's definition into every pushed-down predicate, and evaluates
    projections over small local relations itself, before constant folding. Wrapping the
    expression in a generator prevents both, even though it always yields one row.
    """
    return explode(array(expr))
