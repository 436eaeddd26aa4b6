"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse ``expr`` instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression. It does not push
    one below a generator, and exploding a single-element array is the cheapest generator.
    """
    return explode(array(expr))


def let_bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` uses it."""
    return transform(array(expr), func)[0]
