"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so it is evaluated once. Use at most one per ``select``.

    Predicate pushdown inlines a derived column's expression at every reference in a filter. Such
    filters are not pushed below a generator, so a parse shared by several predicates runs once.
    """
    return F.explode(F.array(value))


def evaluate_all_once(*columns: Column) -> Column:
    """Like :func:`evaluate_once`, for several named columns."""
    return F.inline(F.array(F.struct(*columns)))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
