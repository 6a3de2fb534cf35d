"""Helpers that avoid rebuilding or re-evaluating expensive expressions, such as parsers."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` or its lambdas use it.

    Spark does no subexpression elimination inside lambdas. Aggregating an empty array binds the initial value
    to a lambda variable.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reuse it instead of recomputing it.

    Catalyst pushes a predicate below a projection by inlining the projected expression, but does not push it
    below a generator. Like any generator, this must be a top-level expression in a ``select``.
    """
    return F.explode(F.array(value))


def built_once(build: Callable[[], Column]) -> Callable[[], Column]:
    """Cache an expression that takes thousands of JVM calls to build, for the lifetime of the SparkContext."""
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))
