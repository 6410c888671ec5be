"""Mergeable aggregates, such as ``max`` and ``sum``, that can be reapplied to partial results."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column

Aggregate = Callable[[Column | str], Column]


def build_aggregations(agg_funcs: Mapping[str, Aggregate]) -> list[Column]:
    """Build one aggregate expression per column, aliased to the original column name."""
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
