"""Merge nearby time intervals into episodes or sessions (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopeak.functions.folds import Aggregate, build_aggregations
from thermopeak.functions.times import floor_to

_STEPS_PER_BLOCK = 4_096
_BOUND_AGGREGATES = {"start": F.min, "end": F.max}


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, /, **folds: Aggregate
) -> DataFrame:
    """Merge each key's consecutive intervals that are at most ``max_gap`` apart.

    Intervals are defined by the integer columns ``start`` and ``end``; ``folds`` maps other columns
    to aggregate functions. A key's intervals must not overlap, and only a few may start within one
    ``max_gap`` (use ``merge_events`` for denser data). Intervals are merged within fixed blocks
    first, and only those at block boundaries are merged across blocks, so no task sorts a hot key's
    entire history.
    """
    start, end = F.col("start"), F.col("end")
    block_length = max(max_gap, 1) * _STEPS_PER_BLOCK
    block_start = floor_to(start, block_length)
    merged_by_block = _merge_within_partition(
        intervals, keys, block_start, max_gap, folds
    )
    is_interior = (start - max_gap > block_start) & (
        end + max_gap < block_start + block_length
    )
    return _merge_within_partition(
        merged_by_block, keys, F.when(is_interior, start), max_gap, folds
    )


def merge_events(
    events: DataFrame, keys: Sequence[str], max_gap: int, /, **folds: Aggregate
) -> DataFrame:
    """Apply ``merge_intervals`` to events of any density.

    Events that start in the same bucket of length ``max_gap`` always merge, so partial aggregation
    reduces them before the shuffle.
    """
    buckets = events.groupBy(*keys, floor_to(F.col("start"), max_gap).alias("_stretch"))
    return merge_intervals(
        buckets.agg(*build_aggregations(_BOUND_AGGREGATES | folds)),
        keys,
        max_gap,
        **folds,
    )


def _merge_within_partition(
    intervals: DataFrame,
    keys: Sequence[str],
    partition_key: Column,
    max_gap: int,
    folds: dict[str, Aggregate],
) -> DataFrame:
    window_spec = Window.partitionBy(*keys, "_part").orderBy("start")
    exceeds_gap = F.col("start") - F.lag("end").over(window_spec) > max_gap
    return (
        intervals.withColumn("_part", partition_key)
        .withColumn("_apart", exceeds_gap)
        .withColumn("_island", F.count_if("_apart").over(window_spec))
        .groupBy(*keys, "_part", "_island")
        .agg(*build_aggregations(_BOUND_AGGREGATES | folds))
        .drop("_part", "_island")
    )
