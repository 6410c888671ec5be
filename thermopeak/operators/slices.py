"""Split large groups of ordered rows into evenly sized slices, and distribute rows across tasks.

A small sample determines the slice boundaries and the number of tasks. It affects only load
balancing: every row is kept and assigned to exactly one slice.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.thermopeak.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 32_768

TASK_ROWS_SETTING = "spark.thermopeak.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Slices are hash-partitioned, so the load is balanced only with many more slices than tasks.
_SLICES_PER_TASK = 4
_SPARE_SLICES = 128
_SAMPLES_PER_SLICE = 16
# A row sampled this many times has enough duplicates to fill a significant part of a slice.
_HOT_ROW_MIN_SAMPLES = 4

# A row's global sort key: its group hash, followed by its ordering columns.
Position = tuple[int, ...]


@dataclass(frozen=True)
class SlicedRows:
    """Rows with a ``SLICE`` ID that increases in sort order, and a predicate for the split groups.

    The ID is null in unsplit groups. ``is_split`` is None if no group had to be split.
    ``size`` is the estimated row count.
    """

    rows: DataFrame
    is_split: Column | None
    size: int


@dataclass(frozen=True)
class SamplingSource:
    """Rows of a known ``size`` that are distributed like those to slice, but cheaper to sample."""

    rows: DataFrame
    size: int


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sampling_source: SamplingSource | None = None,
) -> SlicedRows:
    """Split groups larger than one slice, using a few boundaries per shuffle partition overall."""
    group_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    order_cols = to_long_columns(df, order_by)
    position = F.array(group_hash, *order_cols)

    sample, row_count = _sample_positions(df, position, sampling_source)
    df = _deduplicate_hot_rows(df, order_cols[-1], sample)
    boundaries = _choose_boundaries(sample)
    if not boundaries:
        return SlicedRows(
            df.withColumn(SLICE, F.lit(None).cast("int")), None, row_count
        )
    is_split = group_hash.isin(list({boundary[0] for boundary in boundaries}))
    return SlicedRows(
        _assign_slice_ids(df, F.when(is_split, position), boundaries),
        is_split,
        row_count,
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` so that each partition fits in memory.

    Spark sizes tasks by compressed bytes. Readings compress so well that each task would get many
    millions of rows, and every sort or hash table after the shuffle would spill.
    """
    if row_count <= _get_rows_per_task(df):
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(row_count / (_get_rows_per_task(df) * cores))
    return df.repartition(task_waves * cores, *keys)


def colocate_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a large table by an integer ID so that each task can deduplicate locally.

    Small tables and streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    sample, row_count = _sample_positions(df, F.array(id_col), None)
    if row_count <= _get_rows_per_task(df):
        return df
    return repartition_by_row_count(
        _deduplicate_hot_rows(df, F.col(id_col), sample), [id_col], row_count
    )


def to_long_columns(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    """Convert integer or timestamp columns to longs, preserving sort order."""
    types = dict(df.dtypes)
    return [
        F.unix_micros(name) if types[name] == "timestamp" else F.col(name).cast("long")
        for name in order_by
    ]


def _get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _sample_positions(
    df: DataFrame, position: Column, sampling_source: SamplingSource | None
) -> tuple[list[Position], int]:
    """Sample row positions and estimate the total row count in a single pass.

    If the row count is unknown, candidates are hashed into a fixed number of buckets and one is
    kept per bucket, which bounds the sample size for any input.
    """
    conf = df.sparkSession.conf
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_samples = _SAMPLES_PER_SLICE * (
        _SLICES_PER_TASK * num_partitions + _SPARE_SLICES
    )
    fraction = min(_SAMPLES_PER_SLICE / min_slice_rows, 1.0)
    if sampling_source and sampling_source.size <= min_slice_rows:
        return [], sampling_source.size
    if sampling_source:
        sampled = sampling_source.rows.sample(
            min(fraction, max_samples / sampling_source.size), seed=0
        ).select(position)
        return [tuple(pos) for (pos,) in sampled.collect()], sampling_source.size
    buckets = (
        df.sample(fraction, seed=0)
        .withColumn("_lot", F.xxhash64(F.monotonically_increasing_id()))
        .groupBy(F.pmod("_lot", max_samples))
        .agg(F.min_by(position, "_lot"), F.count("*"))
        .collect()
    )
    candidate_count = sum(count for *_, count in buckets)
    return [tuple(pos) for _, pos, _ in buckets], round(candidate_count / fraction)


def _deduplicate_hot_rows(
    df: DataFrame, id_col: Column, sample: list[Position]
) -> DataFrame:
    """Deduplicate heavily repeated rows before the shuffle, since no boundary can split them."""
    hot_ids = [
        position[-1]
        for position, count in Counter(sample).items()
        if count >= _HOT_ROW_MIN_SAMPLES
    ]
    if not hot_ids:
        return df
    is_hot = F.coalesce(id_col.isin(hot_ids), F.lit(False))
    return df.filter(~is_hot).union(df.filter(is_hot).distinct())


def _choose_boundaries(sample: list[Position]) -> list[Position]:
    """Choose evenly spaced boundaries within groups that contain at least one full slice."""
    boundaries = sorted(set(sample))[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    boundaries_per_group = Counter(boundary[0] for boundary in boundaries)
    return [
        boundary for boundary in boundaries if boundaries_per_group[boundary[0]] > 1
    ]


def _assign_slice_ids(
    df: DataFrame, position: Column, boundaries: list[Position]
) -> DataFrame:
    """Assign slice IDs by binary search, with one projection per level to stay within codegen."""
    depth = len(boundaries).bit_length()
    padded = boundaries + [boundaries[-1]] * (2**depth - 1 - len(boundaries))
    node = F.col(SLICE)
    df = df.withColumns({"_position": position, SLICE: F.lit(0)})
    for height in reversed(range(depth)):
        level_json = json.dumps(padded[2**height - 1 :: 2 ** (height + 1)])
        pivot = F.from_json(F.lit(level_json), "array<array<bigint>>")[node]
        df = df.withColumn(SLICE, 2 * node + (F.col("_position") >= pivot).cast("int"))
    return df.drop("_position")
