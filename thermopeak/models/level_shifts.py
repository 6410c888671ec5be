"""Detect level shifts in each publisher's window maxima using binary segmentation.

A segment is split at the point with the highest gain (reduction in the sum of squared deviations),
and both sides are split recursively until no gain exceeds the threshold. A series has one row per
window regardless of message volume, so it normally fits in a single task. Oversized segments are
first split in distributed passes until they fit. Both paths choose identical split points.
"""

import functools
import sys
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.operators.ordered import SUM, row_number, scan, agg_cumulative
from thermopeak.session import materialize

# This is the only module that runs in Python workers. Pickle it by value so that executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_SCHEMA = (
    "publisher_id BIGINT, first_window_ms BIGINT, last_window_ms BIGINT, window_count BIGINT, "
    "mean_max DOUBLE"
)

_SEGMENT_KEYS = ["publisher_id", "segment"]


@dataclass(frozen=True)
class SplitCriteria:
    """A split requires at least ``min_windows`` on each side and a gain above ``min_saving``."""

    min_windows: int = 6
    min_saving: int = 200

    def best(
        self, counts: np.ndarray, sums: np.ndarray, size: int, total: int
    ) -> int | None:
        """Return the index of the best split (the first on a tie), or None if none qualifies.

        ``counts`` and ``sums`` describe the left side of each candidate. Floats are only used to
        prefilter candidates; ties and the threshold are evaluated with exact arithmetic.
        """
        valid_indices = np.flatnonzero(
            np.minimum(counts, size - counts) >= self.min_windows
        )
        left_counts = counts[valid_indices]
        contrast = sums[valid_indices] * size - left_counts * total
        gains = (
            contrast.astype(float) ** 2 / (left_counts * (size - left_counts)) / size
        )
        cutoff = gains.max(initial=self.min_saving) * (1 - 1e-9)
        best_index = None
        best_gain = Fraction(self.min_saving)
        for index in np.flatnonzero(gains >= cutoff):
            count = int(left_counts[index])
            gain = Fraction(int(contrast[index]) ** 2, size * count * (size - count))
            if gain > best_gain:
                best_index = int(valid_indices[index])
                best_gain = gain
        return best_index

    def bounds(self, prefix_sums: np.ndarray) -> np.ndarray:
        """Return the final segment boundaries, given a series' prefix sums starting at 0."""
        boundaries = [0, len(prefix_sums) - 1]
        pending_spans = [(0, len(prefix_sums) - 1)]
        while pending_spans:
            low, high = pending_spans.pop()
            sums = prefix_sums[low : high + 1] - prefix_sums[low]
            split = self.best(np.arange(len(sums)), sums, high - low, int(sums[-1]))
            if split is not None:
                boundaries.append(low + split)
                pending_spans += [(low, low + split), (low + split, high)]
        return np.sort(boundaries)


def find_steady_segments(
    maxima: DataFrame,
    criteria: SplitCriteria = SplitCriteria(),
    task_windows: int = 500_000,
) -> DataFrame:
    """Return one row per publisher and segment, using at most ``task_windows`` maxima per task."""
    results = []
    pending = maxima.withColumn("segment", F.lit(np.iinfo(np.int64).min))
    while True:
        pending = materialize(pending)
        segment_stats = pending.groupBy(*_SEGMENT_KEYS).agg(
            F.min("window_start_ms").alias("first_window_ms"),
            F.max("window_start_ms").alias("last_window_ms"),
            F.count("*").alias("window_count"),
            F.sum("max_reading").alias("total"),
        )
        oversized = segment_stats.filter(F.col("window_count") > task_windows)
        if oversized.isEmpty():
            return functools.reduce(
                DataFrame.unionByName,
                results,
                _split_segments_locally(pending, criteria),
            )

        splits = materialize(
            _find_best_splits(
                pending.join(oversized, _SEGMENT_KEYS), criteria, task_windows
            )
        )
        mean = F.col("total") / F.col("window_count")
        steady = oversized.join(splits, _SEGMENT_KEYS, "left_anti").withColumn(
            "mean_max", mean
        )
        results.append(steady.drop("segment", "total"))
        results.append(
            _split_segments_locally(
                pending.join(oversized, _SEGMENT_KEYS, "left_anti"), criteria
            )
        )
        right_segment_id = F.when(
            F.col("window_start_ms") > F.col("cut_after"), F.col("cut_after")
        )
        subsegments = pending.join(splits, _SEGMENT_KEYS).withColumn(
            "segment", F.coalesce(right_segment_id, "segment")
        )
        pending = subsegments.drop("cut_after")


def _split_segments_locally(maxima: DataFrame, criteria: SplitCriteria) -> DataFrame:
    """Run binary segmentation to completion on each segment within a single task."""

    def segment_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("window_start_ms")
        starts = series["window_start_ms"].to_numpy()
        prefix_sums = np.append(
            0, np.cumsum(series["max_reading"].to_numpy(), dtype=np.int64)
        )
        bounds = criteria.bounds(prefix_sums)
        return pa.table(
            {
                "publisher_id": series["publisher_id"][: len(bounds) - 1],
                "first_window_ms": starts[bounds[:-1]],
                "last_window_ms": starts[bounds[1:] - 1],
                "window_count": np.diff(bounds),
                "mean_max": np.diff(prefix_sums[bounds]) / np.diff(bounds),
            }
        )

    return maxima.groupBy(*_SEGMENT_KEYS).applyInArrow(segment_series, SEGMENT_SCHEMA)


def _find_best_splits(
    series: DataFrame, criteria: SplitCriteria, task_windows: int
) -> DataFrame:
    """Find the window after which to split each segment, reducing per block, then per segment."""

    def select_best_split(splits: pa.Table) -> pa.Table:
        splits = splits.sort_by("left_count")
        counts = splits["left_count"].to_numpy()
        sums = splits["left_sum"].to_numpy()
        best_index = criteria.best(
            counts, sums, splits["window_count"][0].as_py(), splits["total"][0].as_py()
        )
        return splits.slice(0, 0) if best_index is None else splits.slice(best_index, 1)

    candidates = scan(
        series,
        _SEGMENT_KEYS,
        ["window_start_ms"],
        left_count=row_number(),
        left_sum=agg_cumulative(SUM, "max_reading"),
    ).withColumn("block", F.floor(F.col("left_count") / task_windows))
    for keys in ([*_SEGMENT_KEYS, "block"], _SEGMENT_KEYS):
        candidates = candidates.groupBy(*keys).applyInArrow(
            select_best_split, candidates.schema
        )
    return candidates.select(
        *_SEGMENT_KEYS, F.col("window_start_ms").alias("cut_after")
    )
