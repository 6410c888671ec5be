"""An append log indexed by arrival time, used for example to deduplicate messages and records."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermopeak.functions.times import HOUR_MS, window_start
from thermopeak.sources.tables import Log, Table

Ranges = Sequence[tuple[int, int]]

MAX_RANGES = 8
MAX_RECENT_RANGES = 64

_INDEX_SCHEMA = "number BIGINT, first BIGINT, last BIGINT"


def compute_arrival_ranges(rows: DataFrame) -> Ranges:
    """Return up to ``MAX_RANGES`` inclusive epoch-microsecond ranges covering every ``arrived_at``.

    Arrivals are aggregated in Spark to one row per hour, then split at the largest gaps.
    """
    arrival_us = F.unix_micros("arrived_at")
    window_spec = Window.orderBy("first")
    hourly_groups = rows.groupBy(window_start("arrived_at", HOUR_MS))
    starts = sorted(
        hourly_groups.agg(
            F.min(arrival_us).alias("first"), F.max(arrival_us).alias("last")
        )
        .coalesce(1)
        .select(
            "first",
            F.lag("last").over(window_spec).alias("previous"),
            F.max("last").over(Window.partitionBy()).alias("end"),
        )
        .orderBy((F.col("first") - F.col("previous")).desc_nulls_first(), "first")
        .take(MAX_RANGES)
    )
    ends = [start.previous for start in starts[1:]] + [
        start.end for start in starts[-1:]
    ]
    return [(start.first, end) for start, end in zip(starts, ends)]


def _overlaps(first: Column, last: Column, ranges: Sequence[tuple]) -> Column:
    conditions = ((first <= end) & (last >= start) for start, end in ranges)
    return functools.reduce(operator.or_, conditions, F.lit(False))


class ArrivalLog(Log):
    """An append log that tracks each commit's arrival time ranges to skip commits on read.

    Commits are numbered consecutively. Each commit's metadata (its note) lists the ranges of recent
    commits. Older ranges move to an index table, which is queried only for times it may cover. An
    append therefore reads a single note, regardless of the number of commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._index = Table(spark, f"{self.path}/_index", _INDEX_SCHEMA)

    def add(
        self,
        number: int,
        rows: DataFrame,
        once_per: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``rows`` as commit ``number``, skipping any ``once_per`` keys already stored.

        Duplicates share an arrival time, so a batch is compared only with stored rows in its time
        ranges. This is exact for any delivery order, and needs no watermark or state store.
        """
        if self.has(number):
            return
        ranges = compute_arrival_ranges(rows)
        columns = rows.columns
        note = (
            self._shortened(number - 1)
            if number
            else {"recent": [], "indexed_until": None}
        )
        if once_per:
            rows = rows.distinct()
            if overlapping_commits := self._covering(ranges, note):
                existing_rows = self._within(overlapping_commits, ranges)
                rows = rows.join(existing_rows, list(once_per), "left_anti").select(
                    columns
                )
        recent_ranges = note["recent"] + [[number, *bounds] for bounds in ranges]
        self.append(number, rows, partition_by, note=note | {"recent": recent_ranges})

    def around(self, number: int, margin_us: int) -> DataFrame:
        """Read rows that arrived in commit ``number``'s time ranges, padded by ``margin_us``."""
        note = self.note(number)
        commit_ranges = [
            (first, last) for commit, first, last in note["recent"] if commit == number
        ]
        ranges = [
            (first - margin_us, last + margin_us) for first, last in commit_ranges
        ]
        return self._within(self._covering(ranges, note) or [number], ranges)

    def _shortened(self, number: int) -> dict:
        """Return a commit's note, flushing its ranges to the index at ``MAX_RECENT_RANGES``."""
        note = self.note(number)
        if len(note["recent"]) < MAX_RECENT_RANGES:
            return note
        entries = self._spark.createDataFrame(note["recent"], _INDEX_SCHEMA).coalesce(1)
        self._index.merge(number, entries, ["number", "first"], {"last": F.max})
        ends = [note["indexed_until"], *(last for _, _, last in note["recent"])]
        return {
            "recent": [],
            "indexed_until": max(end for end in ends if end is not None),
        }

    def _covering(self, ranges: Ranges, note: dict) -> list[int]:
        commit_numbers = {
            number
            for number, first, last in note["recent"]
            if any(first <= end and last >= start for start, end in ranges)
        }
        indexed_until = note["indexed_until"]
        if indexed_until is not None and any(
            start <= indexed_until for start, _ in ranges
        ):
            entries = self._index.read().filter(
                _overlaps(F.col("first"), F.col("last"), ranges)
            )
            commit_numbers.update(
                number for (number,) in entries.select("number").distinct().collect()
            )
        return sorted(filter(self.has, commit_numbers))

    def _within(self, commit_numbers: Sequence[int], ranges: Ranges) -> DataFrame:
        arrival = F.col("arrived_at")
        timestamp_ranges = [
            [F.timestamp_micros(F.lit(bound)) for bound in bounds] for bounds in ranges
        ]
        return self.read(commit_numbers).filter(
            _overlaps(arrival, arrival, timestamp_ranges)
        )
