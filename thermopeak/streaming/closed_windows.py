"""Jobs that window the queue by stored arrival time and publish each window once, when complete.

A watermark would close a window as soon as any later row is read, even if files with earlier rows
are still pending, and would then silently drop those rows. Here a window closes only when the
backlog has no more rows for it. Open windows' aggregates are stored in the checkpoint directory.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.functions.folds import Aggregate, build_aggregations
from thermopeak.functions.times import MICROS_PER_MS, window_start
from thermopeak.sources.backlog import Backlog
from thermopeak.sources.tables import Log, Table
from thermopeak.streaming.in_order import quarantine_late_rows
from thermopeak.streaming.runner import StreamConfig, run_batches

_MIN_EPOCH_MS = -(2**62)


@dataclass(frozen=True)
class WindowJob:
    """Configuration of a windowed aggregation and its output.

    Attributes:
        size_ms: the window duration.
        keys: the grouping keys within a window.
        folds: the aggregates for each group. They must be unaffected by duplicate readings.
        finish: transforms the aggregated groups into results with a ``window_start_ms`` column.
        looks_back: the number of preceding windows that a result depends on.
        partition_by: the output partition columns.
    """

    size_ms: int
    keys: Sequence[str]
    folds: Mapping[str, Aggregate]
    finish: Callable[[DataFrame], DataFrame]
    looks_back: int = 0
    partition_by: Sequence[str] = ()


class _ClosedWindowProcessor:
    """A ``foreachBatch`` handler. Batch n writes commit 2n; a flush after it writes 2n + 1."""

    def __init__(
        self,
        spark: SparkSession,
        job: WindowJob,
        source: str,
        output: str,
        checkpoint: str,
        pace: StreamConfig,
    ):
        self._job = job
        self._checkpoint = checkpoint
        self._disorder_ms = pace.disorder_ms
        self._backlog = Backlog(spark, source, "queue_messages", checkpoint)
        self._results = Log(spark, output)
        self._memory = Table(spark, f"{checkpoint}/open")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._memory.includes(2 * batch_id):
            return
        if self._results.has(2 * batch_id - 1):
            self.close_last()
        closed_ms, latest_ms = self._progress()
        start = window_start("arrived_at", self._job.size_ms)
        df = batch.select("*", start, (start < closed_ms).alias("late"))
        if self._memory.latest() is not None:
            df = df.unionByName(self._memory.read(), allowMissingColumns=True)
        groups = df.groupBy("window_start_ms", "late", *self._job.keys)
        agg_df = groups.agg(
            *build_aggregations({"arrived_at": F.max, **self._job.folds})
        ).persist()
        try:
            summary = agg_df.agg(F.max("late"), F.max(F.unix_millis("arrived_at")))
            has_late_rows, max_arrival_ms = summary.first()
            if has_late_rows:
                quarantine_late_rows(
                    batch.filter(start < closed_ms), self._checkpoint, batch_id
                )
            latest_ms = (
                latest_ms if max_arrival_ms is None else max(latest_ms, max_arrival_ms)
            )
            cutoff_ms = self._complete_until(latest_ms - self._disorder_ms, batch_id)
            self._publish(2 * batch_id, agg_df.filter("NOT late"), cutoff_ms, latest_ms)
        finally:
            agg_df.unpersist()

    def close_last(self) -> None:
        """Flush the open windows, or resume an interrupted flush."""
        last_commit = self._memory.latest()
        if last_commit is None or last_commit % 2:
            return
        _, latest_ms = self._progress()
        if self._results.has(last_commit + 1):
            cutoff_ms = self._results.note(last_commit + 1)
        else:
            cutoff_ms = self._complete_until(
                latest_ms + self._job.size_ms, last_commit // 2
            )
        self._publish(last_commit + 1, self._memory.read(), cutoff_ms, latest_ms)

    def _progress(self) -> list[int]:
        """Return the start of the first open window and the latest arrival time seen."""
        return (
            [_MIN_EPOCH_MS] * 2
            if self._memory.latest() is None
            else self._memory.note()
        )

    def _complete_until(self, time_ms: int, batch_id: int) -> int:
        if (
            earliest_pending_us := self._backlog.earliest_arrival(batch_id)
        ) is not None:
            time_ms = min(time_ms, earliest_pending_us // MICROS_PER_MS)
        return time_ms - time_ms % self._job.size_ms

    def _publish(
        self, number: int, agg_df: DataFrame, cutoff_ms: int, latest_ms: int
    ) -> None:
        job, start, (closed_ms, _) = (
            self._job,
            F.col("window_start_ms"),
            self._progress(),
        )
        cutoff_ms = max(cutoff_ms, closed_ms)
        results = job.finish(agg_df).filter((start >= closed_ms) & (start < cutoff_ms))
        self._results.append(number, results, job.partition_by, note=cutoff_ms)
        state_df = agg_df.filter(start >= cutoff_ms - job.looks_back * job.size_ms)
        self._memory.replace(state_df, number=number, note=[cutoff_ms, latest_ms])


def run_closed_windows(
    readings: DataFrame,
    job: WindowJob,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig,
    close_last_window: bool,
) -> StreamingQuery:
    """Run a window job on a stream of the queue readings under ``source``.

    The latest window stays open for the next run unless ``close_last_window`` is set. Late
    readings for a closed window are reported and quarantined in the checkpoint's ``behind`` log.
    """
    if close_last_window and pace.every:
        raise ValueError("A job that keeps running has no last window to close.")
    processor = _ClosedWindowProcessor(
        readings.sparkSession, job, source, output, checkpoint, pace
    )
    query = run_batches(readings, processor, output, checkpoint, pace)
    if close_last_window:
        processor.close_last()
    return query
