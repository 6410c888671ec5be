"""Stateful jobs whose result for a row depends on all rows that arrived before it.

Spark's keyed state would route each key through a single task, and these jobs have a hot key or
only one key. Each micro-batch therefore uses the same distributed operators as a static table.
State is a set of *carried* rows that summarize earlier input and are prepended to the next batch.
They are stored in the checkpoint directory along with the last consumed arrival position.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.functions.times import MICROS_PER_MS
from thermopeak.operators.slices import to_long_columns
from thermopeak.sources.backlog import Backlog
from thermopeak.sources.schemas import ARRIVAL_ORDERS
from thermopeak.sources.tables import Log, Table
from thermopeak.streaming.runner import StreamConfig, run_batches

logger = logging.getLogger(__name__)

PublishFn = Callable[[int, DataFrame], None]


@dataclass(frozen=True)
class BatchStats:
    """Statistics on a step's input, computed in one pass so the step need not rescan it.

    Attributes:
        rows: the row count.
        now: the latest arrival time the job has reached.
        clock: the maximum ``record_ts``, or ``arrived_at`` for feeds without that column.
        span_ms: the difference between the minimum and maximum of that timestamp.
    """

    rows: int
    now: Column
    clock: Column
    span_ms: int


@dataclass(frozen=True)
class OrderedJob:
    """Definition of how an order-dependent job processes each micro-batch.

    Attributes:
        feed: the input table, which determines the arrival order.
        step: takes state rows and new rows, distinguished by the ``carried`` column, and returns
            the rows to publish and the next state. New rows are unordered and may include
            duplicates.
        publish: writes a batch's results under its batch ID. The last batch may be replayed.
        prepare: preprocessing applied once to new rows, since a step reads them several times.
    """

    feed: str
    step: Callable[[DataFrame, BatchStats], tuple[DataFrame, DataFrame]]
    publish: PublishFn
    prepare: Callable[[DataFrame], DataFrame] | None = None


def quarantine_late_rows(late_df: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Append late rows to the ``behind`` quarantine log and emit a warning."""
    quarantine_log = Log(late_df.sparkSession, f"{checkpoint}/behind")
    quarantine_log.append(batch_id, late_df)
    logger.warning(
        "Set late rows of batch %d aside in %s", batch_id, quarantine_log.path
    )


class _OrderedBatchProcessor:
    """A ``foreachBatch`` handler that passes each input row to the job in only one batch.

    Rows are buffered while an earlier row remains in the backlog. The latest ``disorder_ms`` of
    arrivals are also buffered to allow for files that have not landed yet. Rows at or before the
    consumed position are usually redeliveries, but are quarantined in case they are not.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: OrderedJob,
        source: str,
        checkpoint: str,
        disorder_ms: int,
    ):
        self._job, self._checkpoint = job, checkpoint
        self._order: Sequence[str] = ARRIVAL_ORDERS[job.feed]
        self._backlog = Backlog(spark, source, job.feed, checkpoint)
        self._memory = Table(spark, f"{checkpoint}/carried")
        self._disorder_us = disorder_ms * MICROS_PER_MS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._memory.includes(batch_id):
            return
        batch = (self._job.prepare(batch) if self._job.prepare else batch).persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        df = batch.withColumn("carried", F.lit(False))
        consumed_position = []
        if self._memory.latest() is not None:
            df = df.unionByName(self._memory.read(), allowMissingColumns=True)
            consumed_position = self._memory.note()

        position = F.array(*to_long_columns(batch, self._order))
        is_carried = F.col("carried")
        is_new = (
            position > F.lit(consumed_position) if consumed_position else F.lit(True)
        )
        is_due = self._is_due(df.filter(~is_carried), batch_id)
        is_step_input = is_carried | (is_new & is_due)
        time_us = F.unix_micros(
            "record_ts" if "record_ts" in df.columns else "arrived_at"
        )
        late_count, row_count, max_position, min_time_us, max_time_us = df.agg(
            F.count_if(~is_carried & ~is_new),
            F.count_if(is_step_input),
            F.max(F.when(~is_carried & is_step_input, position)),
            F.min(F.when(is_step_input, time_us)),
            F.max(F.when(is_step_input, time_us)),
        ).first()
        if late_count:
            quarantine_late_rows(batch.filter(~is_new), self._checkpoint, batch_id)

        end_position = max_position or consumed_position
        span_ms = ((max_time_us or 0) - (min_time_us or 0)) // MICROS_PER_MS
        now = _timestamp_literal(end_position[0] if end_position else None)
        stats = BatchStats(row_count, now, _timestamp_literal(max_time_us), span_ms)
        results, carried_df = self._job.step(df.filter(is_step_input), stats)
        self._job.publish(batch_id, results)

        buffered_df = df.filter(~is_carried & is_new & ~is_due).select(
            *batch.columns, "carried"
        )
        state_df = carried_df.withColumn("carried", F.lit(True)).unionByName(
            buffered_df, True
        )
        self._memory.replace(state_df, number=batch_id, note=end_position)

    def _is_due(self, pending_df: DataFrame, batch_id: int) -> Column:
        arrival_us = F.unix_micros("arrived_at")
        cutoffs = [self._backlog.earliest_arrival(batch_id)]
        if self._disorder_us:
            cutoffs.append(
                pending_df.agg(F.max(arrival_us) - self._disorder_us).first()[0]
            )
        valid_cutoffs = [cutoff for cutoff in cutoffs if cutoff is not None]
        return arrival_us < min(valid_cutoffs) if valid_cutoffs else F.lit(True)


def _timestamp_literal(epoch_us: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_us).cast("long"))


def run_in_order(
    stream: DataFrame,
    job: OrderedJob,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig,
) -> StreamingQuery:
    """Run an ordered job on a stream of the files under ``source``, writing to ``output``."""
    processor = _OrderedBatchProcessor(
        stream.sparkSession, job, source, checkpoint, pace.disorder_ms
    )
    return run_batches(stream, processor, output, checkpoint, pace)
