"""Detect topic readings that arrived too late for their window.

A topic's stream time is the maximum ``record_ts`` among the readings that have arrived so far. A
reading is late if, on arrival, stream time has already reached its window end plus the allowed
lateness. Unlike a watermark, stream time is updated on every record, so the result does not depend
on how the input was split into batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopeak.functions.times import SECOND_MS, floor_to, window_start
from thermopeak.operators.joins import join_dimension, broadcast_if_small
from thermopeak.operators.ordered import MIN, agg_reverse_cumulative, scan
from thermopeak.operators.repeats import count_distinct_ids
from thermopeak.session import materialize
from thermopeak.sources.schemas import RECORD_IDENTITY, RECORD_ORDER

# Maximum number of deadlines (about 100 bytes each) to compute in a single task and broadcast.
MAX_BROADCAST_DEADLINES = 500_000


def flag_late_readings(
    readings: DataFrame,
    size_ms: int,
    input_stats: tuple[int, int] | None = None,
    /,
    **lateness_ms: int,
) -> DataFrame:
    """Add one Boolean column per allowed lateness, indicating whether the reading arrived late.

    To avoid a global sort, this finds each window's deadline (the first arrival that advanced stream
    time enough to close it) and joins that small table back. The optional ``input_stats``, a tuple
    of row count and time span in milliseconds, may avoid having to measure that table's size.
    """
    windowed = readings.withColumn(
        "_window_end", window_start("record_ts", size_ms) + size_ms
    )
    first_arrivals = _find_first_arrivals(readings, size_ms, lateness_ms)
    if (
        input_stats
        and _estimate_max_deadlines(*input_stats, size_ms, lateness_ms)
        <= MAX_BROADCAST_DEADLINES
    ):
        window_spec = Window.orderBy(F.desc("_window_end"))
        deadline_exprs = (
            F.min(f"_{name}").over(window_spec).alias(name) for name in lateness_ms
        )
        deadlines = _find_closing_arrivals(
            first_arrivals.coalesce(1), lateness_ms
        ).select("_window_end", *deadline_exprs)
        with_deadlines = windowed.join(F.broadcast(deadlines), "_window_end", "left")
    else:
        deadline_exprs = {
            name: agg_reverse_cumulative(MIN, f"_{name}") for name in lateness_ms
        }
        closing_arrivals = materialize(
            _find_closing_arrivals(first_arrivals, lateness_ms)
        )
        deadlines = scan(
            closing_arrivals, [], ["_window_end"], **deadline_exprs
        ).select("_window_end", *lateness_ms)
        with_deadlines = join_dimension(
            windowed, materialize(deadlines), "_window_end", "left"
        )
    arrival = F.struct(*RECORD_ORDER)
    return with_deadlines.select(
        *readings.columns,
        *(
            F.coalesce(arrival > F.col(name), F.lit(False)).alias(name)
            for name in lateness_ms
        ),
    )


def _estimate_max_deadlines(
    row_count: int, span_ms: int, size_ms: int, lateness_ms: dict[str, int]
) -> int:
    return min(
        row_count * (1 + len(lateness_ms)),
        (span_ms + max(lateness_ms.values())) // size_ms + 3,
    )


def _find_first_arrivals(
    readings: DataFrame, size_ms: int, lateness_ms: dict[str, int]
) -> DataFrame:
    """Return the first ``arrival`` for each distinct combination of window ``ends``.

    ``ends`` holds a reading's own window end, then the latest end it closes per allowed lateness.
    """
    event_time_ms = F.unix_millis("record_ts")
    window_ends = [floor_to(event_time_ms, size_ms) + size_ms]
    window_ends += [
        floor_to(event_time_ms - delay_ms, size_ms) for delay_ms in lateness_ms.values()
    ]
    end_cols = [f"_end_{index}" for index in range(len(window_ends))]
    return (
        readings.groupBy(*(end.alias(name) for end, name in zip(window_ends, end_cols)))
        .agg(F.min(F.struct(*RECORD_ORDER)).alias("arrival"))
        .select("arrival", F.array(*end_cols).alias("ends"))
    )


def _find_closing_arrivals(
    first_arrivals: DataFrame, lateness_ms: dict[str, int]
) -> DataFrame:
    """For each allowed lateness, find the first arrival that closes windows exactly up to each end."""
    return (
        first_arrivals.select(
            "arrival", F.posexplode("ends").alias("wait_no", "_window_end")
        )
        .groupBy("_window_end")
        .agg(
            *(
                F.min(F.when(F.col("wait_no") == index, F.col("arrival"))).alias(
                    f"_{name}"
                )
                for index, name in enumerate(lateness_ms, start=1)
            )
        )
    )


def is_past_deadline(stream_time: Column, size_ms: int, lateness_ms: int) -> Column:
    """Check whether a reading for this row's window would be late at the timestamp ``stream_time``."""
    return (
        F.unix_millis(stream_time)
        >= window_start("record_ts", size_ms) + size_ms + lateness_ms
    )


def find_expired_readings(
    readings: DataFrame, size_ms: int, retention_ms: int
) -> DataFrame:
    """Return readings dropped as late, flagging those that would have raised their window's maximum."""
    projected = readings.select(*RECORD_ORDER, "record_ts", "reading")
    flagged = flag_late_readings(projected, size_ms, expired=retention_ms).select(
        "partition_id",
        "record_offset",
        window_start("record_ts", size_ms),
        "reading",
        "expired",
    )
    retained = flagged.filter(~F.col("expired"))
    retained_maxima = retained.groupBy("window_start_ms").agg(
        F.max("reading").alias("kept_max")
    )
    would_raise_max = F.coalesce(F.col("kept_max") < F.col("reading"), F.lit(True))
    return (
        flagged.filter("expired")
        .distinct()
        .join(broadcast_if_small(retained_maxima), "window_start_ms", "left")
        .select(
            "partition_id",
            "record_offset",
            "window_start_ms",
            "reading",
            "kept_max",
            would_raise_max.alias("would_raise"),
        )
    )


def compute_retention_losses(
    readings: DataFrame, size_ms: int, retentions_seconds: Sequence[int]
) -> DataFrame:
    """For each retention period, count readings kept or dropped and window maxima lost or lowered."""
    flags = {f"dropped_{seconds}": seconds for seconds in retentions_seconds}
    lateness_ms = {flag: seconds * SECOND_MS for flag, seconds in flags.items()}
    flagged = flag_late_readings(readings, size_ms, **lateness_ms)
    windowed = flagged.select("*", window_start("record_ts", size_ms))
    window_stats = (
        count_distinct_ids(
            windowed, ["window_start_ms", *flags], RECORD_IDENTITY, reading=F.max
        )
        .groupBy("window_start_ms")
        .agg(
            F.sum("count").alias("readings"),
            F.max("reading").alias("max_reading"),
            *(
                F.sum(F.col("count") * F.col(flag).cast("int")).alias(flag)
                for flag in flags
            ),
            *(
                F.max(F.when(~F.col(flag), F.col("reading"))).alias(f"max_{flag}")
                for flag in flags
            ),
        )
    )

    def build_loss_metrics(flag: str, seconds: int) -> Column:
        dropped_count = F.col(flag)
        retained_max = F.col(f"max_{flag}")
        return F.struct(
            F.lit(seconds).alias("retention_seconds"),
            F.coalesce(F.sum(F.col("readings") - dropped_count), F.lit(0)).alias(
                "kept"
            ),
            F.coalesce(F.sum(dropped_count), F.lit(0)).alias("dropped"),
            F.count_if(retained_max.isNull()).alias("windows_lost"),
            F.count_if(retained_max < F.col("max_reading")).alias("windows_lowered"),
        )

    totals = window_stats.agg(
        F.array(*(build_loss_metrics(*item) for item in flags.items())).alias("losses")
    )
    return totals.select(F.inline("losses"))
