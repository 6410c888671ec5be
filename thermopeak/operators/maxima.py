"""Windowed maximum aggregations.

All except the changelog use partial aggregation, so a hot window or key contributes only one row
per task to the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.times import (
    SECOND_MS,
    epoch_day,
    floor_to,
    utc_day,
    window_start,
)
from thermopeak.operators.ordered import MAX, SUM, scan, agg_cumulative
from thermopeak.operators.repeats import count_distinct_ids
from thermopeak.operators.slices import SamplingSource
from thermopeak.sources.schemas import MESSAGE_ORDER, RECORD_ORDER


def window_max(
    readings: DataFrame,
    keys: Sequence[str] = (),
    size_ms: int = WINDOW_MS,
    time: str = "arrived_at",
) -> DataFrame:
    """Compute ``max_reading`` per key and tumbling window. Empty windows produce no rows."""
    grouped = readings.groupBy(*keys, window_start(time, size_ms))
    return grouped.agg(F.max("reading").alias("max_reading"))


def with_window_end(windows: DataFrame, size_ms: int) -> DataFrame:
    """Add ``window_end_ms``, which is null on 64-bit overflow."""
    return windows.withColumn(
        "window_end_ms", F.try_add("window_start_ms", F.lit(size_ms))
    )


def with_lag_lead(
    windows: DataFrame,
    keys: Sequence[str],
    max_gap_ms: int,
    /,
    **lag_lead_exprs: Column,
) -> DataFrame:
    """Add ``lag`` or ``lead`` columns over each key's windows.

    Values more than ``max_gap_ms`` away may be null. Each day is sorted separately, with an overlap
    copied from adjacent days, which limits each window partition to about one day of one key.
    """
    start = F.col("window_start_ms")
    days = F.sequence(epoch_day(start - max_gap_ms), epoch_day(start + max_gap_ms))
    window_spec = Window.partitionBy(*keys, "_day").orderBy(start)
    return (
        windows.withColumn("_day", F.explode(days))
        .withColumns(
            {name: column.over(window_spec) for name, column in lag_lead_exprs.items()}
        )
        .filter(F.col("_day") == epoch_day(start))
        .drop("_day")
    )


def compute_sliding_window_max(
    readings: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SECOND_MS
) -> DataFrame:
    """Compute ``max_reading`` and the ``readings`` count per sliding window of queue readings.

    Readings are pre-aggregated into non-overlapping panes, so only the panes are exploded into the
    windows that contain them.
    """
    if slide_ms > size_ms:
        raise ValueError(
            "Windows that slide by more than their size would skip readings."
        )
    pane_start = window_start("arrived_at", math.gcd(size_ms, slide_ms))
    panes = count_distinct_ids(
        readings.withColumn("pane", pane_start), ["pane"], ["message_id"], reading=F.max
    )
    first_start = floor_to(F.col("pane") - size_ms, slide_ms) + slide_ms
    window_starts = F.sequence(first_start, F.col("pane"), F.lit(slide_ms).cast("long"))
    return (
        panes.withColumn("window_start_ms", F.explode(window_starts))
        .groupBy("window_start_ms")
        .agg(F.max("reading").alias("max_reading"), F.sum("count").alias("readings"))
    )


def compute_window_max_from_origin(
    readings: DataFrame, origin_ms: Column, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute ``max_reading`` per window, numbering windows from ``origin_ms`` instead of the epoch."""
    origin = F.col("origin_ms")
    elapsed_ms = floor_to(F.unix_millis("arrived_at") - origin, size_ms)
    return (
        readings.withColumn("origin_ms", origin_ms)
        .groupBy(
            (elapsed_ms / size_ms).cast("long").alias("window_no"),
            (origin + elapsed_ms).alias("window_start_ms"),
        )
        .agg(F.max("reading").alias("max_reading"))
    )


def max_candidate_struct() -> Column:
    """Build a struct that sorts topic readings by value, then arrival, and carries the payload text.

    The largest struct is the window's maximum. Comparing the text instead would rank 9 above 23.
    """
    return F.struct("reading", *RECORD_ORDER, "payload_text")


def unpack_max_struct(df: DataFrame) -> DataFrame:
    """Replace the ``winner`` struct with ``max_reading`` and ``max_text`` columns."""
    return df.withColumns(
        {
            "max_reading": F.col("winner.reading"),
            "max_text": F.col("winner.payload_text"),
        }
    ).drop("winner")


def keyed_window_max(readings: DataFrame, size_ms: int) -> DataFrame:
    """Compute ``max_reading`` and its original payload text per sensor and ``record_ts`` window."""
    grouped = readings.groupBy("sensor_key", window_start("record_ts", size_ms))
    return unpack_max_struct(grouped.agg(F.max(max_candidate_struct()).alias("winner")))


def max_changelog(
    readings: DataFrame,
    size_ms: int,
    weight: Column | int = 1,
    sampling_source: SamplingSource | None = None,
) -> DataFrame:
    """Add the running maximum per sensor and window to each topic reading, in arrival order.

    Adds ``window_start_ms``, ``max_reading``, ``max_text`` and ``update_no``, a 1-based running count
    of the window's readings. If a row represents several readings, pass that count as ``weight``.
    """
    start = window_start("record_ts", size_ms)
    updates = scan(
        readings.select("*", start),
        ["window_start_ms", "sensor_key"],
        RECORD_ORDER,
        sampling_source
        and SamplingSource(
            sampling_source.rows.select("*", start), sampling_source.size
        ),
        winner=agg_cumulative(MAX, max_candidate_struct()),
        update_no=agg_cumulative(SUM, F.lit(weight)),
    )
    return unpack_max_struct(updates)


def find_hottest_windows(
    readings: DataFrame, top_n: int = 10, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Return the ``top_n`` hottest windows per UTC day, with each maximum's message and publisher."""
    max_struct = F.max(F.struct("reading", *MESSAGE_ORDER, "publisher_id"))
    windows = (
        readings.groupBy(window_start("arrived_at", size_ms))
        .agg(max_struct.alias("holder"))
        .select(
            utc_day("holder.arrived_at"),
            "window_start_ms",
            F.col("holder.reading").alias("max_reading"),
            "holder.message_id",
            "holder.publisher_id",
        )
    )
    rank_window = Window.partitionBy("utc_day").orderBy(
        F.desc("max_reading"), "window_start_ms"
    )
    ranked = windows.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= top_n).select(
        "utc_day",
        "place",
        "window_start_ms",
        "max_reading",
        "message_id",
        "publisher_id",
    )
