"""Per-publisher time series operators: smoothing, forward fill, statistics and stuck values.

All take queue readings and count redelivered messages only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.times import (
    HOUR_MS,
    MICROS_PER_MS,
    MICROS_PER_SECOND,
    MINUTE_MS,
    floor_to,
    window_start,
)
from thermopeak.operators.maxima import window_max, with_lag_lead
from thermopeak.operators.ordered import next_value, previous, row_number, scan
from thermopeak.operators.repeats import deduplicate_messages
from thermopeak.operators.spans import compute_trailing_totals
from thermopeak.session import materialize
from thermopeak.sources.schemas import MESSAGE_ORDER

PUBLISHER_KEYS = ("publisher_id",)


def trailing_max(readings: DataFrame, lookback_ms: int = WINDOW_MS) -> DataFrame:
    """For each reading, compute its publisher's maximum and reading count over the lookback period."""
    totals = compute_trailing_totals(
        readings,
        PUBLISHER_KEYS,
        identity=["message_id"],
        time=F.unix_micros("arrived_at"),
        length=lookback_ms * MICROS_PER_MS,
        is_event=F.lit(True),
        is_probe=F.lit(True),
    )
    return totals.select(
        "message_id",
        "publisher_id",
        "reading",
        F.col("span_max").alias("trailing_max"),
        F.col("span_events").alias("trailing_readings"),
    )


def forward_fill_window_max(
    readings: DataFrame, max_fill_windows: int = 12, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute each publisher's window maxima, forward-filling up to ``max_fill_windows`` per gap."""
    start = F.col("window_start_ms")
    maxima = with_lag_lead(
        window_max(readings, PUBLISHER_KEYS, size_ms),
        PUBLISHER_KEYS,
        max_fill_windows * size_ms,
        next_start=F.lead(start),
    )
    gap_windows = ((F.col("next_start") - start) / size_ms).cast("long") - 1
    fill_offsets = F.sequence(
        F.lit(0), F.least(gap_windows, F.lit(max_fill_windows)).cast("int")
    )
    return maxima.withColumn("age_windows", F.explode(fill_offsets)).select(
        "publisher_id",
        (start + F.col("age_windows").cast("long") * size_ms).alias("window_start_ms"),
        "max_reading",
        "age_windows",
    )


def compute_despiked_window_max(
    readings: DataFrame, max_gap_ms: int = WINDOW_MS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute window maxima before and after a three-point median filter removes isolated spikes.

    A reading is smoothed only if its publisher is known and both neighbours are within ``max_gap_ms``.
    """
    point = F.struct(F.unix_micros("arrived_at").alias("micros"), "reading")
    with_neighbours = scan(
        readings,
        PUBLISHER_KEYS,
        MESSAGE_ORDER,
        earlier=previous(point),
        later=next_value(point),
    )

    def is_within_max_gap(neighbour_col: str) -> Column:
        gap_micros = F.abs(F.col(neighbour_col)["micros"] - F.unix_micros("arrived_at"))
        return gap_micros <= max_gap_ms * MICROS_PER_MS

    neighbour_cols = ("earlier.reading", "later.reading")
    median = F.greatest(
        F.least(*neighbour_cols), F.least(F.greatest(*neighbour_cols), "reading")
    )
    can_smooth = (
        F.col("publisher_id").isNotNull()
        & is_within_max_gap("earlier")
        & is_within_max_gap("later")
    )
    return (
        with_neighbours.withColumn(
            "smoothed", F.when(can_smooth, median).otherwise(F.col("reading"))
        )
        .groupBy(window_start("arrived_at", size_ms))
        .agg(
            F.max("reading").alias("raw_max"),
            F.max("smoothed").alias("despiked_max"),
            F.count_if(F.col("smoothed") != F.col("reading")).alias("changed"),
        )
    )


def compute_window_stats(readings: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Compute summary statistics per publisher and window.

    The exact median buffers one count per distinct whole-degree value, not every reading.
    """
    arrival_order = F.struct(*MESSAGE_ORDER)
    has_variance = F.min("reading") < F.max("reading")
    return (
        deduplicate_messages(readings)
        .groupBy("publisher_id", window_start("arrived_at", size_ms))
        .agg(
            F.count("*").alias("readings"),
            F.min_by("reading", arrival_order).alias("first_reading"),
            F.max_by("reading", arrival_order).alias("last_reading"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            (F.sum("reading") / F.count("*")).alias("mean_reading"),
            F.median("reading").alias("median_reading"),
            F.when(has_variance, F.stddev_pop("reading"))
            .otherwise(0.0)
            .alias("stddev_reading"),
        )
    )


def compute_window_totals(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Compute totals per publisher and window, in the schema that ``roll_up`` accepts and returns."""
    return (
        deduplicate_messages(readings)
        .groupBy(
            "publisher_id", window_start("arrived_at", size_ms).alias("period_start_ms")
        )
        .agg(
            F.max("reading").alias("max_reading"),
            F.count("*").alias("readings"),
            F.lit(1).alias("active_windows"),
            F.max("reading").alias("sum_window_max"),
        )
    )


def roll_up(totals: DataFrame, period_ms: int) -> DataFrame:
    """Roll up totals to a coarser time granularity. Sums are kept, so means stay exact."""
    period_start = floor_to(F.col("period_start_ms"), period_ms).alias(
        "period_start_ms"
    )
    return totals.groupBy("publisher_id", period_start).agg(
        F.max("max_reading").alias("max_reading"),
        *(
            F.sum(name).alias(name)
            for name in ("readings", "active_windows", "sum_window_max")
        ),
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Find runs in which a publisher sent the same value at least ``min_readings`` times in a row."""
    if min_readings < 2:
        raise ValueError("A run of repeated values has at least two readings.")
    with_neighbours = scan(
        readings,
        PUBLISHER_KEYS,
        MESSAGE_ORDER,
        place=row_number(),
        earlier=previous("reading"),
        later=next_value("reading"),
    )
    matches_previous, matches_next = (
        F.col("reading").eqNullSafe(F.col(name)) for name in ("earlier", "later")
    )
    # Keep only the first and last reading of each run, so that they become adjacent rows.
    run_boundaries = materialize(
        with_neighbours.filter(matches_previous != matches_next).drop("earlier")
    )
    runs = scan(
        run_boundaries,
        PUBLISHER_KEYS,
        ["place"],
        last=next_value(F.struct("place", "arrived_at")),
    )
    run_length = F.col("last.place") - F.col("place") + 1
    return runs.filter(matches_next & (run_length >= min_readings)).select(
        F.col("message_id").alias("first_message_id"),
        "publisher_id",
        F.col("arrived_at").alias("started_at"),
        F.col("last.arrived_at").alias("ended_at"),
        "reading",
        run_length.alias("readings"),
    )


def count_skipped_ticks(messages: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """Count missed sends per hour, given that each publisher should send once per second.

    A gap longer than ``max_gap_seconds`` is treated as a pause between bursts and is not counted.
    """
    arrival_micros = F.unix_micros("arrived_at")
    arrivals = messages.select(*PUBLISHER_KEYS, *MESSAGE_ORDER)
    with_previous = scan(
        arrivals,
        PUBLISHER_KEYS,
        MESSAGE_ORDER,
        previous_micros=previous(arrival_micros),
    )
    gap_seconds = F.floor(
        (arrival_micros - F.col("previous_micros")) / MICROS_PER_SECOND + 0.5
    )
    skipped_ticks = F.when(
        gap_seconds.between(2, max_gap_seconds), gap_seconds - 1
    ).otherwise(0)
    return (
        with_previous.groupBy(
            "publisher_id", window_start("arrived_at", HOUR_MS).alias("hour_start_ms")
        )
        .agg(F.count("*").alias("messages"), F.sum(skipped_ticks).alias("skipped"))
        .groupBy("hour_start_ms")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("skipped").alias("skipped_ticks"),
            F.count_if(F.col("skipped") > 0).alias("publishers_affected"),
        )
    )
