"""Linear-time aggregations over a trailing time window that ends at each row."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.functions.times import floor_to
from thermopeak.operators.ordered import (
    MAX,
    SUM,
    agg_following,
    scan_slices,
    agg_cumulative,
)
from thermopeak.operators.slices import (
    SLICE,
    SamplingSource,
    repartition_by_row_count,
    slice_groups,
)

BLOCKS_PER_STRETCH = 32

# The roles a row can have within a block. At equal timestamps, events sort before probes.
_OWN_EVENT, _EARLIER_EVENT, _PROBE = range(3)


def compute_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    time: Column,
    length: int,
    is_event: Column,
    is_probe: Column,
) -> DataFrame:
    """Return each probe row with the trailing event count and maximum ``reading`` for its key.

    ``span_events`` and ``span_max`` cover the events in ``(time - length, time]``. A row may be
    both an event and a probe; rows with the same ``identity`` are counted once.

    A range join or sliding window frame would visit every pair, which is quadratic for a hot key.
    Instead, time is split into blocks of size ``length``, so each window is a suffix of one block
    plus a prefix of the next. Both are running aggregates (van Herk, 1992; Gil and Werman, 1993).

    Rows are partitioned by stretch (a range of consecutive blocks), so only the events in a
    stretch's last block are shuffled twice. A stretch too large for one task is partitioned by
    block and slice. The task count scales with the row count to keep the sorts in memory.
    """
    stretch_length = BLOCKS_PER_STRETCH * length
    time_bounds = (time, time + is_event.cast("long") * length)
    stretches = F.array_distinct(
        F.array(*(floor_to(ts, stretch_length) for ts in time_bounds))
    )
    exploded = df.withColumn("_time", time).withColumn("_stretch", F.explode(stretches))
    sliced = slice_groups(exploded, ["_stretch", *keys], ["_time", *identity])

    def compute_totals(
        subset: DataFrame, sampling_source: SamplingSource | None
    ) -> DataFrame:
        block_rows = _place(subset, length, is_event, is_probe)
        in_stretch = block_rows.filter(
            floor_to(F.col("_block"), stretch_length) == F.col("_stretch")
        )
        aggregated = _aggregate_blocks(
            in_stretch, ["_stretch", "_block", *keys], identity, sampling_source
        )
        return aggregated.select(*df.columns, "span_events", "span_max")

    unsplit = (
        sliced.rows if sliced.is_split is None else sliced.rows.filter(~sliced.is_split)
    )
    by_stretch = repartition_by_row_count(
        unsplit.drop(SLICE), ["_stretch", *keys], sliced.size
    )
    unsplit_totals = compute_totals(by_stretch, SamplingSource(unsplit, size=0))
    if sliced.is_split is None:
        return unsplit_totals
    return unsplit_totals.union(
        compute_totals(sliced.rows.filter(sliced.is_split).drop(SLICE), None)
    )


def _place(df: DataFrame, length: int, is_event: Column, is_probe: Column) -> DataFrame:
    """Explode each row into one row per role, with its block and offset (``_phase``) within it."""
    role, time = F.col("_part"), F.col("_time")
    return (
        df.withColumn("_part", F.explode(F.lit([_OWN_EVENT, _EARLIER_EVENT, _PROBE])))
        .filter(F.when(role == _PROBE, is_probe).otherwise(is_event))
        .withColumns(
            {
                "_block": floor_to(time, length)
                + (role == _EARLIER_EVENT).cast("long") * length,
                "_phase": F.pmod(time, length),
            }
        )
    )


def _aggregate_blocks(
    df: DataFrame,
    block_keys: Sequence[str],
    identity: Sequence[str],
    sampling_source: SamplingSource | None,
) -> DataFrame:
    """Compute probe totals. With ``sampling_source``, each block must already be colocated."""
    order_by = ["_phase", "_part", *identity]
    sliced = slice_groups(df, block_keys, order_by, sampling_source)
    if sampling_source is None:
        partition_keys = block_keys if sliced.is_split is None else [*block_keys, SLICE]
        sliced = replace(
            sliced,
            rows=repartition_by_row_count(sliced.rows, partition_keys, sliced.size),
        )
    is_own = F.col("_part") == _OWN_EVENT
    is_earlier = F.col("_part") == _EARLIER_EVENT
    totals = scan_slices(
        sliced,
        block_keys,
        order_by,
        _own_events=agg_cumulative(SUM, is_own.cast("long")),
        _own_max=agg_cumulative(MAX, F.when(is_own, F.col("reading"))),
        _earlier_events=agg_following(SUM, is_earlier.cast("long")),
        _earlier_max=agg_following(MAX, F.when(is_earlier, F.col("reading"))),
    )
    return totals.filter(F.col("_part") == _PROBE).withColumns(
        {
            "span_events": F.col("_own_events") + F.zeroifnull("_earlier_events"),
            "span_max": F.greatest("_own_max", "_earlier_max"),
        }
    )
