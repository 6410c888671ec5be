"""Skew-tolerant window functions.

``Window.partitionBy(key).orderBy(time)`` sorts each key in a single task, which becomes a straggler
when one gateway sends a third of all rows or when there is no partition key. ``scan`` produces the
same results and still shuffles the rows only once:

1. Large groups are split into evenly sized slices.
2. Standard window functions run within each slice.
3. One summary row per slice propagates the results to the other slices in its group.

If no group is large, this reduces to a standard window.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopeak.functions.folds import Aggregate, build_aggregations
from thermopeak.operators.repeats import count_distinct_ids
from thermopeak.operators.slices import SLICE, SamplingSource, SlicedRows, slice_groups


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function paired with a function that merges two of its partial results."""

    aggregate: Aggregate
    combine: Callable[[Column, Column], Column]


MAX = Aggregator(F.max, F.greatest)
MIN = Aggregator(F.min, F.least)
SUM = Aggregator(F.sum, lambda left, right: F.coalesce(left + right, left, right))


@dataclass(frozen=True)
class _CumulativeMeasure:
    """An aggregate over all preceding or all following rows."""

    fold: Aggregator
    value: Column | str
    looks_ahead: bool
    with_own_row: bool

    def within(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        direction = F.desc if self.looks_ahead else F.asc
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        frame = window_spec.rowsBetween(
            Window.unboundedPreceding, 0 if self.with_own_row else -1
        )
        return self.fold.aggregate(self.value).over(frame)

    def to_summarise(self, order_cols: Sequence[str]) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else self.value

    def from_other_slices(self, summary_col: str, keys: Sequence[str]) -> Column:
        return replace(self, value=summary_col, with_own_row=False).within(
            keys, [SLICE]
        )

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return self.fold.combine(local_value, carry_value)


@dataclass(frozen=True)
class _AdjacentRowMeasure:
    """A one-row lag or lead. A slice is summarised by its last row for lag, or its first for lead."""

    value: Column | str
    looks_ahead: bool

    @property
    def fold(self) -> Aggregator:
        return MIN if self.looks_ahead else MAX

    def within(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        shift = F.lead if self.looks_ahead else F.lag
        return shift(self.value).over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )

    def to_summarise(self, order_cols: Sequence[str]) -> Column:
        return F.named_struct(
            F.lit("place"), F.struct(*order_cols), F.lit("value"), self.value
        )

    def from_other_slices(self, summary_col: str, keys: Sequence[str]) -> Column:
        return replace(self, value=f"{summary_col}.value").within(keys, [SLICE])

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return F.coalesce(local_value, carry_value)


Measure = _CumulativeMeasure | _AdjacentRowMeasure


def previous(value: Column | str) -> Measure:
    """Return the previous row's ``value``. It must be non-null; wrap nullable values in a struct."""
    return _AdjacentRowMeasure(value, looks_ahead=False)


def next_value(value: Column | str) -> Measure:
    """Return the next row's ``value``. It must be non-null; wrap nullable values in a struct."""
    return _AdjacentRowMeasure(value, looks_ahead=True)


def agg_preceding(aggregator: Aggregator, value: Column | str) -> Measure:
    """Aggregate ``value`` over all preceding rows; null if there are none."""
    return _CumulativeMeasure(aggregator, value, looks_ahead=False, with_own_row=False)


def agg_cumulative(aggregator: Aggregator, value: Column | str) -> Measure:
    """Aggregate ``value`` over all preceding rows and the current row."""
    return _CumulativeMeasure(aggregator, value, looks_ahead=False, with_own_row=True)


def agg_following(aggregator: Aggregator, value: Column | str) -> Measure:
    """Aggregate ``value`` over all following rows; null if there are none."""
    return _CumulativeMeasure(aggregator, value, looks_ahead=True, with_own_row=False)


def agg_reverse_cumulative(aggregator: Aggregator, value: Column | str) -> Measure:
    """Aggregate ``value`` over the current row and all following rows."""
    return _CumulativeMeasure(aggregator, value, looks_ahead=True, with_own_row=True)


def row_number() -> Measure:
    """Return the 1-based row number within the group."""
    return agg_cumulative(SUM, F.lit(1))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sampling_source: SamplingSource | None = None,
    /,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order_cols``.

    ``order_cols`` is a sort column followed, unless it is already unique, by the columns that
    identify a row within its group. All must be non-null integers or timestamps. Rows are also
    deduplicated, which needs no extra shuffle because duplicates are adjacent after sorting. Slice
    boundaries are sampled from ``sampling_source`` if provided.
    """
    return scan_slices(
        slice_groups(rows, keys, order_cols, sampling_source),
        keys,
        order_cols,
        **measures,
    )


def scan_slices(
    sliced: SlicedRows,
    keys: Sequence[str],
    order_cols: Sequence[str],
    /,
    **measures: Measure,
) -> DataFrame:
    """Apply ``scan`` to rows that are already sliced."""
    input_cols = [name for name in sliced.rows.columns if name != SLICE]
    partition_cols = [*keys, SLICE]
    id_cols = order_cols[1:] or order_cols
    matches_previous = (
        previous(name).within(partition_cols, order_cols).eqNullSafe(F.col(name))
        for name in id_cols
    )
    local_results = (
        sliced.rows.withColumn(
            "_copy", functools.reduce(operator.and_, matches_previous)
        )
        .filter(~F.col("_copy"))
        .withColumns(
            {
                name: measure.within(partition_cols, order_cols)
                for name, measure in measures.items()
            }
        )
    )
    if sliced.is_split is None:
        return local_results.select(*input_cols, *measures)

    # Safe to broadcast: at most two rows per slice boundary, regardless of input size.
    carry_values = _aggregate_slices(
        sliced.rows.filter(sliced.is_split),
        partition_cols,
        order_cols,
        id_cols,
        measures,
    )
    carry_values = carry_values.select(
        F.struct(*partition_cols).alias("_into"),
        *(
            measure.from_other_slices(name, keys).alias(_carry_column_name(name))
            for name, measure in measures.items()
        ),
    )
    merged_exprs = {
        name: measure.combine(F.col(name), F.col(_carry_column_name(name)))
        for name, measure in measures.items()
    }
    return (
        local_results.join(
            F.broadcast(carry_values),
            F.struct(*partition_cols) == F.col("_into"),
            "left",
        )
        .withColumns(merged_exprs)
        .select(*input_cols, *measures)
    )


def _carry_column_name(name: str) -> str:
    return f"_far_{name}"


def _aggregate_slices(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    id_cols: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    """Summarise each measure per slice using partial aggregation. Only sums need deduplication."""
    rows = rows.withColumns(
        {name: measure.to_summarise(order_cols) for name, measure in measures.items()}
    )
    agg_funcs = {name: measure.fold.aggregate for name, measure in measures.items()}
    if sum_cols := [name for name, measure in measures.items() if measure.fold is SUM]:
        non_sum_funcs = {
            name: agg_func
            for name, agg_func in agg_funcs.items()
            if name not in sum_cols
        }
        distinct_counts = count_distinct_ids(
            rows, [*partition_cols, *sum_cols], id_cols, **non_sum_funcs
        )
        rows = distinct_counts.withColumns(
            {name: F.col(name) * F.col("count") for name in sum_cols}
        )
    return rows.groupBy(*partition_cols).agg(*build_aggregations(agg_funcs))
