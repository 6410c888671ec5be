"""Tests for sliced scans, trailing spans and interval merges against brute-force references."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import rows, settings
from thermopeak.operators import ordered
from thermopeak.operators.intervals import merge_events
from thermopeak.operators.ordered import MAX, MIN, SUM
from thermopeak.operators.slices import MIN_SLICE_ROWS_SETTING
from thermopeak.operators.spans import compute_trailing_totals

pytestmark = pytest.mark.usefixtures("small_slices")


def create_df(spark, column_names: str, data: list[tuple]):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*data)))))
    )


def generate_skewed_rows(count: int = 900) -> list[tuple]:
    """Generate ``(key, time, id, value)`` rows with skewed keys and timestamps.

    One of the two hot keys is null, and some values are null.
    """
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", None, None, f"cold{rng.randrange(40)}"]),
            rng.choice([0, rng.randrange(-500, 500)]),
            row_id,
            rng.choice([None, rng.randrange(-1_000, 1_000)]),
        )
        for row_id in range(count)
    ]


def fold(agg_func, frame_rows: list[tuple]):
    values = [value for *_, value in frame_rows if value is not None]
    return agg_func(values) if values else None


@pytest.mark.parametrize("slice_rows", ["16", "100", "1000000"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_brute_force(spark, keys, slice_rows):
    data = generate_skewed_rows()
    duplicates = data[::7] + data[:2] * 250
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        result_df = ordered.scan(
            create_df(spark, "key time id value", data + duplicates),
            keys,
            ["time", "id"],
            previous=ordered.previous("id"),
            following=ordered.next_value("id"),
            max_before=ordered.agg_preceding(MAX, "value"),
            sum_so_far=ordered.agg_cumulative(SUM, "value"),
            sum_after=ordered.agg_following(SUM, "value"),
            min_from_here=ordered.agg_reverse_cumulative(MIN, "value"),
        )

    expected = []
    for key in {row[0] for row in data} if keys else [None]:
        group = sorted(
            (row for row in data if not keys or row[0] == key), key=lambda row: row[1:3]
        )
        ids = [None, *(row[2] for row in group), None]
        for i, row in enumerate(group):
            prefix_aggs = (fold(max, group[:i]), fold(sum, group[: i + 1]))
            suffix_aggs = (fold(sum, group[i + 1 :]), fold(min, group[i:]))
            expected.append((row[2], ids[i], ids[i + 2], *prefix_aggs, *suffix_aggs))
    assert rows(result_df.drop("key", "time", "value")) == sorted(expected)


def test_scan_spreads_hot_key_with_single_timestamp_across_all_partitions(spark):
    skewed_df = spark.range(20_000).select(
        "id", F.lit("hot").alias("key"), F.lit(0).alias("time")
    )
    numbered_df = ordered.scan(
        skewed_df, ["key"], ["time", "id"], place=ordered.agg_cumulative(SUM, F.lit(1))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        correct_count = F.count_if(F.col("place") == F.col("id") + 1).alias("right")
        partition_counts = rows(
            numbered_df.groupBy(F.spark_partition_id()).agg(correct_count), "right"
        )
    assert sum(count for (count,) in partition_counts) == 20_000
    assert len(partition_counts) == 8
    assert max(partition_counts)[0] < 20_000 / 3


def test_scan_deduplicates_heavily_repeated_rows_before_shuffle(spark, capsys):
    duplicated_df = spark.range(9_000).select(
        F.greatest("id", F.lit(3_000)).alias("id")
    )
    numbered_df = ordered.scan(
        duplicated_df, [], ["id"], place=ordered.agg_cumulative(SUM, F.lit(1))
    )
    numbered_df.explain()
    assert "HashAggregate(keys=[id" in capsys.readouterr().out
    assert rows(numbered_df) == [
        (row_id, row_id - 2_999) for row_id in range(3_000, 9_000)
    ]


def test_scan_scales_to_thousands_of_slices(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1100"}):
        lagged_df = ordered.scan(
            spark.range(100_000), [], ["id"], previous=ordered.previous("id")
        )
    assert lagged_df.filter(F.col("previous") == F.col("id") - 1).count() == 99_999


@pytest.mark.parametrize("slice_rows", ["16", "1000000"])
@pytest.mark.parametrize("length", [1, 7, 400])
def test_trailing_totals_match_brute_force(spark, length, slice_rows):
    data = [
        (key, time, row_id, row_id * 7 % 50)
        for key, time, row_id, _ in generate_skewed_rows()
    ]
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        result_df = compute_trailing_totals(
            create_df(
                spark, "key time id reading", data + data[::5] + [data[400]] * 40
            ),
            ["key"],
            identity=["id"],
            time=F.col("time"),
            length=length,
            is_event=F.col("id") < 600,
            is_probe=F.col("id") >= 300,
        )
    expected = []
    for key, time, row_id, _ in data[300:]:
        span = [
            row[3]
            for row in data[:600]
            if row[0] == key and time - length < row[1] <= time
        ]
        expected.append((row_id, len(span), max(span, default=None)))
    assert rows(result_df, "id", "span_events", "span_max") == expected


@pytest.mark.parametrize("gap", [1, 3])
def test_events_merge_across_blocks(spark, gap):
    rng = random.Random(2)
    times_by_key = {
        "unbroken": range(-5_000 * gap, 9_000 * gap, gap),
        "broken": [rng.randrange(-5_000 * gap, 5_000 * gap) for _ in range(15_000)],
        "across an edge": [
            4_096 * gap - gap,
            4_096 * gap,
            8_192 * gap - 1,
            8_192 * gap + gap,
        ],
    }
    events = [
        (key, time, time, 1) for key, times in times_by_key.items() for time in times
    ]
    result_df = merge_events(
        create_df(spark, "key start end events", events), ["key"], gap, events=F.sum
    )

    expected = []
    for key, times in times_by_key.items():
        times = sorted(times)
        boundaries = [i for i in range(1, len(times)) if times[i] - times[i - 1] > gap]
        for start, stop in itertools.pairwise([0, *boundaries, len(times)]):
            expected.append((key, times[start], times[stop - 1], stop - start))
    assert rows(result_df) == sorted(expected)
