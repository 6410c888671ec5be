"""Boundary tests for the time series and audit rules against hand-computed results."""

import pytest

from tests.support import (
    START_MS,
    timestamp_at,
    write_input_file,
    make_message,
    make_record,
    rows,
)
from thermopeak.plans import audits, series, zones


def write_queue_messages(data_dir, *message_args) -> str:
    write_input_file(
        data_dir,
        "queue_messages",
        [
            make_message(message_id, *args)
            for message_id, args in enumerate(message_args)
        ],
    )
    return str(data_dir)


def test_despiking_requires_both_neighbours_within_five_seconds(spark, tmp_path):
    data_dir = write_queue_messages(
        tmp_path, (0, 20), (5, 90), (10, 21), (100, 20), (105, 90), (110.000001, 21)
    )
    despiked = rows(series.despiked_window_max(spark, data_dir))
    actual = {start_ms - START_MS: values for start_ms, *values in despiked}
    assert actual[5_000] == [90, 21, 1]
    assert actual[105_000] == [90, 90, 0]


def test_forward_fill_is_limited_to_twelve_windows(spark, tmp_path):
    filled_df = series.filled_window_max(
        spark, write_queue_messages(tmp_path, (4.999, 30), (70, 20))
    )
    actual = [
        ((start_ms - START_MS) // 5_000, value, age)
        for _, start_ms, value, age in rows(filled_df)
    ]
    assert actual == [(n, 30, n) for n in range(13)] + [
        (14 + n, 20, n) for n in range(13)
    ]


def test_twenty_equal_readings_are_flagged_as_stuck_regardless_of_format(
    spark, tmp_path
):
    payloads = [7] * 19 + [8] + [7] * 10 + ["warm"] + ["+07"] * 10
    stuck_df = series.stuck_readings(
        spark, write_queue_messages(tmp_path, *enumerate(payloads))
    )
    assert rows(stuck_df) == [(20, 1, timestamp_at(20), timestamp_at(40), 7, 20)]


def test_time_over_limit_caps_duration_at_five_seconds_and_excludes_readings_at_limit(
    spark, tmp_path
):
    write_input_file(tmp_path, "publishers", [(1, "a", "amqp", 7)])
    write_input_file(tmp_path, "zones", [(7, None, "bay", 25)])
    data_dir = write_queue_messages(tmp_path, (0, 25), (2, 27), (2.5, 26), (60, 28))
    (actual,) = rows(zones.time_over_limit(spark, data_dir))
    assert actual[2:] == pytest.approx(
        (2 + 0.5 + 5 + 5, 0.5 + 5 + 5, 0.5 * 2 + 5 * 1 + 5 * 3)
    )


def test_gaps_rounding_to_between_two_and_ten_seconds_count_as_skipped_ticks(
    spark, tmp_path
):
    gap_by_publisher = {1: 1.499999, 2: 1.5, 3: 10.499999, 4: 10.5}
    message_args = [
        (seconds, 20, publisher)
        for publisher, gap in gap_by_publisher.items()
        for seconds in (0, gap)
    ]
    assert rows(
        audits.skipped_ticks(spark, write_queue_messages(tmp_path, *message_args))
    ) == [(START_MS, 8, 1 + 9, 2)]


def test_clock_skew_uses_lower_median_and_treats_equal_timestamps_as_in_order(
    spark, tmp_path
):
    event_time_by_offset = {10: 11, 11: 11, 12: 9, 13: 12}
    write_input_file(
        tmp_path,
        "topic_records",
        [make_record(*args, "x") for args in event_time_by_offset.items()],
    )
    assert rows(audits.sensor_clock_skew(spark, str(tmp_path))) == [
        ("a", 4, -1_000, 0, 3_000, 1)
    ]


def test_consumer_lag_includes_records_arriving_at_commit_time(spark, tmp_path):
    write_input_file(
        tmp_path, "topic_records", [make_record(5, 0, 20), make_record(9, 0, 20)]
    )
    committed_offsets = [(4.999999, 0), (5, 6), (8, None), (9, 12)]
    commits = [
        (commit_id, "g", "kafka.temperature", 0, offset, timestamp_at(seconds))
        for commit_id, (seconds, offset) in enumerate(committed_offsets)
    ]
    write_input_file(tmp_path, "offset_commits", commits)
    actual = rows(
        audits.consumer_lag(spark, str(tmp_path)), "commit_id", "log_end", "lag_records"
    )
    assert actual == [(0, None, None), (1, 6, 0), (2, 6, None), (3, 10, -2)]


def test_finds_offset_gaps_within_and_across_64_bit_bitmap_words(spark, tmp_path):
    offsets = [61, 63, 64, 64, 127, 129, 400]
    write_input_file(
        tmp_path, "topic_records", [make_record(offset, 0, 20) for offset in offsets]
    )
    actual = rows(
        audits.offset_gaps(spark, str(tmp_path)).drop("topic", "partition_id")
    )
    assert actual == [(62, 62, 1), (65, 126, 62), (128, 128, 1), (130, 399, 270)]
