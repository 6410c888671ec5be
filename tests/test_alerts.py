"""Tests for alert rules against hand-computed results, in batch and across stream restarts."""

from tests.support import (
    START_MS,
    timestamp_at,
    create_input_df,
    write_input_file,
    make_message,
    rows,
)
from thermopeak.operators import alerts
from thermopeak.operators.readings import extract_queue_readings
from thermopeak.operators.zones import join_publisher_zones
from thermopeak.plans import monitoring

HOUR, DAY = 3_600, 86_400


def create_readings_df(spark, *message_args):
    messages = [
        make_message(message_id, *args) for message_id, args in enumerate(message_args)
    ]
    return extract_queue_readings(
        create_input_df(spark, "queue_messages", messages + messages[:2])
    )


def test_record_high_requires_strictly_greater_value_and_resets_daily(spark):
    readings_df = create_readings_df(
        spark, (0, "23"), (1, "+23"), (2, "9"), (3, "24"), (DAY, "5")
    )
    assert rows(
        alerts.find_record_highs(readings_df), "message_id", "previous_max"
    ) == [
        (0, None),
        (3, 23),
        (4, None),
    ]


def test_alert_clears_only_after_dropping_by_clear_margin_below_limit(spark):
    publisher_zones_df = join_publisher_zones(
        create_input_df(spark, "publishers", [(1, "a", "amqp", 7)]),
        create_input_df(spark, "zones", [(7, None, "bay", 25)]),
    )
    readings_df = create_readings_df(
        spark, *enumerate([20, 25, 26, 23, 30, 22, 21, 26])
    )
    transitions_df = alerts.find_alert_transitions(
        alerts.find_alert_triggers(readings_df, publisher_zones_df, clear_margin=3)
    )
    assert rows(transitions_df, "message_id", "alert") == [
        (2, "raised"),
        (5, "cleared"),
        (7, "raised"),
    ]


def test_rapid_rise_requires_adjacent_windows_from_same_non_null_publisher(spark):
    same_publisher = [(0, 20), (5, 30), (10, 39), (20, 99)]
    other_publishers = [(25, 200, 2), (0, 0, None), (5, 50, None)]
    rises_df = alerts.rapid_rises(
        create_readings_df(spark, *same_publisher, *other_publishers), min_rise=10
    )
    assert rows(rises_df) == [(1, START_MS + 5_000, 20, 30, 10)]


def test_silence_alert_is_emitted_once_before_publisher_resumes(spark, tmp_path):
    batches = [
        ([make_message(1, 0, 20), make_message(2, 6 * HOUR, 20, publisher=2)], []),
        (
            [make_message(3, 6 * HOUR + 0.000001, 20, publisher=2)],
            [(1, timestamp_at(0), timestamp_at(6 * HOUR))],
        ),
        (
            [make_message(4, 7 * HOUR, 20)],
            [(1, timestamp_at(0), timestamp_at(6 * HOUR))],
        ),
    ]
    for messages, expected in batches:
        write_input_file(tmp_path, "queue_messages", messages)
        assert (
            rows(monitoring.stream_silence_alerts(spark, str(tmp_path), str(tmp_path)))
            == expected
        )


def test_session_continues_across_restarts_with_inclusive_gap(spark, tmp_path):
    for message_id, seconds in enumerate([0, 30, 60.000001]):
        write_input_file(
            tmp_path,
            "queue_messages",
            [make_message(message_id, seconds, 22 - message_id)],
        )
        sessions_df = monitoring.stream_publisher_sessions(
            spark, str(tmp_path), str(tmp_path)
        )
    new_session_ts = timestamp_at(60.000001)
    assert rows(sessions_df) == [
        (1, timestamp_at(0), timestamp_at(30), 2, 22),
        (1, new_session_ts, new_session_ts, 1, 20),
    ]
