"""Tests for batch operators and the jobs that persist their output, with hand-computed cases."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    START_MS,
    create_input_df,
    write_input_file,
    make_message,
    make_record,
    rows,
    select,
)
from thermopeak.jobs.daily_load import load_days
from thermopeak.operators import maxima
from thermopeak.operators.lateness import flag_late_readings
from thermopeak.operators.readings import extract_queue_readings, extract_topic_readings
from thermopeak.plans import audits, intake
from thermopeak.plans.maxima import max_rollup, window_max
from thermopeak.sources.feeds import read_feed
from thermopeak.sources.tables import Table
from thermopeak.streaming.copies import read_archive


def create_queue_readings(spark, *timed_payloads):
    messages = [
        make_message(message_id, *args)
        for message_id, args in enumerate(timed_payloads)
    ]
    return extract_queue_readings(create_input_df(spark, "queue_messages", messages))


def create_topic_readings(spark, *timed_payloads):
    records = [make_record(offset, *args) for offset, args in enumerate(timed_payloads)]
    return extract_topic_readings(create_input_df(spark, "topic_records", records))


def with_window_start_seconds(df):
    seconds = F.floor((F.col("window_start_ms") - START_MS) / 1_000)
    return df.withColumn("window_start_ms", seconds)


def test_window_max_uses_half_open_windows_and_omits_empty_ones(spark):
    readings = create_queue_readings(
        spark, (0, 9), (4.999999, 23), (5, -3), (5.5, -20), (16, 21)
    )
    assert rows(with_window_start_seconds(maxima.window_max(readings))) == [
        (0, 23),
        (5, -3),
        (15, 21),
    ]


def test_sliding_window_max_when_size_is_not_a_multiple_of_slide(spark):
    readings = create_queue_readings(spark, (0, 30), (1, 20), (4.5, 25))
    result_df = with_window_start_seconds(
        maxima.compute_sliding_window_max(readings, size_ms=5_000, slide_ms=2_000)
    )
    assert rows(result_df) == [
        (-4, 30, 1),
        (-2, 30, 2),
        (0, 30, 3),
        (2, 25, 1),
        (4, 25, 1),
    ]


def test_max_compares_numerically_and_keeps_latest_text_on_ties(spark):
    readings = create_topic_readings(
        spark, (4, "9"), (3, "23"), (2, "+23"), (1, "023"), (0, "8")
    )
    assert rows(maxima.keyed_window_max(readings, 5_000), "max_text") == [("023",)]
    updates = rows(maxima.max_changelog(readings, 5_000), "update_no", "max_text")
    assert updates == [(1, "9"), (2, "23"), (3, "+23"), (4, "023"), (5, "023")]


def test_window_expires_when_stream_time_reaches_end_plus_grace_period(spark):
    readings = create_topic_readings(
        spark, (0, 1), (14.999, 1), (1, 1), (15, 1), (2, 1), (5, 1)
    )
    flagged_df = flag_late_readings(readings, 5_000, late=0, expired=10_000)
    assert rows(flagged_df.filter("late"), "record_offset") == [(2,), (4,), (5,)]
    assert rows(flagged_df.filter("expired"), "record_offset") == [(4,)]


def test_strict_mode_error_identifies_malformed_record(spark, tmp_path):
    write_input_file(
        tmp_path, "topic_records", [make_record(0, 0, 21), make_record(1, 1, 22)]
    )
    assert rows(
        audits.strict_stop_points(spark, str(tmp_path), strict=True), "passed"
    ) == [(2,)]
    write_input_file(tmp_path, "topic_records", [make_record(2, 2, "22.5")])
    with pytest.raises(
        PySparkException, match=r'"record_offset":2,"payload_text":"22\.5"'
    ):
        audits.strict_stop_points(spark, str(tmp_path), strict=True).collect()


def test_strict_mode_ignores_other_topics(spark, tmp_path):
    offset, _, *rest = make_record(1, 1, "damp")
    path = write_input_file(
        tmp_path,
        "topic_records",
        [make_record(0, 0, 21), (offset, "kafka.humidity", *rest)],
    )
    readings = extract_topic_readings(
        read_feed(spark, path, "topic_records"), strict=True
    )
    assert rows(readings, "reading") == [(21,)]


def test_backfill_overwrites_previous_output(spark, tmp_path):
    write_input_file(
        tmp_path / "old",
        "queue_messages",
        [make_message(1, 0, 30), make_message(2, 5, 31)],
    )
    write_input_file(tmp_path / "new", "queue_messages", [make_message(1, 0, 20)])
    for dataset in ("old", "new"):
        window_max(spark, str(tmp_path / dataset), str(tmp_path))
    assert rows(Table(spark, f"{tmp_path}/maxima").read()) == [
        (START_MS, START_MS + 5_000, 20)
    ]


def test_rollup_writes_one_table_per_grain(spark, tmp_path):
    write_input_file(
        tmp_path,
        "queue_messages",
        [make_message(1, 0, 10), make_message(2, 5, 20), make_message(3, 60, 60)],
    )
    max_rollup(spark, str(tmp_path), str(tmp_path))
    assert rows(Table(spark, f"{tmp_path}/minute").read(), "readings") == [(1,), (2,)]
    assert rows(Table(spark, f"{tmp_path}/day").read(), "mean_window_max") == [(30.0,)]


def test_daily_load_is_incremental_and_idempotent(spark, tmp_path):
    day_seconds = 86_400
    records = [
        make_record(i * day_seconds, 0, payload)
        for i, payload in enumerate([20, 25, 25, 26])
    ]
    for record_count in (2, 4, 4):
        readings = extract_topic_readings(
            create_input_df(spark, "topic_records", records[:record_count])
        )
        history_df = load_days(readings, str(tmp_path))
    assert rows(history_df, "load_day", "old_max", "new_max") == [
        (date(2024, 1, 1), None, 20),
        (date(2024, 1, 2), 20, 25),
        (date(2024, 1, 4), 25, 26),
    ]
    assert rows(Table(spark, f"{tmp_path}/maxima").read(), "max_reading") == [(26,)]


def test_reject_replay_corrects_stored_maxima_idempotently(spark, tmp_path):
    # The malformed payloads are synthetic.
    timed_payloads = [
        (0, "20"),
        (1, " 25"),
        (5, "30"),
        (6, "29.9"),
        (10, "-0.5"),
        (11, "warm"),
    ]
    write_input_file(
        tmp_path,
        "queue_messages",
        [make_message(i, *args) for i, args in enumerate(timed_payloads)],
    )
    for _ in range(2):
        corrections_df = intake.reject_replay(spark, str(tmp_path), str(tmp_path))
        assert rows(with_window_start_seconds(corrections_df)) == [
            (0, 20, 25, 1),
            (10, None, -1, 1),
        ]
        stored_df = with_window_start_seconds(Table(spark, f"{tmp_path}/maxima").read())
        assert rows(stored_df, "window_start_ms", "max_reading") == [
            (0, 25),
            (5, 30),
            (10, -1),
        ]
        assert rows(Table(spark, f"{tmp_path}/quarantine").read(), "body_text") == [
            ("warm",)
        ]


def test_every_input_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    rejected_df = intake.reject_quarantine(spark, awkward_dir, str(tmp_path))
    accepted_df = Table(spark, f"{tmp_path}/accepted").read()
    input_rows = select(
        awkward_dir,
        """SELECT 'queue', 0, message_id, reading FROM messages WHERE address = 'temperature'
           UNION ALL
           SELECT 'topic', partition_id, record_offset, if(record_ts IS NULL, NULL, reading)
           FROM records WHERE topic = 'kafka.temperature'
           ORDER BY ALL""",
    )
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    assert (
        rows(combined_df, "feed", "partition_id", "source_id", "reading") == input_rows
    )


@pytest.mark.parametrize("address", ["", "yard/temperature"])
def test_archive_replays_messages_for_one_address_unchanged(
    spark, awkward_dir, tmp_path, address
):
    intake.queue_archive(spark, awkward_dir, str(tmp_path))
    replayed_df = read_archive(spark, f"{tmp_path}/output", address).drop("utc_day")
    expected = select(
        awkward_dir, f"FROM queue_messages WHERE address = '{address}' ORDER BY ALL"
    )
    assert expected and rows(replayed_df) == expected


def test_bridge_assigns_partition_offsets_in_arrival_order(
    spark, small_slices, awkward_dir, tmp_path
):
    bridged_df = intake.queue_to_topic_bridge(spark, awkward_dir, str(tmp_path))
    assert rows(
        bridged_df, "message_id", "topic", "key_hex", "value_hex", "record_ts"
    ) == select(
        awkward_dir,
        """SELECT message_id, 'kafka.temperature', hex(encode(sensor_key)),
                  hex(if(body_kind = 'value', encode(body_text), body_bytes)), arrived_at
           FROM messages LEFT JOIN publishers USING (publisher_id)
           WHERE address = 'temperature' AND body_kind IN ('value', 'data')
           ORDER BY message_id""",
    )
    next_offsets, partition_by_key = {}, {}
    for partition, *_, offset, key in rows(
        bridged_df,
        "partition_id",
        "record_ts",
        "message_id",
        "record_offset",
        "key_hex",
    ):
        assert partition >= 0 and offset == next_offsets.get(partition, 0)
        assert key is None or partition_by_key.setdefault(key, partition) == partition
        next_offsets[partition] = offset + 1

    topic_readings = extract_topic_readings(
        read_feed(spark, f"{tmp_path}/records", "topic_records")
    )
    assert rows(maxima.window_max(topic_readings, time="record_ts")) == select(
        awkward_dir,
        "SELECT window_start_ms, max(reading) FROM queue_readings GROUP BY 1 ORDER BY 1",
    )
