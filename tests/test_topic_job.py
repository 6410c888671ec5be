"""Tests for the topic and takeover jobs: late records, expiry, crash recovery and offsets."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import timestamp_at, write_input_file, make_record, rows
from thermopeak.sources.tables import Log, Table
from thermopeak.streaming.runner import StreamConfig
from thermopeak.streaming.takeover import run_takeover
from thermopeak.streaming.topic_max import run_topic_max


class TopicJobHarness:
    """Test harness for the topic job, with five-second windows and ten-second retention."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.output = f"{folder}/out"
        self.checkpoint = f"{folder}/checkpoint"

    def send(self, *events) -> None:
        indexed_events = enumerate(events, self.sent)
        write_input_file(
            self.folder,
            "topic_records",
            [make_record(offset, *event) for offset, event in indexed_events],
        )
        self.sent += len(events)

    def run(self, **options) -> list[str]:
        paths = (f"{self.folder}/topic_records.parquet", self.output, self.checkpoint)
        run_topic_max(self.spark, *paths, size_ms=5_000, retention_ms=10_000, **options)
        updates = rows(
            Log(self.spark, self.output).read(), "record_offset", "record_value"
        )
        return [value.decode() for _, value in updates]


@pytest.fixture
def topic(spark, tmp_path) -> TopicJobHarness:
    return TopicJobHarness(spark, tmp_path)


def test_late_records_update_retained_windows_and_expired_state_is_evicted(
    spark, topic
):
    topic.send((0, 21), (1, "+24"), (2, 22))
    assert topic.run() == ["21", "+24", "+24"]
    topic.send((3, 20), (6, 20), (18, 23))
    assert topic.run()[3:] == ["+24", "20", "23"]
    state_df = Table(spark, f"{topic.checkpoint}/carried").read()
    assert rows(state_df, "record_ts") == [(timestamp_at(6),), (timestamp_at(18),)]
    topic.send((2, 99), (6, 77), (9, 55))
    assert topic.run()[6:] == ["77", "77"]


def test_crash_between_output_and_state_commits_produces_no_duplicates(
    topic, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise OSError("lost the machine")

    topic.send((0, 21))
    topic.run()
    topic.send((1, 24))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        patch.setattr(Table, "replace", simulate_crash)
        topic.run()
    write_input_file(topic.folder, "topic_records", [make_record(0, 0, 21)])
    topic.send((2, 22))
    assert topic.run() == ["21", "24", "24"]


def test_records_behind_current_offset_are_quarantined(spark, topic, caplog):
    topic.send((0, 21), (1, 24))
    topic.run()
    write_input_file(topic.folder, "topic_records", [make_record(0, 0, 21)])
    assert topic.run() == ["21", "24"]
    assert rows(Log(spark, f"{topic.checkpoint}/behind").read(), "record_offset") == [
        (0,)
    ]
    assert "aside" in caplog.text
    topic.send((2, 22))
    assert topic.run() == ["21", "24", "24"]


def test_out_of_order_records_are_processed_in_offset_order(topic):
    payloads = {0: 20, 1: 21, 2: 30, 3: 22, 4: 23, 9: 24, 10: 25}
    batches = [
        ([3], 3_000, []),
        ([0, 1, 4, 3], 3_000, ["20"]),
        ([2, 9], 3_000, ["20", "21", "30", "30", "30"]),
        ([10], 0, ["20", "21", "30", "30", "30", "30", "30"]),
    ]
    for offsets, disorder_ms, expected in batches:
        write_input_file(
            topic.folder,
            "topic_records",
            [make_record(offset, 0, payloads[offset]) for offset in offsets],
        )
        assert topic.run(pace=StreamConfig(disorder_ms=disorder_ms)) == expected


def test_strict_mode_fails_on_invalid_reading(topic):
    topic.send((0, 21), (1, "warm"))
    with pytest.raises(StreamingQueryException, match="Not a reading.*warm"):
        topic.run(strict=True)


def test_takeover_resumes_from_latest_commit_and_saves_offsets(spark, tmp_path):
    payloads = {0: [30, 31, 22, "warm"], 1: [25], 2: [26]}
    records = [
        make_record(offset, 0, payload, partition=partition)
        for partition in payloads
        for offset, payload in enumerate(payloads[partition])
    ]
    committed_offsets = [(0, 3, 0), (0, 2, 1), (1, 5, 0), (1, None, 0), (3, 8, 0)]
    commits = [
        (
            commit_id,
            "max-service",
            "kafka.temperature",
            partition,
            offset,
            timestamp_at(seconds),
        )
        for commit_id, (partition, offset, seconds) in enumerate(committed_offsets)
    ]
    source = write_input_file(tmp_path, "topic_records", records)
    output = f"{tmp_path}/out"
    paths = (
        source,
        output,
        f"{tmp_path}/checkpoint",
        write_input_file(tmp_path, "offset_commits", commits),
    )

    run_takeover(spark, *paths)
    rerun_query = run_takeover(spark, *paths)

    assert sum(progress.numInputRows for progress in rerun_query.recentProgress) == 0
    maxima = Table(spark, f"{output}/maxima").read().drop("window_start_ms")
    assert rows(maxima) == [(0, 1, 2, 22), (1, 1, 0, 25), (2, 1, 0, 26)]
    assert rows(Table(spark, f"{output}/positions").read()) == [
        (0, 4),
        (1, 1),
        (2, 1),
        (3, 8),
    ]


def test_takeover_deduplicates_across_runs_with_compact_offset_log(spark, tmp_path):
    # Every tenth payload is deliberately invalid.
    records = [
        make_record(offset, 0, offset if offset % 10 else "warm")
        for offset in range(640)
    ]
    commits_path = write_input_file(tmp_path, "offset_commits", [])
    output = f"{tmp_path}/out"
    for batch in (records[::2], records[300:], records[:400] * 2):
        source = write_input_file(tmp_path, "topic_records", batch)
        run_takeover(spark, source, output, f"{tmp_path}/checkpoint", commits_path)

    maxima = Table(spark, f"{output}/maxima").read().drop("window_start_ms")
    assert rows(maxima) == [(0, 576, 1, 639)]
    assert rows(Table(spark, f"{output}/positions").read()) == [(0, 640)]
    assert (
        Log(spark, f"{tmp_path}/checkpoint/consumed").read().count() < len(records) / 4
    )
