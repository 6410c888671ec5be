"""Tests for the streaming queue job: window finalization, restarts and wall-clock windows."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import FILES
from tests.support import (
    START_MS,
    assert_matches_sql,
    timestamp_at,
    write_input_file,
    make_message,
    rows,
    select,
)
from thermopeak.operators.results import parse_published_max
from thermopeak.plans.queue_job import wall_clock_max_job
from thermopeak.sources.feeds import table_path
from thermopeak.sources.tables import Log, Table
from thermopeak.streaming import alerts, queue_max
from thermopeak.streaming.clocks import stop_when_published
from thermopeak.streaming.runner import LIVE, StreamConfig


class QueueJobHarness:
    """Test harness that runs the queue job with its own source, output and checkpoint paths."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.places = (
            write_input_file(folder, "queue_messages", []),
            f"{folder}/out",
            f"{folder}/checkpoint",
        )

    def send(self, *timed_payloads) -> None:
        indexed_payloads = enumerate(timed_payloads, self.sent)
        write_input_file(
            self.folder,
            "queue_messages",
            [make_message(i, *args) for i, args in indexed_payloads],
        )
        self.sent += len(timed_payloads)

    def published(self) -> list[tuple]:
        result_df = queue_max.read_results(self.spark, self.places[1])
        published_rows = rows(
            result_df.select("window_start_ms", parse_published_max())
        )
        return [
            ((start - START_MS) // 1_000, reading) for start, reading in published_rows
        ]

    def run(self, **options) -> list[tuple]:
        queue_max.run_queue_max(self.spark, *self.places, **options)
        return self.published()


@pytest.fixture
def queue(spark, tmp_path) -> QueueJobHarness:
    return QueueJobHarness(spark, tmp_path)


def test_open_window_persists_across_restarts_until_closed(queue):
    queue.send((0, 21), (1, 24))
    assert queue.run() == []
    queue.send((4, 22), (5, 20), (16, 23))
    assert queue.run() == [(0, 24), (5, 20)]
    assert queue.run(close_last_window=True) == [(0, 24), (5, 20), (15, 23)]
    queue.send((20, 19))
    assert queue.run(close_last_window=True) == [(0, 24), (5, 20), (15, 23), (20, 19)]


def test_windows_stay_open_for_late_arriving_files(queue):
    config = StreamConfig(disorder_ms=60_000)
    queue.send((0, 21), (30, 22))
    assert queue.run(pace=config) == []
    queue.send((1, 25), (65, 23))
    assert queue.run(pace=config) == [(0, 25)]
    assert queue.run(pace=config, close_last_window=True) == [
        (0, 25),
        (30, 22),
        (65, 23),
    ]


def test_late_reading_for_closed_window_is_logged_and_stored_separately(
    spark, queue, caplog
):
    queue.send((0, 20))
    queue.run(close_last_window=True)
    queue.send((1, 99), (5, 21))
    assert queue.run(close_last_window=True) == [(0, 20), (5, 21)]
    assert rows(Log(spark, f"{queue.places[2]}/behind").read(), "reading") == [(99,)]
    assert "aside" in caplog.text


def test_crash_while_closing_last_window_does_not_publish_duplicates(
    queue, monkeypatch
):
    def crash(*args, **kwargs):
        raise OSError("lost the machine")

    queue.send((0, 20))
    queue.run()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost the"):
        patch.setattr(Table, "replace", crash)
        queue.run(close_last_window=True)
    queue.send((5, 21), (10, 22))
    assert queue.run() == [(0, 20), (5, 21)]


def test_handles_pre_epoch_arrivals_and_aligns_custom_window_size(queue):
    epoch = -START_MS // 1_000
    queue.send((epoch - 8, 21), (epoch - 7, 22), (epoch - 0.000001, 23), (epoch, 24))
    published = queue.run(size_ms=13_000, close_last_window=True)
    assert published == [(epoch - 13, 23), (epoch, 24)]


def test_strict_mode_skips_unsupported_bodies_but_fails_on_malformed_number(queue):
    unsupported = (-1, "temperature", timestamp_at(0), 1, "other", "no reading", None)
    write_input_file(
        queue.folder,
        "queue_messages",
        [unsupported, make_message(-2, 0, "damp", address="humidity")],
    )
    queue.send((0, 21), (5, 22))
    assert queue.run(strict=True) == [(0, 21)]
    queue.send((6, "22.5"))
    with pytest.raises(StreamingQueryException, match='Not a reading.*"message_id":2'):
        queue.run(strict=True)


def test_rejects_existing_output_with_different_checkpoint(spark, queue):
    queue.run()
    source, output, checkpoint = queue.places
    with pytest.raises(ValueError, match="not its checkpoint"):
        queue_max.run_queue_max(spark, source, output, f"{checkpoint}-new")


def test_live_mode_rejects_close_last_window(queue):
    with pytest.raises(ValueError, match="no last window"):
        queue.run(pace=LIVE, close_last_window=True)


def test_backlog_readings_are_counted_once_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    source = table_path(awkward_dir, "queue_messages")
    output = f"{tmp_path}/out"
    query = queue_max.run_queue_max(
        spark,
        source,
        output,
        f"{tmp_path}/checkpoint",
        StreamConfig(files_per_batch=1),
        count_readings=True,
        close_last_window=True,
    )
    assert query.lastProgress.batchId + 1 == FILES
    published_df = queue_max.read_results(spark, output)
    result_df = published_df.select(
        "window_start_ms", parse_published_max(), "readings"
    )
    assert_matches_sql(result_df, "queue_max_restart", awkward_dir)


def test_rapid_rises_are_detected_across_micro_batches(spark, awkward_dir, tmp_path):
    source = table_path(awkward_dir, "queue_messages")
    paths = (source, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    alerts.run_rapid_rises(
        spark, *paths, StreamConfig(files_per_batch=1), close_last_window=True
    )
    assert_matches_sql(
        alerts.read_rapid_rises(spark, paths[1]), "stream_rapid_rises", awkward_dir
    )


def test_wall_clock_job_closes_idle_windows_and_keeps_alignment_after_restart(
    spark, queue
):
    start_seconds = time.time() - START_MS / 1_000
    for readings in ([(0, 21), (99, 24)], [(0, 22)]):
        queue.send(*readings)
        stop_when_published(queue_max.run_wall_clock_max(spark, *queue.places))
    (first_start, first_max), (second_start, second_max) = queue.published()
    assert (first_max, second_max) == (24, 22)
    assert (
        start_seconds - 1
        <= first_start
        < second_start
        <= time.time() - START_MS / 1_000 - 5
    )
    assert (second_start - first_start) % 5 == 0


def test_wall_clock_job_emits_one_window_per_delivery_and_omits_idle_windows(
    spark, small_dir
):
    starts, ends, maxima, counts = zip(*rows(wall_clock_max_job(spark, small_dir)))
    assert [end - start for start, end in zip(starts, ends)] == [5_000] * 3
    assert ends[-1] - starts[0] > 3 * 5_000
    expected = select(small_dir, "SELECT max(reading), count(*) FROM queue_readings")
    assert [(max(maxima), sum(counts))] == expected
