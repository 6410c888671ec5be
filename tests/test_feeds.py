"""Tests that batch and streaming reads of a feed return the same rows for any file layout."""

import os

import pytest

from tests.support import (
    START_MS,
    timestamp_at,
    create_input_df,
    write_input_file,
    make_message,
    rows,
    settings,
)
from thermopeak.sources.backlog import Backlog
from thermopeak.sources.feeds import filter_by_address, read_feed, stream_feed
from thermopeak.streaming.runner import CATCH_UP, run_batches, run_to_files

TABLE = "queue_messages"
MESSAGES = [
    make_message(1, 0, 21),
    make_message(2, 1, 22, publisher=None),
    make_message(3, 2, 9, address="a/b"),
]


def single_file(spark, folder) -> str:
    return f"{write_input_file(folder, TABLE, MESSAGES)}/000.parquet"


def nested_folders(spark, folder) -> str:
    write_input_file(folder / "2024" / "01", TABLE, MESSAGES[:1])
    write_input_file(folder / "load=7", TABLE, MESSAGES[1:])
    return str(folder)


def partitioned(spark, folder) -> str:
    create_input_df(spark, TABLE, MESSAGES).write.partitionBy(
        "publisher_id", "address"
    ).parquet(str(folder))
    return str(folder)


@pytest.mark.parametrize("layout", [single_file, nested_folders, partitioned])
def test_every_layout_is_read_with_declared_schema(spark, tmp_path, layout):
    path = layout(spark, tmp_path / "the feed")
    assert rows(read_feed(spark, path, TABLE)) == MESSAGES
    run_to_files(
        stream_feed(spark, path, TABLE),
        f"{tmp_path}/out",
        f"{tmp_path}/state",
        CATCH_UP,
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == MESSAGES


def test_address_filter_uses_partition_pruning(spark, tmp_path, capsys):
    filter_by_address(
        read_feed(spark, partitioned(spark, tmp_path / "feed"), TABLE), "a/b"
    ).explain()
    assert "PartitionFilters: [isnotnull(address" in capsys.readouterr().out


def test_stream_reads_file_with_month_old_modification_time(spark, tmp_path):
    for message in MESSAGES:
        path = write_input_file(tmp_path, TABLE, [message])
        if message is MESSAGES[-1]:
            os.utime(
                f"{path}/002.parquet", (timestamp_at(-30 * 86_400).timestamp(),) * 2
            )
        stream_df = stream_feed(spark, path, TABLE)
        run_to_files(stream_df, f"{tmp_path}/out", f"{tmp_path}/state", CATCH_UP)
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == MESSAGES


@pytest.mark.parametrize("max_named_files", [2, 100])
def test_backlog_tracks_earliest_pending_arrival_across_restarts(
    spark, tmp_path, monkeypatch, max_named_files
):
    monkeypatch.setattr("thermopeak.sources.backlog.MAX_NAMED_FILES", max_named_files)

    def run_stream(*arrival_seconds: int) -> list[int | None]:
        def record_earliest_arrival(batch_df, batch_id: int) -> None:
            arrival_us = backlog.earliest_arrival(batch_id)
            earliest_arrivals.append(
                arrival_us and (arrival_us // 1_000 - START_MS) // 1_000
            )

        for seconds in arrival_seconds:
            source_path = write_input_file(
                tmp_path / "50% é", TABLE, [make_message(seconds, seconds, 20)]
            )
        backlog = Backlog(spark, source_path, TABLE, f"{tmp_path}/state")
        earliest_arrivals = []
        stream_df = stream_feed(spark, source_path, TABLE, files_per_batch=1)
        run_batches(
            stream_df,
            record_earliest_arrival,
            f"{tmp_path}/out",
            f"{tmp_path}/state",
            CATCH_UP,
        )
        return earliest_arrivals

    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "3"}):
        assert run_stream(30, 10, 40, 20) == [10, 20, 20, None]
        assert run_stream(70, 60, 50) == [50, 50, None]
