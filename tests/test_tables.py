"""Tests for logs and tables: idempotent writes, write failures, merges, compaction and cleanup."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import START_MS, create_input_df, make_message, rows
from thermopeak.sources import arrival_log, tables
from thermopeak.sources.arrival_log import (
    MAX_RANGES,
    ArrivalLog,
    compute_arrival_ranges,
)
from thermopeak.sources.files import Folder
from thermopeak.sources.tables import Log, Table, overwrite_table


def create_totals_df(spark, *values):
    values_sql = ", ".join(map(str, values))
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS pairs(key, total)"
    ).coalesce(1)


def add(table: Table, commit_id: int, updates_df) -> None:
    table.merge(commit_id, updates_df, ["key"], {"total": F.sum})


def test_append_log_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    log = Log(spark, str(tmp_path))
    log.append(0, create_totals_df(spark, (1, 10)))
    log.append(1, create_totals_df(spark, (2, 20)))
    log.append(1, create_totals_df(spark, (2, 99)))
    assert rows(log.read()) == [(1, 10), (2, 20)]
    assert rows(log.read([1])) == [(2, 20)]
    assert rows(spark.read.parquet(str(tmp_path))) == [(1, 10, 0), (2, 20, 1)]


def test_overwrite_replaces_all_rows_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    overwrite_table(create_totals_df(spark, (1, 10), (2, 20)), str(tmp_path), ["key"])
    assert rows(
        overwrite_table(create_totals_df(spark, (2, 21)), str(tmp_path), ["key"])
    ) == [(2, 21)]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    add(table, 0, create_totals_df(spark, (1, 10)))
    failing_df = spark.range(2).selectExpr(
        "id AS key", "if(id = 0, 1, raise_error('x')) AS total"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, number=1)
    assert rows(table.read()) == [(1, 10)]
    add(table, 1, create_totals_df(spark, (1, 5)))
    assert rows(table.read()) == [(1, 15)]


def test_merge_is_idempotent_and_writes_only_affected_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    add(table, 0, create_totals_df(spark, (1, 10), (2, 20)))
    for commit_id in (1, 1, 0):
        add(table, commit_id, create_totals_df(spark, (2, 1), (2, 1), (3, 30)))
    assert rows(table.read()) == [(1, 10), (2, 22), (3, 30)]
    assert rows(spark.read.parquet(f"{tmp_path}/commit=1")) == [(2, 2), (3, 30)]


def test_table_accepts_merges_after_full_overwrite(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(
        create_totals_df(spark, (1, 10), (2, 20))
    )
    add(table, 1, create_totals_df(spark, (2, 1)))
    add(table, 2, create_totals_df(spark, (2, 1)))
    assert rows(table.read()) == [(1, 10), (2, 22)]


def test_compaction_deletes_only_commits_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    add(Table(spark, str(tmp_path)), 0, create_totals_df(spark, (2, 1)))
    table = Table(spark, str(tmp_path))
    add(table, 1, create_totals_df(spark, (1, 1)))
    for commit_id in range(2, 6):
        add(table, commit_id, create_totals_df(spark, (2, 1)))
    assert table.numbers() == [0, 3, 4, 5]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "commit=3",
        "commit=5",
    }
    assert rows(table.read()) == [(1, 1), (2, 5)]


def test_reading_missing_output_raises_unless_schema_is_provided(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    assert Log(spark, str(tmp_path), "key INT").read().dtypes == [("key", "int")]


def test_capped_arrival_ranges_cover_all_rows_and_exclude_large_gap(spark):
    seconds = [*range(0, 43_200, 700), 90_000]
    ranges = compute_arrival_ranges(
        create_input_df(
            spark, "queue_messages", [make_message(0, t, 1) for t in seconds]
        )
    )
    timestamps_us = [START_MS * 1_000 + second * 1_000_000 for second in seconds]
    assert len(ranges) == MAX_RANGES
    assert all(any(start <= ts <= end for start, end in ranges) for ts in timestamps_us)
    assert ranges[-1] == (timestamps_us[-1], timestamps_us[-1])


def test_arrival_log_reads_only_commits_with_overlapping_time_ranges(spark, tmp_path):
    day_seconds = 86_400
    batches = [
        [(1, 0), (1, 0)],
        [(2, day_seconds)],
        [(1, 0), (3, 1), (4, 2 * day_seconds)],
    ]
    for commit_id, batch in enumerate(batches):
        log = ArrivalLog(spark, str(tmp_path))
        messages_df = create_input_df(
            spark, "queue_messages", [make_message(*args, 20) for args in batch]
        )
        log.add(commit_id, messages_df, once_per=["message_id"])
    assert rows(log.read(), "message_id") == [(1,), (2,), (3,), (4,)]
    assert not any(
        "commit=1" in file for file in log.around(2, margin_us=0).inputFiles()
    )


def test_arrival_log_limits_metadata_reads_and_deduplicates_against_old_commits(
    spark, tmp_path, monkeypatch
):
    def add_messages(commit_id: int, *message_ids: int) -> None:
        messages_df = create_input_df(
            spark, "queue_messages", [make_message(n, n, 20) for n in message_ids]
        )
        ArrivalLog(spark, str(tmp_path)).add(
            commit_id, messages_df, once_per=["message_id"]
        )

    monkeypatch.setattr(arrival_log, "MAX_RECENT_RANGES", 6)
    for commit_id in range(20):
        add_messages(commit_id, commit_id)

    read_calls, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder, "read_text", lambda *args: read_calls.append(args) or read_text(*args)
    )
    add_messages(20, 20)
    assert len(read_calls) == 1
    add_messages(21, 0, 7, 20, 21)
    assert rows(Log(spark, str(tmp_path)).read(), "message_id") == [
        (n,) for n in range(22)
    ]
    assert len(read_calls) <= 5
