"""Test that reruns ingest new data at a cost proportional to its size and are otherwise no-ops."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START_MS,
    timestamp_at,
    write_input_file,
    make_message,
    make_record,
    rows,
)
from thermopeak.jobs.archive_upkeep import Archive, keep_up
from thermopeak.jobs.feed_conversion import merge_backlog
from thermopeak.jobs.quarantine import RepairedMaxima
from thermopeak.plans.catalog import get_all_plans
from thermopeak.sources.files import Folder
from thermopeak.sources.tables import Log
from thermopeak.streaming.copies import run_queue_archive
from thermopeak.streaming.topic_max import run_topic_max

DAY = 86_400
WINDOW_KEY = b"site" + START_MS.to_bytes(8)
UPSERT_PLANS = (
    "stream_zone_max",
    "stream_feed_match",
    "stream_publisher_sessions",
    "stream_latest_reading",
    "late_updates",
    "changelog_compaction",
)


def run(spark, name: str, folder: Path, **options):
    return get_all_plans()[name](spark, str(folder), f"{folder}/work", **options)


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*.parquet"))


def assert_rerun_is_idempotent(
    spark, name: str, folder: Path, result_df, **options
) -> None:
    expected = rows(result_df)
    files_before = list_parquet_files(folder / "work")
    assert rows(run(spark, name, folder, **options)) == expected
    assert list_parquet_files(folder / "work") == files_before


def test_new_records_for_loaded_day_revise_its_history(spark, tmp_path):
    write_input_file(tmp_path, "topic_records", [make_record(0, 0, 20)])
    run(spark, "incremental_max_merge", tmp_path)
    write_input_file(
        tmp_path,
        "topic_records",
        [make_record(1, 0, 99), make_record(DAY, 0, 21), make_record(2 * DAY, 0, 100)],
    )
    history_df = run(spark, "incremental_max_merge", tmp_path)
    changes = [
        (day.day, *rest)
        for day, *rest in rows(history_df, "load_day", "old_max", "new_max")
    ]
    assert changes == [(1, None, 99), (3, 99, 100)]

    write_input_file(tmp_path, "topic_records", [make_record(2, 0, 101)])
    history_df = run(spark, "incremental_max_merge", tmp_path)
    assert rows(history_df, "old_max", "new_max") == [(99, 101), (None, 99)]
    assert_rerun_is_idempotent(spark, "incremental_max_merge", tmp_path, history_df)


def test_bridge_appends_new_messages_at_next_offsets(spark, tmp_path):
    write_input_file(tmp_path, "publishers", [(1, "a", "amqp", 7)])
    write_input_file(tmp_path, "queue_messages", [make_message(5, 0, 20)])
    run(spark, "queue_to_topic_bridge", tmp_path, partitions=3)
    write_input_file(
        tmp_path,
        "queue_messages",
        [make_message(5, 0, 20), make_message(7, 1, 21), make_message(6, 2, 22)],
    )
    bridged_df = run(spark, "queue_to_topic_bridge", tmp_path, partitions=3)
    assert rows(bridged_df, "record_offset", "message_id") == [(0, 5), (1, 7), (2, 6)]
    assert_rerun_is_idempotent(
        spark, "queue_to_topic_bridge", tmp_path, bridged_df, partitions=3
    )
    with pytest.raises(ValueError, match="3 partitions"):
        run(spark, "queue_to_topic_bridge", tmp_path)


def test_reject_replay_ingests_new_readings_and_rejects(spark, tmp_path):
    write_input_file(
        tmp_path,
        "queue_messages",
        [make_message(1, 0, 20), make_message(2, 5, "30.5"), make_message(3, 5, "x")],
    )
    assert rows(run(spark, "reject_replay", tmp_path)) == [
        (START_MS + 5_000, None, 30, 1)
    ]
    new_messages = [
        make_message(4, 1, " 99"),
        make_message(5, 6, 25),
        make_message(6, 7, "1.0"),
    ]
    write_input_file(tmp_path, "queue_messages", new_messages)
    corrections_df = run(spark, "reject_replay", tmp_path)
    assert rows(corrections_df) == [
        (START_MS, 20, 99, 1),
        (START_MS + 5_000, 25, 30, 2),
    ]
    store = RepairedMaxima(spark, f"{tmp_path}/work")
    assert rows(store.maxima.read(), "max_reading") == [(30,), (99,)]
    assert rows(store.quarantine.read(), "source_id") == [(3,)]
    assert_rerun_is_idempotent(spark, "reject_replay", tmp_path, corrections_df)


def test_updated_window_is_checked_against_current_zone_limit(spark, tmp_path):
    write_input_file(tmp_path, "publishers", [(1, "a", "amqp", 7)])
    zones_dir = Path(write_input_file(tmp_path, "zones", [(7, None, "bay", 25)]))
    write_input_file(
        tmp_path, "queue_messages", [make_message(1, 0, 30), make_message(2, 5, 30)]
    )
    run(spark, "stream_zone_max", tmp_path)
    new_zones_file = Path(
        write_input_file(tmp_path / "new", "zones", [(7, None, "bay", 40)]),
        "000.parquet",
    )
    (zones_dir / "000.parquet").write_bytes(new_zones_file.read_bytes())
    write_input_file(tmp_path, "queue_messages", [make_message(3, 6, 29)])
    result_df = run(spark, "stream_zone_max", tmp_path)
    assert rows(result_df) == [
        (7, START_MS, 30, True),
        (7, START_MS + 5_000, 30, False),
    ]


def test_topic_job_drops_only_expired_records_from_merged_backlog(spark, tmp_path):
    backlog = [(0, 0), (0, 3 * DAY), (0, 1), (1, 2), (1, 3)]
    records = [
        make_record(n, seconds, 20, partition=p)
        for n, (p, seconds) in enumerate(backlog)
    ]
    merge_backlog(
        spark,
        write_input_file(tmp_path, "topic_records", records[:3]),
        f"{tmp_path}/feed",
    )
    merged_df = merge_backlog(
        spark, write_input_file(tmp_path, "topic_records", records), f"{tmp_path}/feed"
    )
    replayed = [
        row[1:] for row in rows(merged_df, "replay_no", "record_offset", "expired")
    ]
    assert replayed == [(0, False), (3, False), (4, False), (1, False), (2, True)]
    run_topic_max(
        spark, f"{tmp_path}/feed/commit=1", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    )
    assert rows(Log(spark, f"{tmp_path}/out").read(), "record_offset") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]


def test_archive_maintenance_recovers_from_crash_and_continues_without_retired_files(
    spark, tmp_path, monkeypatch
):
    def crash(*args):
        raise OSError("lost the machine")

    def archive_messages(*messages) -> None:
        source = write_input_file(tmp_path, "queue_messages", messages)
        run_queue_archive(spark, source, str(archive_dir), f"{tmp_path}/checkpoint")

    def run_maintenance() -> list[tuple]:
        return [
            row[2:] for row in rows(keep_up(spark, str(archive_dir), retention_days=1))
        ]

    archive_dir = tmp_path / "archive"
    archive_messages(
        make_message(1, 0, 20),
        *[make_message(2, DAY, 21)] * 2,
        *[make_message(3, 2 * DAY, 22)] * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost the"):
        patch.setattr(Folder, "rename", crash)
        run_maintenance()
    assert run_maintenance() == [
        ("expired", 1, 0, 1, 20),
        ("compacted", 2, 1, 0, 21),
        ("open", 2, 2, 0, 22),
    ]

    retired_files = rows(Archive(spark, str(archive_dir)).retired_files())
    assert len(retired_files) == 2
    for (file,) in retired_files:
        (archive_dir / file).unlink()
    archive_messages(make_message(4, 1, 30), make_message(5, 3 * DAY, "x"))
    expected = [
        ("expired", 2, 0, 1, 30),
        ("expired", 2, 0, 1, 21),
        ("compacted", 2, 1, 0, 22),
        ("open", 1, 1, 0, None),
    ]
    assert run_maintenance() == expected
    files_before = list_parquet_files(archive_dir)
    assert run_maintenance() == expected
    assert list_parquet_files(archive_dir) == files_before


@pytest.fixture(scope="module")
def outcomes(spark, side_by_side, tmp_path_factory):
    root = tmp_path_factory.mktemp("upserts")

    def write_feeds(folder: Path, ids: range) -> None:
        write_input_file(
            folder, "queue_messages", [make_message(n, 60 * n, 20, n) for n in ids]
        )
        write_input_file(
            folder,
            "topic_records",
            [make_record(60 * n, 60 * n, 20, b"%d" % n) for n in ids],
        )
        updates = [
            (n, 0, b"%d" % n + WINDOW_KEY, b"20", timestamp_at(n), timestamp_at(n))
            for n in ids
        ]
        write_input_file(folder, "remote_updates", updates)

    def count_incremental_rows_written(name: str) -> int:
        folder = root / name
        write_input_file(
            folder, "publishers", [(n, str(n), "amqp", 7) for n in range(51)]
        )
        write_input_file(folder, "zones", [(7, None, "bay", 25)])
        write_feeds(folder, range(50))
        run(spark, name, folder)
        files_before = list_parquet_files(folder / "work/output")
        write_feeds(folder, range(50, 51))
        assert run(spark, name, folder).count() == 51
        new_files = list_parquet_files(folder / "work/output") - files_before
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    return side_by_side(count_incremental_rows_written)


@pytest.mark.parametrize("case", UPSERT_PLANS)
def test_single_row_upsert_writes_at_most_two_rows(outcomes, case):
    assert outcomes[case].result() <= 2
