"""Tests for the command-line interface."""

import os
import signal
import threading
from pathlib import Path

import pytest

from tests.support import write_input_file, make_message, make_record, rows
from thermopeak.cli import BATCH_JOBS, STREAMING_JOBS, build_parser, main
from thermopeak.plans.catalog import get_all_plans
from thermopeak.streaming.current import read_latest_readings
from thermopeak.streaming.queue_max import read_received


def places(source_path: str, work_dir) -> list[str]:
    return [
        "--source",
        source_path,
        "--output",
        f"{work_dir}/out",
        "--checkpoint",
        f"{work_dir}/checkpoint",
    ]


def test_every_command_prints_help(capsys):
    parser = build_parser()
    command_groups = {
        "stream": STREAMING_JOBS,
        "batch": BATCH_JOBS,
        "query": get_all_plans(),
    }
    for command in [
        (group, name) for group, names in command_groups.items() for name in names
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: thermopeak" in capsys.readouterr().out


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in get_all_plans() if f"- `{name}`: " not in readme] == []


def test_query_saves_result(spark, tmp_path):
    write_input_file(
        tmp_path, "queue_messages", [make_message(1, 0, 9), make_message(2, 1, 23)]
    )
    main(
        [
            "query",
            "window_max",
            "--data-dir",
            str(tmp_path),
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "max_reading") == [(23,)]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    source_path = write_input_file(
        tmp_path, "queue_messages", [make_message(1, 0, 9), make_message(2, 1, 23)]
    )
    main(
        [
            "stream",
            "queue-round-trip",
            *places(source_path, tmp_path),
            "--close-last-window",
        ]
    )
    assert rows(read_received(spark, f"{tmp_path}/out/received"), "shown_text") == [
        ("23",)
    ]


def test_stream_shuts_down_gracefully_on_sigterm(spark, tmp_path):
    source_path = write_input_file(tmp_path, "topic_records", [make_record(0, 0, 21)])
    stop_event = threading.Event()

    def terminate_after_first_batch() -> None:
        while not stop_event.wait(0.1):
            if (tmp_path / "checkpoint/commits/0").exists():
                return os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_after_first_batch).start()
    try:
        main(
            [
                "stream",
                "latest-readings",
                *places(source_path, tmp_path),
                "--every",
                "1 second",
            ]
        )
    finally:
        stop_event.set()
    assert not spark.streams.active
    assert rows(read_latest_readings(spark, f"{tmp_path}/out"), "latest_reading") == [
        (21,)
    ]
