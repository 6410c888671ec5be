"""Command-line interface: ``stream`` and ``batch`` run jobs, and ``query`` runs a predefined query.

Each command's options are generated from the signature of the function it calls.
"""

import argparse
import dataclasses
import inspect
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermopeak.jobs.archive_upkeep import keep_up
from thermopeak.jobs.feed_conversion import bridge_queue, merge_backlog
from thermopeak.plans.catalog import get_all_plans
from thermopeak.session import build_session
from thermopeak.streaming import alerts, copies, current, live, queue_max, topic_max
from thermopeak.streaming.feed_match import run_feed_match
from thermopeak.streaming.receivers import run_result_receiver
from thermopeak.streaming.runner import StreamConfig, stop_between_batches
from thermopeak.streaming.takeover import run_takeover

STREAMING_JOBS = {
    "queue-max": queue_max.run_queue_max,
    "wall-clock-max": queue_max.run_wall_clock_max,
    "receiver": queue_max.run_receiver,
    "queue-round-trip": queue_max.run_queue_round_trip,
    "topic-max": topic_max.run_topic_max,
    "update-consumer": topic_max.run_update_consumer,
    "topic-round-trip": topic_max.run_topic_round_trip,
    "late-updates": topic_max.run_late_updates,
    "closed-window-max": topic_max.run_closed_window_max,
    "takeover": run_takeover,
    "live-queue-max": live.run_live_queue_max,
    "live-topic-max": live.run_live_topic_max,
    "live-update-consumer": live.run_live_update_consumer,
    "result-receiver": run_result_receiver,
    "record-highs": alerts.run_record_highs,
    "overheat-alerts": alerts.run_overheat_alerts,
    "rapid-rises": alerts.run_rapid_rises,
    "sessions": alerts.run_sessions,
    "silence-alerts": alerts.run_silence_alerts,
    "latest-readings": current.run_latest_readings,
    "zone-max": current.run_zone_max,
    "both-feeds-max": current.run_both_feeds_max,
    "compaction": current.run_compaction,
    "feed-match": run_feed_match,
    "queue-archive": copies.run_queue_archive,
    "topic-mirror": copies.run_topic_mirror,
}
BATCH_JOBS = {
    "archive-upkeep": keep_up,
    "bridge-queue": bridge_queue,
    "merge-backlog": merge_backlog,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="thermopeak", description="Windowed temperature maxima."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    job_subparsers = stream_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in STREAMING_JOBS.items():
        _add_command(job_subparsers, name, job).set_defaults(handler=_run_stream)

    batch_parser = subparsers.add_parser(
        "batch", help="run a batch job on stored folders"
    )
    job_subparsers = batch_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in BATCH_JOBS.items():
        _add_command(job_subparsers, name, job).set_defaults(
            handler=_run_query, save=None
        )

    query_parser = subparsers.add_parser("query", help="run a query over a data folder")
    plan_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, plan in get_all_plans().items():
        command = _add_command(plan_subparsers, name, plan)
        command.add_argument(
            "--save", help="a new folder for the result, instead of showing it"
        )
        command.set_defaults(handler=_run_query)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            command.add_argument(flag, required=True)
        elif isinstance(default, StreamConfig):
            command.add_argument(
                "--every", default=default.every, help="keep running: '1 second'"
            )
            command.add_argument(
                "--files-per-batch", type=int, help="split a backlog into batches"
            )
            command.add_argument(
                "--disorder-ms", type=int, default=0, help="wait for late files"
            )
            command.add_argument("--mb-per-core", type=int, default=default.mb_per_core)
        elif isinstance(default, bool):
            command.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is None:
            command.add_argument(flag)
        else:
            command.add_argument(
                flag, type=type(default), default=default, help="%(default)s"
            )
    return command


def _run_query(
    spark: SparkSession, function: Callable, save: str | None, **options
) -> None:
    result = function(spark, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=60)


def _run_stream(spark: SparkSession, function: Callable, **options) -> None:
    if "every" in options:
        options["pace"] = StreamConfig(
            *(options.pop(field.name) for field in dataclasses.fields(StreamConfig))
        )
    queries = function(spark, **options)
    _await_termination(queries if isinstance(queries, list) else [queries])


def _await_termination(queries: Sequence[StreamingQuery]) -> None:
    """Wait for any query to end or for SIGINT/SIGTERM, then stop them all and raise any failure."""
    shutdown_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while all(query.isActive for query in queries) and not shutdown_event.is_set():
            shutdown_event.wait(1)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
        for query in queries:
            stop_between_batches(query)
    for query in queries:
        query.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("handler")
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    handler(
        SparkSession.getActiveSession() or build_session(settings=settings), **options
    )
