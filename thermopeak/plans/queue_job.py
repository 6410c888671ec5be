"""End-to-end plans that run, stop and resume the queue job and consume its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import SOURCE_ADDRESS
from thermopeak.operators.results import parse_published_max, format_report_line
from thermopeak.plans.places import Places
from thermopeak.sources.feeds import filter_by_address, read_table, table_path
from thermopeak.sources.files import Folder
from thermopeak.sources.replay import (
    find_peak_traffic_time,
    replay_deliveries,
    compute_split_times,
)
from thermopeak.streaming import queue_max
from thermopeak.streaming.clocks import await_published
from thermopeak.streaming.runner import stop_between_batches

LIVE_DELIVERIES = 3


def queue_max_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    close_last_window: bool = True,
) -> DataFrame:
    """Stream the whole queue, and return the message published for each five-second window.

    Disable ``close_last_window`` if a later run may receive more readings for that window.
    """
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    queue_max.run_queue_max(
        spark,
        source,
        paths.output,
        paths.checkpoint,
        close_last_window=close_last_window,
    )
    return queue_max.read_results(spark, paths.output).select(
        "window_start_ms", "address", "body_kind", F.hex("body_bytes").alias("body_hex")
    )


def stream_window_max(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process an active queue's backlog, and return the maxima of closed windows only."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    queue_max.run_queue_max(spark, source, paths.output, paths.checkpoint)
    return queue_max.read_results(spark, paths.output).select(
        "window_start_ms", parse_published_max()
    )


def wall_clock_max_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the queue job on wall-clock time while replaying the stored queue in a few deliveries.

    Messages are windowed by processing time. Each delivery waits until the previous one is
    published, so it falls in its own window. Empty windows in between produce no rows.
    """
    paths = Places.under(spark, work_dir)
    messages = filter_by_address(
        read_table(spark, data_dir, "queue_messages"), SOURCE_ADDRESS
    )
    Folder(spark, paths.inbox).create()
    job = queue_max.run_wall_clock_max(
        spark, paths.inbox, paths.output, paths.checkpoint, count_readings=True
    )
    try:
        for _ in replay_deliveries(
            messages, paths.inbox, compute_split_times(messages, LIVE_DELIVERIES)
        ):
            await_published(job)
    finally:
        stop_between_batches(job, patience_seconds=2)
    window_end = F.unix_millis("arrived_at").alias("window_end_ms")
    published = queue_max.read_results(spark, paths.output)
    return published.select(
        "window_start_ms", window_end, parse_published_max(), "readings"
    )


def max_receiver_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the result address, and return the audit log of all received messages."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    queue_max.run_receiver(spark, source, paths.output, paths.checkpoint)
    return queue_max.read_received(spark, paths.output)


def queue_round_trip(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    close_last_window: bool = True,
) -> DataFrame:
    """Publish the maxima, consume them, and return the receiver's report.

    Disable ``close_last_window`` if a later run may receive more readings for that window.
    """
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    queue_max.run_queue_round_trip(
        spark,
        source,
        paths.output,
        paths.checkpoint,
        close_last_window=close_last_window,
    )
    received = queue_max.read_received(spark, f"{paths.output}/received")
    return received.select(
        F.col("message_id").alias("window_start_ms"), format_report_line()
    )


def queue_max_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    close_last_window: bool = True,
) -> DataFrame:
    """Stop the queue job in its busiest window, resume it, and rerun it with no new input.

    Reading counts are included to show that no reading was lost or processed twice.
    """
    paths = Places.under(spark, work_dir)

    def run_job(input_complete: bool) -> None:
        queue_max.run_queue_max(
            spark,
            paths.inbox,
            paths.output,
            paths.checkpoint,
            count_readings=True,
            close_last_window=input_complete and close_last_window,
        )

    messages = filter_by_address(
        read_table(spark, data_dir, "queue_messages"), SOURCE_ADDRESS
    )
    for input_complete in replay_deliveries(
        messages, paths.inbox, [find_peak_traffic_time(messages)]
    ):
        run_job(input_complete)
    run_job(input_complete=True)
    published = queue_max.read_results(spark, paths.output)
    return published.select("window_start_ms", parse_published_max(), "readings")


def resume_from_checkpoint(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate scheduled runs of the queue job, one per delivery, leaving the last window open."""
    paths = Places.under(spark, work_dir)
    messages = filter_by_address(
        read_table(spark, data_dir, "queue_messages"), SOURCE_ADDRESS
    )
    for _ in replay_deliveries(
        messages, paths.inbox, [find_peak_traffic_time(messages)]
    ):
        queue_max.run_queue_max(spark, paths.inbox, paths.output, paths.checkpoint)
    return queue_max.read_results(spark, paths.output).select(
        "window_start_ms", parse_published_max()
    )
