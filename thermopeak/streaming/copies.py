"""Streaming jobs that copy a feed unchanged into long-term storage."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.functions.folders import folder_name
from thermopeak.functions.times import utc_day
from thermopeak.sources.arrival_log import ArrivalLog
from thermopeak.sources.feeds import (
    ADDRESS_FOLDER,
    TOPIC_FOLDER,
    filter_by_address,
    with_address_folder,
    with_topic_folder,
)
from thermopeak.sources.schemas import RECORD_IDENTITY, SCHEMAS
from thermopeak.streaming.runner import (
    CATCH_UP,
    StreamConfig,
    read_message_stream,
    read_record_stream,
    run_batches,
    run_to_files,
)

ARCHIVE_SCHEMA = f"{SCHEMAS['queue_messages']}, {ADDRESS_FOLDER} STRING, utc_day DATE"

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 64


def run_queue_archive(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Archive every queue delivery, partitioned by address and UTC day, without a shuffle.

    If the session does not define ``OPEN_FILES_SETTING``, a catch-up run sets it temporarily.
    A long-running job needs it for every batch and leaves it set.
    """
    messages = with_address_folder(read_message_stream(spark, source, pace))
    dated_messages = messages.select("*", utc_day("arrived_at"))
    with _concurrent_file_writers(spark, pace):
        return run_to_files(
            dated_messages, output, checkpoint, pace, (ADDRESS_FOLDER, "utc_day")
        )


@contextlib.contextmanager
def _concurrent_file_writers(spark: SparkSession, pace: StreamConfig) -> Iterator[None]:
    """Enable concurrent file writers to avoid each task's default sort by partition columns."""
    was_unset = spark.conf.get(OPEN_FILES_SETTING, None) is None
    if was_unset:
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        if was_unset and not pace.every:
            spark.conf.unset(OPEN_FILES_SETTING)


def read_archive(
    spark: SparkSession, path: str, address: str | None = None
) -> DataFrame:
    """Read the archived deliveries, using partition pruning if ``address`` is given."""
    messages = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if address is not None:
        partition_filter = F.col(ADDRESS_FOLDER) == folder_name(F.lit(address))
        messages = filter_by_address(messages.filter(partition_filter), address)
    return messages.drop(ADDRESS_FOLDER)


def run_topic_mirror(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Write each record of every topic exactly once, partitioned by topic."""
    mirror = ArrivalLog(spark, output)

    def process(batch: DataFrame, batch_id: int) -> None:
        mirror.add(
            batch_id,
            with_topic_folder(batch),
            ["topic", *RECORD_IDENTITY],
            [TOPIC_FOLDER],
        )

    return run_batches(
        read_record_stream(spark, source, pace), process, output, checkpoint, pace
    )
