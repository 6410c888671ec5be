"""The queue job, which publishes one final maximum per arrival-time window, and its receiver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import RESULT_ADDRESS, SOURCE_ADDRESS, WINDOW_MS
from thermopeak.functions.bitmaps import bit_mask, word_bits, word_index
from thermopeak.operators.readings import extract_queue_readings
from thermopeak.operators.results import decode_results, encode_results
from thermopeak.sources.arrival_log import ArrivalLog
from thermopeak.sources.feeds import (
    ADDRESS_FOLDER,
    filter_by_address,
    with_address_folder,
)
from thermopeak.sources.schemas import SCHEMAS
from thermopeak.sources.tables import Log
from thermopeak.streaming.clocks import get_first_start_ms, with_processing_time
from thermopeak.streaming.closed_windows import WindowJob, run_closed_windows
from thermopeak.streaming.runner import (
    CATCH_UP,
    LIVE,
    StreamConfig,
    read_message_stream,
    run_batches,
    run_to_files,
)

RESULT_SCHEMA = f"{SCHEMAS['queue_messages']}, window_start_ms BIGINT, readings BIGINT"
RECEIPT_SCHEMA = (
    "message_id BIGINT, arrived_at TIMESTAMP, outcome STRING, shown_text STRING"
)


def stream_window_max(
    watermarked_df: DataFrame,
    size_ms: int = WINDOW_MS,
    origin_ms: int = 0,
    count_readings: bool = False,
) -> DataFrame:
    """Compute ``max_reading`` per closed window, omitting windows that contain only clock ticks.

    ``count_readings`` adds a ``readings`` count. Deduplicating redeliveries requires a bitmap of
    message IDs for the open windows, whereas the maximum alone needs one state value per window.
    """
    window = F.window(
        "arrived_at",
        f"{size_ms} milliseconds",
        startTime=f"{origin_ms % size_ms} milliseconds",
    )
    max_reading = F.max("reading").alias("max_reading")
    if count_readings:
        bitmaps = watermarked_df.groupBy(window, word_index(F.col("message_id"))).agg(
            word_bits(F.col("message_id")), F.max("reading").alias("reading")
        )
        reading_count = F.sum(F.bit_count("bits")).alias("readings")
        windows = bitmaps.groupBy("window").agg(max_reading, reading_count)
    else:
        windows = watermarked_df.groupBy(window).agg(max_reading)
    return (
        windows.filter(F.col("max_reading").isNotNull())
        .withColumn("window_start_ms", F.unix_millis("window.start"))
        .drop("window")
    )


def run_queue_max(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
    result_address: str = RESULT_ADDRESS,
    size_ms: int = WINDOW_MS,
    count_readings: bool = False,
    close_last_window: bool = False,
    strict: bool = False,
) -> StreamingQuery:
    """Publish each window's maximum as one message to the result address.

    The latest window stays open unless ``close_last_window`` is set. ``count_readings`` adds the
    reading count to each message, and ``strict`` fails the job on a malformed payload.
    """
    keys = []
    partial_aggs = {"reading": F.max}
    final_aggs = [F.max("reading").alias("max_reading")]
    readings = extract_queue_readings(
        read_message_stream(spark, source, pace), address, strict
    )
    if count_readings:
        message_id = F.col("message_id")
        readings = readings.select(
            "*", word_index(message_id), bit_mask(message_id).alias("bits")
        )
        keys = ["word"]
        partial_aggs = partial_aggs | {"bits": F.bit_or}
        final_aggs.append(F.sum(F.bit_count("bits")).alias("readings"))

    def finalize_windows(partial_df: DataFrame) -> DataFrame:
        maxima = partial_df.groupBy("window_start_ms").agg(*final_aggs)
        return with_address_folder(encode_results(maxima, result_address, size_ms))

    job = WindowJob(
        size_ms, keys, partial_aggs, finalize_windows, partition_by=[ADDRESS_FOLDER]
    )
    return run_closed_windows(
        readings, job, source, output, checkpoint, pace, close_last_window
    )


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """Read a queue job's published messages. ``readings`` is null unless counting was enabled."""
    return spark.read.schema(RESULT_SCHEMA).parquet(output)


def stream_wall_clock_maxima(
    readings: DataFrame,
    checkpoint: str,
    size_ms: int = WINDOW_MS,
    count_readings: bool = False,
) -> DataFrame:
    """Compute the maximum reading per processing-time window.

    Windows are aligned to the job's first start time, which is stored in the checkpoint.
    """
    origin_ms = get_first_start_ms(readings.sparkSession, checkpoint)
    return stream_window_max(
        with_processing_time(readings), size_ms, origin_ms, count_readings
    )


def run_wall_clock_max(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = LIVE,
    address: str = SOURCE_ADDRESS,
    result_address: str = RESULT_ADDRESS,
    size_ms: int = WINDOW_MS,
    count_readings: bool = False,
) -> StreamingQuery:
    """Run the queue job in processing time, closing windows on schedule even when idle."""
    if not pace.every:
        raise ValueError(
            "A job on the live clock has to keep running; give it an interval."
        )
    readings = extract_queue_readings(read_message_stream(spark, source, pace), address)
    maxima = stream_wall_clock_maxima(readings, checkpoint, size_ms, count_readings)
    messages = with_address_folder(encode_results(maxima, result_address, size_ms))
    return run_to_files(messages, output, checkpoint, pace, (ADDRESS_FOLDER,))


def run_receiver(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    address: str = RESULT_ADDRESS,
) -> StreamingQuery:
    """Log each message sent to the result address once, as shown, malformed or discarded."""
    receipt_log = ArrivalLog(spark, output)
    outcomes = decode_results(
        filter_by_address(read_message_stream(spark, source, pace), address)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipt_log.add(batch_id, batch_df, once_per=["message_id"])

    return run_batches(outcomes, process_batch, output, checkpoint, pace)


def read_received(spark: SparkSession, output: str) -> DataFrame:
    """Read the receipt log written by ``run_receiver``."""
    return Log(spark, output, RECEIPT_SCHEMA).read()


def run_queue_round_trip(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    close_last_window: bool = False,
) -> list[StreamingQuery]:
    """Run the queue job into ``output/published`` and its receiver into ``output/received``."""
    published_path = f"{output}/published"
    return [
        run_queue_max(
            spark,
            source,
            published_path,
            f"{checkpoint}/max",
            pace,
            close_last_window=close_last_window,
        ),
        run_receiver(
            spark, published_path, f"{output}/received", f"{checkpoint}/receiver", pace
        ),
    ]
