"""Kafka-backed versions of the queue job, the topic job and its update consumer."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import (
    RESULT_ADDRESS,
    RESULT_TOPIC,
    RETENTION_MS,
    SOURCE_ADDRESS,
    SOURCE_TOPIC,
    TOPIC_WINDOW_MS,
)
from thermopeak.operators.lateness import is_past_deadline
from thermopeak.operators.offsets import with_partition_time
from thermopeak.operators.readings import (
    extract_queue_readings,
    rekey,
    extract_topic_readings,
)
from thermopeak.operators.results import encode_results
from thermopeak.sources import brokers
from thermopeak.sources.brokers import Broker
from thermopeak.sources.schemas import RECORD_IDENTITY
from thermopeak.sources.tables import Table
from thermopeak.streaming.queue_max import stream_wall_clock_maxima
from thermopeak.streaming.runner import LIVE, StreamConfig, start_query
from thermopeak.streaming.topic_max import (
    consume_updates,
    build_window_updates,
    compact_window_state,
)

SendFn = Callable[[DataFrame], None]

_MIN_EPOCH_US = -(2**62)


def start_queue_job(
    kafka_df: DataFrame,
    send: SendFn,
    checkpoint: str,
    address: str,
    result_address: str,
) -> StreamingQuery:
    """Start the processing-time queue job, transforming Kafka source rows into Kafka sink rows."""
    maxima = stream_wall_clock_maxima(
        extract_queue_readings(brokers.kafka_to_messages(kafka_df), address), checkpoint
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        send(brokers.messages_to_kafka(messages))

    writer = encode_results(maxima, result_address).writeStream.foreachBatch(
        process_batch
    )
    return start_query(writer, checkpoint, LIVE)


def start_topic_job(
    kafka_df: DataFrame,
    send: SendFn,
    checkpoint: str,
    topic: str,
    result_topic: str,
    pace: StreamConfig,
    in_order: bool = False,
) -> StreamingQuery:
    """Start the topic job, transforming Kafka source rows into Kafka sink rows.

    Kafka provides no ordering across partitions, and one partition may be days ahead of another
    within a batch. A reading therefore expires based only on its own partition's time, regardless
    of batch boundaries. Since any partition can still deliver readings for an old window, the
    maximum of every window is retained in state, which grows by 17 rows per day.
    """
    state_table = Table(kafka_df.sparkSession, f"{checkpoint}/winners")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.includes(batch_id):
            return
        has_state = state_table.latest() is not None
        positions = state_table.note() if has_state else {}
        new_readings = _resume_partitions(batch_df.persist(), positions).persist()
        try:
            end_positions = new_readings.groupBy(
                F.col("partition_id").cast("string")
            ).agg(F.array(F.max("record_offset"), F.max(F.unix_micros("arrived_at"))))
            positions = positions | dict(end_positions.collect())
            unexpired_df = new_readings.filter(
                ~is_past_deadline(F.col("arrived_at"), TOPIC_WINDOW_MS, RETENTION_MS)
            )
            df = unexpired_df.withColumns({"carried": F.lit(False), "others": F.lit(0)})
            if has_state:
                min_timestamp = F.timestamp_micros(F.lit(_MIN_EPOCH_US))
                state_columns = {"carried": F.lit(True), "arrived_at": min_timestamp}
                df = df.unionByName(state_table.read().withColumns(state_columns))
            updates = build_window_updates(df, result_topic, TOPIC_WINDOW_MS)
            send(brokers.updates_to_kafka(updates, in_order))
            state_df = compact_window_state(df, TOPIC_WINDOW_MS).drop("arrived_at")
            state_table.replace(state_df, number=batch_id, note=positions)
        finally:
            new_readings.unpersist()
            batch_df.unpersist()

    readings = rekey(extract_topic_readings(brokers.kafka_to_records(kafka_df), topic))
    return start_query(
        readings.writeStream.foreachBatch(process_batch), checkpoint, pace
    )


def _resume_partitions(
    readings: DataFrame, positions: dict[str, list[int]]
) -> DataFrame:
    """Return readings past the saved offsets, with ``arrived_at`` set to the partition time.

    ``positions`` maps each partition ID to its last offset and its time in epoch microseconds.
    """
    saved_position = F.map_from_arrays(
        F.lit(list(positions)).cast("array<long>"),
        F.lit(list(positions.values())).cast("array<array<long>>"),
    )[F.col("partition_id")]
    new_readings = readings.filter(
        saved_position.isNull() | (F.col("record_offset") > saved_position[0])
    )
    arrival_time = F.greatest("partition_time", F.timestamp_micros(saved_position[1]))
    return (
        with_partition_time(new_readings)
        .withColumn("arrived_at", arrival_time)
        .drop("partition_time")
    )


def start_update_consumer(
    kafka_df: DataFrame, output: str, checkpoint: str, pace: StreamConfig
) -> StreamingQuery:
    """Consume Kafka source rows, keeping each window's latest update by update number."""
    records = brokers.kafka_to_records(kafka_df, brokers.parse_update_number())
    return consume_updates(
        records, ["update_no", *RECORD_IDENTITY], output, checkpoint, pace
    )


def _resolve_broker(
    servers: str | None, config: str | None, env_broker: Broker | None
) -> Broker:
    if not (servers or env_broker):
        raise ValueError("Name the brokers, or set KAFKA_BOOTSTRAP_SERVERS.")
    return (
        Broker.configured(servers or env_broker.servers, config)
        if servers or config
        else env_broker
    )


def run_live_queue_max(
    spark: SparkSession,
    checkpoint: str,
    servers: str | None = None,
    config: str | None = None,
    address: str = SOURCE_ADDRESS,
    result_address: str = RESULT_ADDRESS,
) -> StreamingQuery:
    """Run the queue job on Kafka, mapping each address to a topic of the same name.

    ``config`` is a client configuration file. Both it and ``servers`` default to the values set in
    the environment.
    """
    broker = _resolve_broker(servers, config, brokers.resolve_queue_broker())
    kafka_df = broker.subscribe(spark, address)
    return start_queue_job(kafka_df, broker.send, checkpoint, address, result_address)


def run_live_topic_max(
    spark: SparkSession,
    checkpoint: str,
    servers: str | None = None,
    config: str | None = None,
    pace: StreamConfig = LIVE,
    topic: str = SOURCE_TOPIC,
    result_topic: str = RESULT_TOPIC,
    in_order: bool = False,
) -> StreamingQuery:
    """Run the topic job against the given brokers, falling back to those set in the environment.

    Updates are sent in parallel with their update number in a header. With ``in_order``, each
    window is sent by a single task, for compacted topics and consumers that rely on offset order.
    """
    broker = _resolve_broker(servers, config, brokers.resolve_topic_broker())
    kafka_df = broker.subscribe(spark, topic)
    return start_topic_job(
        kafka_df, broker.send, checkpoint, topic, result_topic, pace, in_order
    )


def run_live_update_consumer(
    spark: SparkSession,
    output: str,
    checkpoint: str,
    servers: str | None = None,
    config: str | None = None,
    pace: StreamConfig = LIVE,
    topic: str = RESULT_TOPIC,
) -> StreamingQuery:
    """Maintain a table of each window's latest update from the live topic job."""
    kafka_df = _resolve_broker(
        servers, config, brokers.resolve_topic_broker()
    ).subscribe(spark, topic)
    return start_update_consumer(kafka_df, output, checkpoint, pace)
