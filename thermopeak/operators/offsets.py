"""Offset operators for partitioned logs: gaps, consumer lag, stop offsets and offset assignment.

A topic has few partitions regardless of its size, so every partition is treated as a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import SOURCE_TOPIC
from thermopeak.functions.bitmaps import bit_position, word_bits, word_index
from thermopeak.functions.payloads import has_supported_body, message_payload
from thermopeak.operators.joins import join_dimension, broadcast_if_small
from thermopeak.operators.ordered import MAX, previous, row_number, scan, agg_cumulative
from thermopeak.operators.readings import decode_records
from thermopeak.operators.repeats import count_distinct_ids
from thermopeak.session import materialize
from thermopeak.sources.feeds import filter_by_topic
from thermopeak.sources.schemas import MESSAGE_ORDER, RECORD_IDENTITY

PARTITION_KEYS = ["topic", "partition_id"]


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between each partition's first and last offset.

    Offsets are packed into 64-bit words before the shuffle, and only words next to a gap are unpacked.
    """
    offset = F.col("record_offset")
    first_offset = F.col("first")
    last_offset = F.col("last")
    bitmap_words = records.groupBy(*PARTITION_KEYS, word_index(offset)).agg(
        word_bits(offset), F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    has_internal_gap = F.bit_count("bits") <= last_offset - first_offset
    present_offsets = F.filter(
        F.sequence(first_offset, last_offset),
        lambda x: F.getbit("bits", bit_position(x)) == 1,
    )
    prev_offset = F.coalesce(F.get("present", F.col("place") - 1), "last_before")
    return (
        scan(
            materialize(bitmap_words),
            PARTITION_KEYS,
            ["word"],
            last_before=previous(last_offset),
        )
        .filter(has_internal_gap | (F.col("last_before") + 1 < first_offset))
        .withColumn("present", present_offsets)
        .select("*", F.posexplode("present").alias("place", "record_offset"))
        .filter(prev_offset + 1 < offset)
        .select(
            *PARTITION_KEYS,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
        )
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the partition's log end offset and the consumer lag at the time of each commit.

    The as-of join is implemented as a running maximum over the union of records and commits.
    """
    log_appends = records.select(
        *PARTITION_KEYS, F.col("arrived_at").alias("at"), "record_offset"
    )
    is_commit = F.col("commit_id").isNotNull()
    timeline = (
        commits.withColumnRenamed("committed_at", "at")
        .unionByName(log_appends, allowMissingColumns=True)
        .withColumn("is_commit", is_commit.cast("int"))
        .withColumn("id", F.coalesce("commit_id", "record_offset"))
    )
    # On timestamp ties, sort commits after records so the log end offset includes those records.
    order_cols = ["at", "is_commit", "id"]
    log_end_offset = F.col("newest") + 1
    return (
        scan(
            timeline,
            PARTITION_KEYS,
            order_cols,
            newest=agg_cumulative(MAX, "record_offset"),
        )
        .filter(is_commit)
        .select(
            "commit_id",
            "group_name",
            *PARTITION_KEYS,
            log_end_offset.alias("log_end"),
            (log_end_offset - F.col("next_offset")).alias("lag_records"),
        )
    )


def get_committed_offsets(
    commits: DataFrame, consumer_group: str, topic: str
) -> DataFrame:
    """Return a group's latest committed ``next_offset`` per partition, even if rewound or null."""
    latest_commit = F.max(F.struct("committed_at", "commit_id", "next_offset"))
    return (
        filter_by_topic(commits, topic)
        .filter(F.col("group_name") == consumer_group)
        .groupBy("partition_id")
        .agg(latest_commit["next_offset"].alias("next_offset"))
    )


def find_stop_offsets(records: DataFrame, strict: bool = False) -> DataFrame:
    """Find where a strict consumer stops in each partition, and count processed and blocked records.

    With ``strict``, fail as that consumer would, with an error identifying a malformed record.
    """
    offset = F.col("record_offset")
    stop_offset = F.col("stop_offset")
    is_malformed = F.col("reading").isNull()
    parsed = decode_records(records, strict)
    stop_offsets = (
        parsed.filter(is_malformed)
        .groupBy(*PARTITION_KEYS)
        .agg(F.min(offset).alias("stop_offset"))
    )
    flags = {
        "passes": stop_offset.isNull() | (offset < stop_offset),
        "waits": offset > stop_offset,
        "is_bad": is_malformed,
    }
    flagged = parsed.join(
        broadcast_if_small(stop_offsets), PARTITION_KEYS, "left"
    ).withColumns(flags)

    def count_flagged_records(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("count")).otherwise(0))

    return (
        count_distinct_ids(
            flagged,
            [*PARTITION_KEYS, "stop_offset", *flags],
            ["record_offset"],
            reading=F.max,
        )
        .groupBy(*PARTITION_KEYS, "stop_offset")
        .agg(
            count_flagged_records("passes").alias("passed"),
            F.max(F.when(F.col("passes"), F.col("reading"))).alias("max_passed"),
            count_flagged_records("waits").alias("blocked"),
            count_flagged_records("is_bad").alias("bad_records"),
        )
    )


def with_partition_time(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add each partition's running maximum ``record_ts``, in offset order."""
    running_max_ts = agg_cumulative(MAX, "record_ts")
    return scan(
        readings, ["partition_id"], ["record_offset"], partition_time=running_max_ts
    )


def with_replay_order(readings: DataFrame) -> DataFrame:
    """Merge one topic's partitions by ``partition_time``, and number the readings as ``replay_no``.

    Partition time is non-decreasing within a partition, so offset order is preserved.
    """
    order_cols = ["partition_time", *RECORD_IDENTITY]
    return scan(
        materialize(with_partition_time(readings)),
        [],
        order_cols,
        replay_no=row_number(),
    )


def messages_to_records(
    messages: DataFrame,
    publishers: DataFrame,
    topic: str = SOURCE_TOPIC,
    num_partitions: int = 8,
) -> DataFrame:
    """Convert queue messages to topic records keyed by sensor, assigning offsets in arrival order.

    Payloads pass through unparsed. Each key hashes to one partition; records with a null key are
    spread across all partitions.
    """
    publisher_keys = publishers.select(
        "publisher_id", F.col("sensor_key").cast("binary").alias("record_key")
    )
    key = F.col("record_key")
    partition_hash = F.when(
        key.isNull(), F.xxhash64("arrived_at", "message_id")
    ).otherwise(F.xxhash64(key))
    payloads = messages.filter(has_supported_body()).select(
        *MESSAGE_ORDER, "publisher_id", message_payload().alias("record_value")
    )
    partitioned = materialize(
        join_dimension(payloads, publisher_keys, "publisher_id", "left")
        .withColumn("partition_id", F.pmod(partition_hash, num_partitions))
        .drop("publisher_id")
    )
    return scan(
        partitioned, ["partition_id"], MESSAGE_ORDER, place=row_number()
    ).select(
        (F.col("place") - 1).alias("record_offset"),
        F.lit(topic).alias("topic"),
        "partition_id",
        "record_key",
        "record_value",
        F.col("arrived_at").alias("record_ts"),
        "arrived_at",
        "message_id",
    )
