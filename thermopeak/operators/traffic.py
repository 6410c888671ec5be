"""Metrics for address traffic, publisher health, sensor clock skew and feed reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.functions.times import HOUR_MS, MINUTE_MS, window_start
from thermopeak.operators.maxima import window_max
from thermopeak.operators.ordered import (
    SUM,
    agg_following,
    previous,
    scan,
    agg_cumulative,
)
from thermopeak.operators.readings import (
    decode_messages,
    drop_anonymous,
    with_record_text,
)
from thermopeak.operators.repeats import count_distinct_ids
from thermopeak.session import materialize
from thermopeak.sources.schemas import RECORD_ORDER


def delay_ms() -> Column:
    """Return the delay from a record's sender timestamp to broker arrival; it may be negative."""
    return F.unix_millis("arrived_at") - F.unix_millis("record_ts")


def summarize_address_traffic(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count hourly messages, redeliveries and senders per address, and join its declaration."""
    keys = ["address", "hour_start_ms"]
    hourly = messages.withColumns(
        {"hour_start_ms": window_start("arrived_at", HOUR_MS), "deliveries": F.lit(1)}
    )
    traffic = (
        count_distinct_ids(hourly, keys, ["message_id"], deliveries=F.sum)
        .join(
            hourly.groupBy(*keys).agg(
                F.count_distinct("publisher_id").alias("senders")
            ),
            keys,
        )
        .select(
            *keys,
            F.col("count").alias("messages"),
            (F.col("deliveries") - F.col("count")).alias("redeliveries"),
            "senders",
        )
    )
    declarations = addresses.select(
        "address",
        F.lit(True).alias("declared"),
        "spec.store_and_forward",
        "spec.multicast",
    )
    return traffic.join(declarations, "address", "left").fillna({"declared": False})


def publisher_health(messages: DataFrame, publishers: DataFrame) -> DataFrame:
    """Count messages by decode status for every registered or observed publisher."""
    statuses = {"valid": "ok", "malformed": "malformed", "unsupported": "unsupported"}
    message_stats = (
        decode_messages(drop_anonymous(messages))
        .groupBy("message_id", "publisher_id", "arrived_at", "status")
        .agg(F.count("*").alias("deliveries"))
        .groupBy("publisher_id")
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in statuses.items()
            ),
            F.sum(F.col("deliveries") - 1).alias("redeliveries"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    registered = publishers.select(
        "publisher_id", F.lit(True).alias("registered"), "protocol"
    )
    defaults = {"registered": False, "redeliveries": 0, **dict.fromkeys(statuses, 0)}
    return registered.join(message_stats, "publisher_id", "full").fillna(defaults)


def compute_clock_skew(records: DataFrame) -> DataFrame:
    """Compute delay statistics and count backward clock steps for each sensor in one topic.

    Every delay may be distinct, so the exact median uses cumulative counts over a histogram rather
    than an aggregate that would hold all of a high-volume sensor's delays in memory.
    """
    timestamped = (
        with_record_text(records)
        .select("sensor_key", *RECORD_ORDER, "record_ts")
        .filter(F.col("sensor_key").isNotNull() & F.col("record_ts").isNotNull())
    )
    histogram = (
        scan(
            timestamped, ["sensor_key"], RECORD_ORDER, previous_ts=previous("record_ts")
        )
        .groupBy("sensor_key", delay_ms().alias("delay"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("record_ts") < F.col("previous_ts")).alias("backward"),
        )
    )
    ranked = scan(
        materialize(histogram),
        ["sensor_key"],
        ["delay"],
        up_to=agg_cumulative(SUM, "records"),
        above=agg_following(SUM, "records"),
    )
    at_or_above_median = F.col("up_to") >= F.zeroifnull("above")
    return ranked.groupBy("sensor_key").agg(
        F.sum("records").alias("records"),
        F.min("delay").alias("min_delay_ms"),
        F.min(F.when(at_or_above_median, F.col("delay"))).alias("median_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
        F.sum("backward").alias("backward_steps"),
    )


def get_sensor_keys(publishers: DataFrame) -> DataFrame:
    """Return the ``sensor_key`` of each publisher that has one."""
    return publishers.filter(F.col("sensor_key").isNotNull()).select(
        "publisher_id", "sensor_key"
    )


def reconcile_feeds(
    queue_readings: DataFrame,
    topic_readings: DataFrame,
    publishers: DataFrame,
    size_ms: int = MINUTE_MS,
) -> DataFrame:
    """Compare per-window maxima for sensors that have readings in both feeds."""
    publisher_maxima = window_max(queue_readings, ["publisher_id"], size_ms)
    queue_maxima = publisher_maxima.join(get_sensor_keys(publishers), "publisher_id")
    topic_maxima = window_max(topic_readings, ["sensor_key"], size_ms, "record_ts")
    windows = materialize(
        queue_maxima.withColumnRenamed("max_reading", "queue_max")
        .unionByName(topic_maxima.withColumnRenamed("max_reading", "topic_max"), True)
        .groupBy("sensor_key", "window_start_ms")
        .agg(
            F.max("queue_max").alias("queue_max"), F.max("topic_max").alias("topic_max")
        )
    )
    common_sensors = (
        windows.groupBy("sensor_key")
        .agg(F.least(F.count("queue_max"), F.count("topic_max")).alias("fewest"))
        .filter(F.col("fewest") > 0)
    )
    outcome = (
        F.when(F.col("topic_max").isNull(), "queue_only")
        .when(F.col("queue_max").isNull(), "topic_only")
        .when(F.col("queue_max") == F.col("topic_max"), "equal")
        .otherwise("different")
    )
    return windows.join(common_sensors, "sensor_key", "left_semi").withColumn(
        "outcome", outcome
    )
