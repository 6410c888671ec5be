"""Sketch-based aggregations that use fixed memory per group, regardless of its row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopeak.functions.times import HOUR_MS, floor_to, utc_day, window_start
from thermopeak.operators.joins import broadcast_if_small
from thermopeak.operators.readings import drop_anonymous
from thermopeak.operators.repeats import deduplicate_rows, deduplicate_messages
from thermopeak.operators.traffic import delay_ms
from thermopeak.sources.schemas import RECORD_ORDER

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers: at most 16 KB, for a standard error of 0.8 percent.
HLL_PRECISION = 14
HEAVY_KEY_BUCKETS = 4_096


def _quantile_columns(value: Column | str, **quantiles: float) -> list[Column]:
    """Return one column per quantile, all computed from a single sketch."""
    estimates = F.percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_reading_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of queue readings, along with the exact count and maximum."""
    return (
        deduplicate_messages(readings)
        .groupBy(window_start("arrived_at", HOUR_MS).alias("hour_start_ms"))
        .agg(
            F.count("*").alias("readings"),
            *_quantile_columns("reading", p50=0.5, p95=0.95, p99=0.99),
            F.max("reading").alias("max_reading"),
        )
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate record delay percentiles per topic and UTC arrival day."""
    timestamped = records.filter(F.col("record_ts").isNotNull())
    return (
        deduplicate_rows(
            timestamped.select("topic", *RECORD_ORDER, "record_ts"), "record_offset"
        )
        .groupBy("topic", utc_day("arrived_at"))
        .agg(
            F.count("*").alias("records"),
            *_quantile_columns(delay_ms(), p50_ms=0.5, p90_ms=0.9, p99_ms=0.99),
        )
    )


def build_publisher_sketches(messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of publisher IDs per address and hour."""
    return (
        drop_anonymous(messages)
        .groupBy("address", window_start("arrived_at", HOUR_MS).alias("hour_start_ms"))
        .agg(F.hll_sketch_agg("publisher_id", HLL_PRECISION).alias("sketch"))
    )


def active_publishers(sketches: DataFrame, period_ms: int) -> DataFrame:
    """Merge hourly sketches to estimate distinct publishers per address and whole-hour period."""
    period = floor_to(F.col("hour_start_ms"), period_ms).alias("period_start_ms")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("address", period).agg(estimate.alias("active_publishers"))


def find_heavy_hitters(records: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Return the keys with at least ``min_fraction`` of a partition's keyed rows, with counts.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter can only be in a
    heavy bucket, so the second pass shuffles only the keys in those buckets (Fang et al., 1998).
    """
    keyed = records.filter(F.col("record_key").isNotNull()).select(
        "partition_id",
        "record_key",
        F.pmod(F.xxhash64("record_key"), HEAVY_KEY_BUCKETS).alias("bucket"),
    )
    is_heavy = F.col("count") / F.col("partition_rows") >= min_fraction
    heavy_buckets = (
        keyed.groupBy("partition_id", "bucket")
        .count()
        .withColumn(
            "partition_rows", F.sum("count").over(Window.partitionBy("partition_id"))
        )
        .filter(is_heavy)
        .drop("count")
    )
    return (
        keyed.join(broadcast_if_small(heavy_buckets), ["partition_id", "bucket"])
        .groupBy("partition_id", "record_key", "partition_rows")
        .count()
        .filter(is_heavy)
        .select(
            "partition_id",
            F.hex("record_key").alias("key_hex"),
            F.col("count").alias("estimated_rows"),
            "partition_rows",
        )
    )
