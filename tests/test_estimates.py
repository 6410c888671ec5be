"""Tests comparing approximate aggregations with exact results."""

import pytest
from pyspark.sql import functions as F

from tests.support import rows, select
from thermopeak.functions.times import DAY_MS
from thermopeak.operators import sketches
from thermopeak.plans import estimates


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    quantiles: list[int], values: list[int], probabilities: list[float]
) -> None:
    assert quantiles == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (probability + 0.001) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (probability - 0.001) * len(values) - 1
        )


def test_reading_quantiles(spark, data_dir):
    hourly_readings = select(
        data_dir,
        "SELECT hour_start_ms, list(reading) FROM queue_readings GROUP BY 1 ORDER BY 1",
    )
    actual = rows(estimates.approx_reading_quantiles(spark, data_dir))
    for (hour, count, *quantiles, max_reading), (expected_hour, values) in zip(
        actual, hourly_readings, strict=True
    ):
        assert (hour, count, max_reading) == (expected_hour, len(values), max(values))
        assert_quantiles(quantiles, values, [0.5, 0.95, 0.99])


def test_delay_quantiles(spark, data_dir):
    daily_delays = select(
        data_dir,
        """SELECT topic, arrived_at::DATE, list(arrived_us // 1000 - record_ms)
           FROM records WHERE record_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    actual = rows(estimates.approx_delay_quantiles(spark, data_dir))
    for (topic, day, count, *quantiles), (*group_key, delays) in zip(
        actual, daily_delays, strict=True
    ):
        assert (topic, day, count) == (*group_key, len(delays))
        assert_quantiles(quantiles, delays, [0.5, 0.9, 0.99])


def test_active_publishers(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT address, grain, epoch_ms(date_trunc(grain, arrived_at)),
                  count(DISTINCT publisher_id)
           FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM messages)
           WHERE publisher_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    actual = rows(estimates.approx_active_publishers(spark, data_dir))
    for (*period, estimate), (*expected_period, exact_count) in zip(
        actual, expected, strict=True
    ):
        assert period == expected_period
        assert estimate >= 1 and estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    messages_df = spark.range(600_000).select(
        F.lit("temperature").alias("address"),
        F.timestamp_seconds(F.col("id") / 30).alias("arrived_at"),
        (F.col("id") % 250_000).alias("publisher_id"),
    )
    hourly_df = sketches.build_publisher_sketches(messages_df)
    assert max(len(sketch) for (sketch,) in rows(hourly_df, "sketch")) < 17_000
    ((estimate,),) = rows(
        sketches.active_publishers(hourly_df, DAY_MS), "active_publishers"
    )
    assert estimate == pytest.approx(250_000, rel=0.03)


def test_heavy_keys(spark, data_dir):
    assert rows(estimates.approx_heavy_keys(spark, data_dir)) == select(
        data_dir,
        """SELECT partition_id, hex(record_key), count(*) AS key_rows,
                  sum(count(*)) OVER (PARTITION BY partition_id) AS all_rows
           FROM topic_records WHERE topic = 'kafka.temperature' AND record_key IS NOT NULL
           GROUP BY 1, 2 QUALIFY 100 * key_rows >= all_rows ORDER BY 1, 2""",
    )
