"""Tests that the amount of data per task stays bounded as the input grows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    write_input_file,
    make_message,
    rows,
    settings,
    task_metrics,
)
from thermopeak.operators import series
from thermopeak.operators.repeats import deduplicate_rows
from thermopeak.operators.slices import MIN_SLICE_ROWS_SETTING
from thermopeak.plans import estimates, intake
from thermopeak.streaming.copies import read_archive, run_queue_archive

TASK_ROWS = 1_000
MESSAGE_COUNT = 30_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    overrides = {
        "spark.thermopeak.taskRows": str(TASK_ROWS),
        MIN_SLICE_ROWS_SETTING: "256",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory) -> str:
    """Write a skewed queue feed with a few redeliveries and one heavily duplicated message."""
    data_dir = tmp_path_factory.mktemp("flooded")
    messages = [make_message(n, n / 10, n % 100) for n in range(MESSAGE_COUNT)]
    write_input_file(
        data_dir,
        "queue_messages",
        messages + messages[::100] + messages[7:8] * 10 * TASK_ROWS,
    )
    return str(data_dir)


def max_shuffle_records_read(tasks: list[dict]) -> int:
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


@pytest.mark.parametrize("step_ms", [2_500, 1])
def test_trailing_max_sorts_with_bounded_task_size(spark, step_ms):
    readings = spark.range(MESSAGE_COUNT).select(
        F.col("id").alias("message_id"),
        F.least("id", F.lit(0)).alias("publisher_id"),
        F.timestamp_millis(F.col("id") * step_ms).alias("arrived_at"),
        (-F.col("id")).cast("int").alias("reading"),
    )
    actual = rows(
        series.trailing_max(readings).withColumn("task", F.spark_partition_id())
    )
    window_rows = 5_000 // step_ms
    expected = [
        (n, 0, -n, min(window_rows - 1 - n, 0), min(n + 1, window_rows))
        for n in range(MESSAGE_COUNT)
    ]
    assert [row[:-1] for row in actual] == expected
    assert max(Counter(row[-1] for row in actual).values()) < 2 * TASK_ROWS


def test_archive_write_avoids_in_memory_sort(spark, tmp_path):
    messages = [
        make_message(n, 86_400 * (n % 4), 20, address=f"line{n % 5}")
        for n in range(200)
    ]
    source = write_input_file(tmp_path, "queue_messages", messages)
    original_conf = spark.conf.getAll
    with task_metrics(spark, tmp_path / "events") as tasks:
        run_queue_archive(
            spark, source, f"{tmp_path}/archive", f"{tmp_path}/checkpoint"
        )
    assert {task["Peak Execution Memory"] for task in tasks} == {0}
    assert rows(read_archive(spark, f"{tmp_path}/archive").drop("utc_day")) == messages
    assert spark.conf.getAll == original_conf


def test_archive_handles_more_partitions_than_concurrent_writers(spark, tmp_path):
    messages = [make_message(n, n, 20, address=f"line{n % 70}") for n in range(200)]
    source = write_input_file(tmp_path, "queue_messages", messages)
    run_queue_archive(spark, source, f"{tmp_path}/archive", f"{tmp_path}/checkpoint")
    assert rows(read_archive(spark, f"{tmp_path}/archive").drop("utc_day")) == messages


def test_decode_readings_deduplicates_with_bounded_task_size(
    spark, flooded_dir, tmp_path
):
    with task_metrics(spark, tmp_path / "events") as tasks:
        decoded = intake.decode_readings(spark, flooded_dir, str(tmp_path))
    assert assert_matches_sql(decoded, "decode_readings", flooded_dir) == MESSAGE_COUNT
    assert max_shuffle_records_read(tasks) < 3 * TASK_ROWS


def test_deduplication_keeps_distinct_rows_with_shared_or_null_ids_under_skew(spark):
    data = [(n // 2, n) for n in range(3 * TASK_ROWS)] + [(None, 0), (None, 1)]
    skewed_df = spark.createDataFrame(
        data * 2 + data[:1] * TASK_ROWS, "id BIGINT, value BIGINT"
    )
    assert rows(deduplicate_rows(skewed_df, "id")) == data


def test_quantiles_count_each_message_once_with_bounded_task_size(
    spark, flooded_dir, tmp_path
):
    with task_metrics(spark, tmp_path / "events") as tasks:
        ((_, count, p50, p95, p99, max_reading),) = rows(
            estimates.approx_reading_quantiles(spark, flooded_dir)
        )
    assert (count, max_reading) == (MESSAGE_COUNT, 99)
    assert p50 in (49, 50) and p95 in (94, 95) and p99 in (98, 99)
    assert max_shuffle_records_read(tasks) < 3 * TASK_ROWS
