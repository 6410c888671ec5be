"""Tests that lookup joins return the same rows above and below the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from tests.support import rows, settings
from thermopeak.operators.joins import join_dimension, broadcast_if_small
from thermopeak.operators.repeats import count_distinct_ids


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("size", "width", "broadcast"), [(10, 10, True), (100, 10, False), (10, 500, False)]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, capsys, size, width, broadcast
):
    lookup_df = spark.range(size).withColumn("text", F.lit("x" * width))
    joined_df = spark.range(100).join(
        broadcast_if_small(lookup_df, max_bytes=1_000), "id"
    )
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    assert joined_df.count() == size


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_bytes", [1_000, 1_000_000])
def test_dimension_join_matches_plain_join_and_distributes_skewed_keys(
    spark, how, max_bytes
):
    skewed_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    messages_df = spark.range(9_000, numPartitions=8).withColumn("key", skewed_key)
    dimension_df = spark.range(5_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("entry")
    )
    joined_df = join_dimension(messages_df, dimension_df, "key", how, max_bytes)
    assert rows(joined_df) == rows(messages_df.join(dimension_df, "key", how))
    with_partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
    assert len(set(rows(with_partition_id_df.filter("key = 7"), "task"))) == 8


def test_bitmap_distinct_count_handles_duplicates_across_int64_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 1, 63, 63, 64, 2**40, 2**63 - 1, 2**63 - 1]
    data = [
        ("a", partition, record_id) for record_id in ids for partition in (0, 1)
    ] + [("b", 0, 5)] * 3
    df = spark.createDataFrame(data, "key STRING, part INT, id BIGINT")
    assert rows(count_distinct_ids(df, ["key"], ["part", "id"])) == [
        ("a", 20),
        ("b", 1),
    ]
