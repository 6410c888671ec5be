"""Test the data skew helpers against their unoptimized equivalents."""

import itertools

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import in_order
from tests.support import settings
from thermopeak.llm.skew import (
    group_round_robin,
    running_totals,
    salted_join,
    shuffle_partitions,
)


def test_round_robin_balances_whole_groups_in_one_shuffle(spark, capsys):
    n_partitions = shuffle_partitions(spark)
    df = spark.range(20 * n_partitions).withColumn(
        "shard", F.col("id") % (2 * n_partitions)
    )
    groups = group_round_robin(df, "shard")
    group_sizes = groups.applyInArrow(
        lambda group: pa.table({"size": [len(group)]}), "size long"
    )
    group_sizes.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    actual = group_sizes.select(F.spark_partition_id(), "size").collect()
    assert in_order(actual) == [
        (partition_id, 10) for partition_id in range(n_partitions) for _ in range(2)
    ]


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(300).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, nullif(id % 7, 5))")
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS value")
    for how in ("inner", "left"):
        actual = salted_join(skewed_df, lookup_df, "key", "id", how)
        assert in_order(actual.collect()) == in_order(
            skewed_df.join(lookup_df, "key", how).collect()
        )


def test_running_totals_accumulate_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = running_totals(spark.range(500), ["id"], total=F.col("id")).collect()
    assert in_order(actual) == list(enumerate(itertools.accumulate(range(500))))
