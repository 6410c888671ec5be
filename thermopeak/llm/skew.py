"""Skew-resistant grouping, joins and running totals for tables with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from thermopeak.session import materialize


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to partitions round-robin.

    With about as many groups as partitions, hashing would overload some and leave others empty.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    assigned_df = df.withColumn(
        "_task", F.pmod(group_col, F.lit(num_partitions)).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "_task").groupBy(
        "_task", group_col
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join to ``lookup_df``, which must be unique on ``join_key``.

    The salt is a hash of the ``salt_by`` column. Each lookup row is replicated only for the salts
    its key uses, so rare keys add no overhead. ``df`` is read twice.
    """
    num_salts = 4 * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def running_totals(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add an inclusive cumulative sum column for each named amount, ordered by ``order_by``.

    Rows are range-partitioned, summed within each partition, and offset by the totals of preceding
    partitions. The partitioning is materialized because Spark resamples range bounds on each run.
    """
    ranged_df = df.repartitionByRange(*order_by)
    ranged_df = materialize(ranged_df.withColumn("_range", F.spark_partition_id()))
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = ranged_df.groupBy("_range").agg(
        *(
            F.sum(F.sum(amount)).over(preceding).alias(name)
            for name, amount in amounts.items()
        )
    )
    cumulative = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.coalesce(name, F.lit(0)) + F.sum(amount).over(cumulative)
        for name, amount in amounts.items()
    }
    return (
        ranged_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(totals)
        .drop("_range")
    )
