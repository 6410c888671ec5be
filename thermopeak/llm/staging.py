"""Staging tables in shared storage that truncate lineage and survive executor loss."""

import contextlib
import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from thermopeak.session import scratch_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextlib.contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame until exit. Materialize anything needed later."""
    with scratch_folder(spark) as folder:
        paths = (f"{folder}/{table_id}" for table_id in itertools.count())

        def stage(df: DataFrame) -> DataFrame:
            path = next(paths)
            with releasing_shuffles(spark):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield stage
