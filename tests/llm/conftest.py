"""Spark configuration for the corpus tests."""

from collections.abc import Iterator

import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use fewer shuffle partitions to reduce task overhead across the operators' many small stages."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
