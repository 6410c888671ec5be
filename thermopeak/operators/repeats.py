"""Deduplication operators for brokers with at-least-once delivery.

All reduce heavily duplicated messages before the shuffle to avoid overloading a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.functions.bitmaps import word_bits, word_index
from thermopeak.functions.folds import Aggregate, build_aggregations
from thermopeak.operators.slices import colocate_duplicates


def deduplicate_rows(rows: DataFrame, id_col: str) -> DataFrame:
    """Drop exact duplicates, assuming few distinct rows share the same integer ``id_col``.

    Nearly all rows in a feed are distinct, so a plain ``distinct`` would hold a task's entire
    input in a hash table before the shuffle while barely reducing the shuffle size.
    """
    return colocate_duplicates(rows, id_col).distinct()


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate queue messages or readings by ``message_id``."""
    return colocate_duplicates(messages, "message_id").dropDuplicates(["message_id"])


def count_distinct_ids(
    rows: DataFrame, keys: Sequence[str], identity: Sequence[str], /, **folds: Aggregate
) -> DataFrame:
    """Compute the exact ``count`` of distinct IDs per key, and aggregate other columns with ``folds``.

    The last ``identity`` column must be an integer ID. It is shuffled as a bitmap, not row by row.
    """
    *scope_cols, id_col = identity
    return (
        rows.groupBy(*keys, *scope_cols, word_index(F.col(id_col)))
        .agg(word_bits(F.col(id_col)), *build_aggregations(folds))
        .groupBy(*keys)
        .agg(F.sum(F.bit_count("bits")).alias("count"), *build_aggregations(folds))
    )
