"""Joins between a large, skewed DataFrame and a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.session import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 1,000.
HOT_KEY_SHARE = 0.001


def _measure_size_bytes(df: DataFrame) -> int:
    """Return the DataFrame's JSON-serialized size, which approximates its size in memory."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and broadcast it if it fits within ``max_bytes``.

    Spark cannot estimate the size of an aggregate and would shuffle the large side before learning
    it. Above the threshold the join does shuffle, and adaptive query execution handles the skew.
    """
    df = materialize(df)
    return F.broadcast(df) if _measure_size_bytes(df) <= max_bytes else df


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join fact rows to a dimension table with unique join keys.

    A small dimension is broadcast in full. For a large one, only the hot keys are broadcast, so
    that rows with a hot key (such as a gateway's) or a null key bypass the shuffle join.
    """
    if _measure_size_bytes(dim_df) <= max_bytes:
        return fact_df.join(F.broadcast(dim_df), join_key, how)
    (hot_keys,) = (
        fact_df.dropna(subset=join_key).freqItems([join_key], HOT_KEY_SHARE).first()
    )
    is_hot_key = F.col(join_key).isNull() | F.col(join_key).isin(hot_keys)
    return (
        fact_df.filter(is_hot_key)
        .join(F.broadcast(dim_df.filter(is_hot_key)), join_key, how)
        .union(fact_df.filter(~is_hot_key).join(dim_df, join_key, how))
    )
