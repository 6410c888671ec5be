"""Bitmap encoding of integer ID sets as 64-bit words.

Brokers assign IDs and offsets sequentially, so a window or partition needs only a few words, and
a duplicate row sets a bit that is already set. Sparse IDs also work but are less compact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(id_col: Column) -> Column:
    """Return the index of the bitmap word containing the ID, aliased as ``word``."""
    return F.shiftright(id_col, 6).alias("word")


def bit_position(id_col: Column) -> Column:
    """Return the bit position of the ID within its word."""
    return id_col.bitwiseAND(63).cast("int")


def bit_mask(id_col: Column) -> Column:
    """Return a 64-bit mask with only this ID's bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position(id_col))


def word_bits(id_col: Column) -> Column:
    """Aggregate the masks of IDs that share a word with bitwise OR, aliased as ``bits``."""
    return F.bit_or(bit_mask(id_col)).alias("bits")
