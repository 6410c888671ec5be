"""Result record key encoding: a UTF-8 name followed by the window start as 8 big-endian bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermopeak.functions.payloads import utf8_text

START_BYTES = 8


def pack_window_key(name: Column, start_ms: Column) -> Column:
    """Encode a name and a window start (signed epoch milliseconds) as a binary key."""
    return F.concat(
        name.cast("binary"), F.unhex(F.lpad(F.hex(start_ms), 2 * START_BYTES, "0"))
    )


def key_name(key: Column) -> Column:
    """Return the key's name (possibly empty), or null for a truncated key or non-UTF-8 name."""
    name_length = F.octet_length(key) - START_BYTES
    return F.when(name_length >= 0, utf8_text(F.substring(key, 1, name_length)))


def key_window_start(key: Column) -> Column:
    """Return the key's window start, or null if the key is too short."""
    signed_decimal = F.conv(F.hex(F.substring(key, -START_BYTES, START_BYTES)), 16, -10)
    return F.when(F.octet_length(key) >= START_BYTES, signed_decimal.cast("long"))
