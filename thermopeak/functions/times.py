"""Window and date expressions based on epoch time, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = SECOND_MS * MICROS_PER_MS


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``, toward negative infinity."""
    if step <= 0:
        raise ValueError(f"A window or step must be positive, not {step}.")
    return value - F.pmod(value, step)


def window_start(time: Column | str, size_ms: int) -> Column:
    """Return ``window_start_ms`` for the epoch-aligned window [start, end) containing ``time``."""
    return floor_to(F.unix_millis(time), size_ms).alias("window_start_ms")


def epoch_day(epoch_ms: Column) -> Column:
    """Return the number of whole days since 1970-01-01 UTC."""
    return F.floor(epoch_ms / DAY_MS)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp, aliased as ``utc_day``."""
    return F.date_from_unix_date(epoch_day(F.unix_millis(time)).cast("int")).alias(
        "utc_day"
    )
