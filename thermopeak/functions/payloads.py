"""Decode payload bytes into readings and encode readings as bytes.

A valid reading is an optional sign followed by ASCII digits and fits in a signed 32-bit integer.
Unlike Spark's cast, parsing does not trim whitespace, because padding indicates a faulty producer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \A and \z, because $ also matches before a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
REPAIRABLE_PATTERN = r"\A[ \t\r\n]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\r\n]*\z"

# The two message body types that contain a payload: text and bytes.
VALUE_BODY = "value"
DATA_BODY = "data"


def utf8_text(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(raw_bytes.cast("string"))


def has_supported_body() -> Column:
    """Return whether a queue message has a value or data body. The result is never null."""
    return F.coalesce(F.col("body_kind").isin(VALUE_BODY, DATA_BODY), F.lit(False))


def message_payload() -> Column:
    """Return a queue message's payload as bytes, or null for an unsupported body."""
    body_kind = F.col("body_kind")
    return F.when(body_kind == VALUE_BODY, F.col("body_text").cast("binary")).when(
        body_kind == DATA_BODY, F.col("body_bytes")
    )


def message_text() -> Column:
    """Return a queue message's text, or null for an unsupported body or invalid UTF-8 bytes."""
    body_kind = F.col("body_kind")
    return F.when(body_kind == VALUE_BODY, F.col("body_text")).when(
        body_kind == DATA_BODY, utf8_text(F.col("body_bytes"))
    )


def is_integer(text: Column) -> Column:
    """Return whether the text is an integer of any magnitude."""
    return text.rlike(INTEGER_PATTERN)


def parse_reading(text: Column) -> Column:
    """Parse text as a reading, returning null if it is invalid."""
    return F.when(is_integer(text), text.try_cast("int"))


def repair_reading(text: Column) -> Column:
    """Return the floor of a padded or fractional number, or null if it cannot be repaired.

    Inspects the digits directly to avoid precision loss on very long or very small fractions.
    """
    integer_part = F.regexp_extract(text, REPAIRABLE_PATTERN, 1)
    has_negative_fraction = integer_part.startswith("-") & text.rlike(r"\.0*[1-9]")
    floor = F.try_subtract(
        integer_part.try_cast("long"), has_negative_fraction.cast("long")
    )
    return F.when(integer_part != "", floor.try_cast("int"))


def payload_fault(payload: Column) -> Column:
    """Return the payload's first validation error, or null if it is a valid reading."""
    text = payload.cast("string")
    return (
        F.when(payload.isNull(), "missing")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(~is_integer(text), "not_integer")
        .when(text.try_cast("int").isNull(), "out_of_range")
    )


def encode_reading(reading: Column) -> Column:
    """Encode a reading as the UTF-8 bytes of its shortest decimal representation."""
    return reading.cast("string").cast("binary")
