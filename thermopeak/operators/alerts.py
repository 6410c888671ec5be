"""Per-publisher alert rules for record highs, limit breaches and rapid rises.

The streaming alerts apply these to each micro-batch. Running them on a stored table produces the
same rows in a single batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.times import utc_day, window_start
from thermopeak.operators.joins import join_dimension
from thermopeak.operators.ordered import MAX, agg_preceding, previous, scan
from thermopeak.operators.readings import drop_anonymous
from thermopeak.sources.schemas import MESSAGE_ORDER

RAISED, CLEARED = "raised", "cleared"


def find_record_highs(readings: DataFrame) -> DataFrame:
    """Return readings that set a new high per publisher and ``utc_day``, with ``previous_max``."""
    with_previous_max = scan(
        readings.select("*", utc_day("arrived_at")),
        ["publisher_id", "utc_day"],
        MESSAGE_ORDER,
        previous_max=agg_preceding(MAX, "reading"),
    )
    previous_max = F.col("previous_max")
    return with_previous_max.filter(
        previous_max.isNull() | (F.col("reading") > previous_max)
    )


def find_alert_triggers(
    readings: DataFrame, limits: DataFrame, clear_margin: int
) -> DataFrame:
    """Return readings that set their publisher's ``alert`` state, regardless of the prior state.

    An alert is raised above the zone's limit and cleared ``clear_margin`` or more degrees below it.
    """
    excess = F.col("reading").cast("long") - F.col("limit_c")
    alert = F.when(excess > 0, RAISED).when(excess <= -clear_margin, CLEARED)
    triggers = join_dimension(readings, limits, "publisher_id").filter(
        alert.isNotNull()
    )
    return triggers.select(*readings.columns, alert.alias("alert"))


def find_alert_transitions(triggers: DataFrame) -> DataFrame:
    """Return triggers that change a publisher's alert state. The initial state is cleared."""
    with_state = scan(
        triggers, ["publisher_id"], MESSAGE_ORDER, state=previous("alert")
    )
    return with_state.filter(
        F.col("alert") != F.coalesce("state", F.lit(CLEARED))
    ).drop("state")


def rapid_rises(
    readings: DataFrame, min_rise: int, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Return windows whose maximum exceeds the preceding window's by at least ``min_rise``.

    A sliding window of twice the size covers each pair of adjacent windows, so this needs one
    aggregation and no join. Anonymous readings are excluded.
    """
    windowed = drop_anonymous(readings).select(
        "publisher_id",
        "reading",
        window_start("arrived_at", size_ms),
        F.window(
            "arrived_at", f"{2 * size_ms} milliseconds", f"{size_ms} milliseconds"
        ),
    )
    in_first_half = F.col("window_start_ms") == F.unix_millis("window.start")
    return (
        windowed.groupBy("publisher_id", "window")
        .agg(
            F.max(F.when(in_first_half, F.col("reading"))).alias("previous_max"),
            F.max(F.when(~in_first_half, F.col("reading"))).alias("max_reading"),
        )
        .select(
            "publisher_id",
            (F.unix_millis("window.start") + size_ms).alias("window_start_ms"),
            "previous_max",
            "max_reading",
            (F.col("max_reading").cast("long") - F.col("previous_max")).alias("rise"),
        )
        .filter(F.col("rise") >= min_rise)
    )
