"""Aggregate readings by their publishers' zones and compare them with zone limits.

The dimension tables grow with the fleet, so nothing here forces a broadcast. Readings are
pre-aggregated per publisher before joining a dimension table, which also removes join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.times import (
    HOUR_MS,
    MICROS_PER_MS,
    MICROS_PER_SECOND,
    utc_day,
)
from thermopeak.operators.graphs import connected_components, aggregate_subtrees
from thermopeak.operators.intervals import merge_events, merge_intervals
from thermopeak.operators.maxima import window_max
from thermopeak.operators.ordered import next_value, scan
from thermopeak.operators.repeats import deduplicate_messages
from thermopeak.session import materialize
from thermopeak.sources.schemas import MESSAGE_ORDER


def join_publisher_zones(publishers: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``zone_id``, ``parent_id`` and ``limit_c`` for every publisher in a known zone."""
    return publishers.join(zones, "zone_id").select(
        "publisher_id", "zone_id", "parent_id", "limit_c"
    )


def compute_zone_window_max(
    readings: DataFrame, publisher_zones: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute each zone's ``max_reading`` per window, along with its ``limit_c``."""
    return (
        window_max(readings, ["publisher_id"], size_ms)
        .join(publisher_zones, "publisher_id")
        .groupBy("zone_id", "window_start_ms")
        .agg(
            F.max("max_reading").alias("max_reading"), F.max("limit_c").alias("limit_c")
        )
    )


def _find_over_limit_windows(
    readings: DataFrame, publisher_zones: DataFrame, size_ms: int
) -> DataFrame:
    maxima = window_max(readings, ["publisher_id"], size_ms).join(
        publisher_zones, "publisher_id"
    )
    return maxima.filter(F.col("max_reading") > F.col("limit_c"))


def overheat_episodes(
    readings: DataFrame, publisher_zones: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Find runs of consecutive windows in which a publisher's maximum exceeded its zone's limit."""
    start = F.col("window_start_ms")
    over_limit = _find_over_limit_windows(
        readings, publisher_zones, size_ms
    ).withColumns({"start": start, "end": start})
    return merge_intervals(
        over_limit, ["publisher_id", "zone_id"], size_ms, max_reading=F.max
    ).select(
        "publisher_id",
        F.col("start").alias("start_ms"),
        (F.col("end") + size_ms).alias("end_ms"),
        "zone_id",
        F.col("max_reading").alias("peak_reading"),
    )


def compute_time_over_limit(
    readings: DataFrame, publisher_zones: DataFrame, max_hold_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute how long and by how much readings exceeded the limit, per publisher and UTC day.

    Each reading is carried forward until the next one, for at most ``max_hold_ms``.
    """
    arrival_micros = F.unix_micros("arrived_at")
    duration_micros = F.least(
        F.col("next_micros") - arrival_micros, F.lit(max_hold_ms * MICROS_PER_MS)
    )
    reading_durations = (
        scan(
            readings,
            ["publisher_id"],
            MESSAGE_ORDER,
            next_micros=next_value(arrival_micros),
        )
        .groupBy("publisher_id", utc_day("arrived_at"), "reading")
        .agg(F.sum(duration_micros).alias("held"))
    )
    excess = F.greatest(F.col("reading").cast("long") - F.col("limit_c"), F.lit(0))
    metrics_micros = {
        "observed_seconds": F.col("held"),
        "over_seconds": F.when(excess > 0, F.col("held")).otherwise(0),
        "degree_seconds": F.col("held").cast("decimal(17, 0)") * excess,
    }
    return (
        reading_durations.join(
            publisher_zones.filter(F.col("limit_c").isNotNull()), "publisher_id"
        )
        .groupBy("publisher_id", "utc_day")
        .agg(
            *(
                (F.sum(metric).cast("double") / MICROS_PER_SECOND).alias(name)
                for name, metric in metrics_micros.items()
            )
        )
    )


def compute_zone_tree_max(
    readings: DataFrame, publisher_zones: DataFrame, zones: DataFrame
) -> DataFrame:
    """Roll up the daily maximum over each zone and all of its descendants."""
    zone_totals = (
        deduplicate_messages(readings)
        .groupBy("publisher_id", utc_day("arrived_at"))
        .agg(F.max("reading").alias("max_reading"), F.count("*").alias("readings"))
        .join(publisher_zones, "publisher_id")
        .groupBy(F.col("zone_id").alias("node"), "utc_day")
        .agg(
            F.max("max_reading").alias("max_reading"),
            F.sum("readings").alias("readings"),
            F.lit(1).cast("long").alias("source_zones"),
        )
    )
    edges = zones.select(
        F.col("zone_id").alias("node"), F.col("parent_id").alias("parent")
    )
    subtree_totals = aggregate_subtrees(
        edges,
        materialize(zone_totals),
        ["utc_day"],
        max_reading=F.max,
        readings=F.sum,
        source_zones=F.sum,
    )
    return subtree_totals.withColumnRenamed("node", "zone_id").join(
        zones, "zone_id", "left_semi"
    )


def find_heat_incidents(readings: DataFrame, publisher_zones: DataFrame) -> DataFrame:
    """Group over-limit (zone, hour) cells into incidents using connected components.

    Cells are connected if their hours are equal or adjacent and their zones are in the same family
    (a zone and its children). Sibling pairs are never generated. Instead, a family's consecutive
    over-limit hours are merged into one interval, and each cell is an edge between the interval of
    the family rooted at its zone and that of the family rooted at its parent.
    """
    cells = materialize(
        _find_over_limit_windows(readings, publisher_zones, HOUR_MS)
        .groupBy("zone_id", "parent_id", F.col("window_start_ms").alias("hour"))
        .agg(F.max("max_reading").alias("peak"))
    )
    family_hours = cells.select(
        F.explode(F.array_compact(F.array("zone_id", "parent_id"))).alias("family"),
        F.col("hour").alias("start"),
        F.col("hour").alias("end"),
    )
    intervals = merge_events(family_hours, ["family"], HOUR_MS).select(
        "family",
        F.explode(F.sequence("start", "end", F.lit(HOUR_MS).cast("long"))).alias(
            "hour"
        ),
        F.struct("family", "start").alias("spell"),
    )
    edges = materialize(
        cells.join(intervals.toDF("zone_id", "hour", "node"), ["zone_id", "hour"]).join(
            intervals.toDF("parent_id", "hour", "neighbour"),
            ["parent_id", "hour"],
            "left",
        )
    )
    components = connected_components(edges.select("node", "neighbour"))
    return (
        edges.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("incident"))
        .agg(
            F.min("hour").alias("start_ms"),
            F.min(F.struct("hour", "zone_id"))["zone_id"].alias("first_zone_id"),
            (F.max("hour") + HOUR_MS).alias("end_ms"),
            F.count("*").alias("cells"),
            F.count_distinct("zone_id").alias("zone_count"),
            F.max("peak").alias("peak_reading"),
        )
        .drop("incident")
    )
