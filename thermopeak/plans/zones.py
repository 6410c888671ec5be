"""Plans that aggregate stored readings by zone and check them against zone limits."""

from pyspark.sql import DataFrame, SparkSession

from thermopeak.operators import zones
from thermopeak.operators.readings import extract_publisher_readings
from thermopeak.sources.feeds import read_table


def _load_readings_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dimensions = (read_table(spark, data_dir, name) for name in ("publishers", "zones"))
    readings = extract_publisher_readings(read_table(spark, data_dir, "queue_messages"))
    return readings, zones.join_publisher_zones(*dimensions)


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five-second maxima above a zone's limit, each with its start, end and peak."""
    return zones.overheat_episodes(*_load_readings_and_zones(spark, data_dir))


def time_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long and by how much each publisher exceeded its zone's limit per day."""
    return zones.compute_time_over_limit(*_load_readings_and_zones(spark, data_dir))


def zone_tree_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily maxima through the hierarchy, so that each zone includes its descendants."""
    readings, publisher_zones = _load_readings_and_zones(spark, data_dir)
    return zones.compute_zone_tree_max(
        readings, publisher_zones, read_table(spark, data_dir, "zones")
    )


def heat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group over-limit hours of neighbouring zones, so that one heat source raises one alert."""
    return zones.find_heat_incidents(*_load_readings_and_zones(spark, data_dir))
