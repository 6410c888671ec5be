"""Plans that run streaming jobs over a stored feed to raise alerts or keep a table up to date."""

from pyspark.sql import DataFrame, SparkSession

from thermopeak.plans.places import Places
from thermopeak.sources.feeds import table_path
from thermopeak.sources.tables import Log, Table
from thermopeak.streaming import alerts, current
from thermopeak.streaming.feed_match import run_feed_match


def _dimension_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "publishers"), table_path(data_dir, "zones")


def _feed_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "queue_messages"), table_path(data_dir, "topic_records")


def stream_record_highs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the readings that set a new daily maximum for their publisher."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    alerts.run_record_highs(spark, source, paths.output, paths.checkpoint)
    return Log(spark, paths.output).read()


def stream_overheat_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit alerts with hysteresis: raised above a zone's limit, cleared only well below it."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    alerts.run_overheat_alerts(
        spark, source, paths.output, paths.checkpoint, *_dimension_paths(data_dir)
    )
    return Log(spark, paths.output).read()


def stream_rapid_rises(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    close_last_window: bool = True,
) -> DataFrame:
    """Detect rises of ten degrees or more between a publisher's consecutive windows.

    Disable ``close_last_window`` if a later run may receive more readings for that window.
    """
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    alerts.run_rapid_rises(
        spark,
        source,
        paths.output,
        paths.checkpoint,
        close_last_window=close_last_window,
    )
    return alerts.read_rapid_rises(spark, paths.output)


def stream_publisher_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the maximum per publisher and session window."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    alerts.run_sessions(spark, source, paths.output, paths.checkpoint)
    return Table(spark, paths.output).read()


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on publishers that were inactive for six hours, which maxima alone would not reveal."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    alerts.run_silence_alerts(spark, source, paths.output, paths.checkpoint)
    return Log(spark, paths.output).read()


def stream_latest_reading(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each sensor's latest temperature and all-time maximum."""
    source = table_path(data_dir, "topic_records")
    paths = Places.under(spark, work_dir)
    current.run_latest_readings(spark, source, paths.output, paths.checkpoint)
    return current.read_latest_readings(spark, paths.output)


def stream_zone_max(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute five-second maxima per zone, and compare each with the zone's limit."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    current.run_zone_max(
        spark, source, paths.output, paths.checkpoint, *_dimension_paths(data_dir)
    )
    return current.read_zone_max(spark, paths.output)


def stream_both_feeds_max(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute five-second maxima over the union of the queue and the topic."""
    paths = Places.under(spark, work_dir)
    current.run_both_feeds_max(
        spark, *_feed_paths(data_dir), paths.output, paths.checkpoint
    )
    return Table(spark, paths.output).read()


def stream_feed_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the queue readings that have a matching topic record within one second."""
    paths = Places.under(spark, work_dir)
    publishers_path = table_path(data_dir, "publishers")
    run_feed_match(
        spark, *_feed_paths(data_dir), paths.output, paths.checkpoint, publishers_path
    )
    return Table(spark, paths.output).read().drop("arrived_at")
