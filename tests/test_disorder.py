"""Tests that jobs sensitive to arrival order produce correct results from out-of-order files.

Files already in the backlog may be in any order. Late-arriving files require an allowed lateness.
"""

import random
import shutil
from datetime import timedelta
from functools import partial

import pytest

from tests.support import assert_matches_sql, write_input_file, select
from thermopeak.functions.times import HOUR_MS
from thermopeak.plans.catalog import get_all_plans
from thermopeak.plans.places import Places
from thermopeak.sources.feeds import table_path
from thermopeak.streaming import alerts, queue_max, topic_max
from thermopeak.streaming.runner import StreamConfig

LAG_HOURS = 9
QUEUE, TOPIC = "queue_messages", "topic_records"
JOBS = {
    "queue_max_job": (QUEUE, queue_max.run_queue_max),
    "stream_record_highs": (QUEUE, alerts.run_record_highs),
    "stream_overheat_alerts": (QUEUE, alerts.run_overheat_alerts),
    "stream_rapid_rises": (QUEUE, alerts.run_rapid_rises),
    "stream_publisher_sessions": (QUEUE, alerts.run_sessions),
    "stream_silence_alerts": (QUEUE, alerts.run_silence_alerts),
    "topic_max_job": (TOPIC, topic_max.run_topic_max),
    "late_updates": (TOPIC, topic_max.run_late_updates),
    "stream_closed_window_max": (TOPIC, topic_max.run_closed_window_max),
}


def split_delayed_feed(data_dir: str, feed: str) -> list[list]:
    """Reorder a feed's rows with random delays of up to ``LAG_HOURS`` and split them in three."""
    rng = random.Random(6)
    timestamped_rows = select(
        data_dir, f"SELECT arrived_at, * FROM {feed} ORDER BY ALL"
    )
    timestamped_rows.sort(
        key=lambda row: row[0] + timedelta(hours=rng.uniform(0, LAG_HOURS))
    )
    records = [row[1:] for row in timestamped_rows]
    batch_size = len(timestamped_rows) // 3
    return [
        records[:batch_size],
        records[batch_size:-batch_size],
        records[-batch_size:],
    ]


def split_overlapping_backlog(data_dir: str, feed: str) -> list[list]:
    """Split a feed into batches with overlapping time ranges, starting with rows from the middle."""
    first, second, last = split_delayed_feed(data_dir, feed)
    return [second[::2], first, last, second[1::2]]


@pytest.fixture(scope="module")
def outcomes(spark, side_by_side, awkward_dir, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("disorder")
    late_data_config = StreamConfig(files_per_batch=1, disorder_ms=LAG_HOURS * HOUR_MS)
    dimension_paths = {
        name: table_path(awkward_dir, name) for name in ("publishers", "zones")
    }

    def check_case(case: str) -> None:
        scenario, job_name = case.split("-")
        (feed, run_job), work_dir = JOBS[job_name], root_dir / f"{scenario} {job_name}"
        if run_job is alerts.run_overheat_alerts:
            run_job = partial(run_job, **dimension_paths)
        shutil.copytree(
            awkward_dir, work_dir, ignore=shutil.ignore_patterns(f"{feed}*")
        )
        job_paths = Places.under(spark, str(work_dir))
        source_path = table_path(str(work_dir), feed)
        if scenario == "late":
            *initial_batches, late_batch = split_delayed_feed(awkward_dir, feed)
        else:
            initial_batches = split_overlapping_backlog(awkward_dir, feed)
            late_batch = None
        for batch in initial_batches:
            write_input_file(work_dir, feed, batch)
        stream_config = (
            late_data_config if late_batch else StreamConfig(files_per_batch=1)
        )
        run_job(
            spark,
            source_path,
            job_paths.output,
            job_paths.checkpoint,
            pace=stream_config,
        )
        if late_batch:
            write_input_file(work_dir, feed, late_batch)
        assert_matches_sql(
            get_all_plans()[job_name](spark, str(work_dir), str(work_dir)),
            job_name,
            awkward_dir,
        )
        assert not (work_dir / "checkpoint/behind").exists()

    return side_by_side(check_case)


@pytest.mark.parametrize(
    "case",
    [f"{scenario}-{job_name}" for scenario in ("late", "waiting") for job_name in JOBS],
)
def test_results_are_independent_of_file_order(outcomes, case):
    outcomes[case].result()
