"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support import settings
from thermopeak.operators.maxima import window_max
from thermopeak.operators.readings import extract_queue_readings
from thermopeak.operators.slices import MIN_SLICE_ROWS_SETTING
from thermopeak.plans.catalog import get_all_plans
from thermopeak.sources.feeds import read_table


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, large_input_conf):
        yield get_physical_plan


def test_window_max_prunes_scan_and_preaggregates_before_single_shuffle(
    spark, small_dir, explain
):
    plan = explain(
        window_max(
            extract_queue_readings(read_table(spark, small_dir, "queue_messages"))
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")
    assert "EqualTo(address,temperature)" in plan
    assert not re.search("ReadSchema.*(message_id|publisher_id)", plan)


def test_trailing_max_explodes_rows_after_single_shuffle(spark, small_dir, explain):
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1000000"}):
        plan = explain(get_all_plans()["trailing_max"](spark, small_dir))
    assert plan.count("Exchange") == 1
    assert plan.index("explode([0,1,2])") < plan.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "keyed_window_max",
        "max_changelog",
        "start_aligned_window_max",
        "trailing_max",
        "consumer_lag",
        "offset_gaps",
        "expired_records",
        "feed_reconciliation",
        "stuck_readings",
    ],
)
def test_plans_avoid_python_udfs_and_cross_joins(
    spark, small_slices, small_dir, explain, name
):
    plan = explain(get_all_plans()[name](spark, small_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["overheat_episodes", "publisher_health", "feed_reconciliation"]
)
def test_plans_do_not_force_broadcast_of_dimension_tables(
    spark, small_dir, explain, name
):
    assert "Broadcast" not in explain(get_all_plans()[name](spark, small_dir))
