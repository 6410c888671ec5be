"""Tests for models, using brute-force references and accuracy on the held-out day."""

import math
import random
import shutil
from fractions import Fraction

import numpy as np
import pytest

from tests.support import write_input_file, make_message, rows, select
from thermopeak.models.clusters import cluster_profiles
from thermopeak.models.level_shifts import find_steady_segments
from thermopeak.plans import models

PLAUSIBLE_READINGS_SQL = "(FROM publisher_readings WHERE reading BETWEEN -50 AND 150)"
MAXIMA_SQL = f"""(SELECT publisher_id, window_start_ms, utc_day, max(reading) AS greatest
              FROM {PLAUSIBLE_READINGS_SQL} GROUP BY ALL)"""
MAXIMA_SCHEMA = "publisher_id BIGINT, window_start_ms BIGINT, max_reading INT"


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def reference_segments(
    publisher_id: int, starts: list[int], values: list[int]
) -> list[tuple]:
    def compute_sse(segment: list[int]) -> Fraction:
        return sum(value**2 for value in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    unsplit_cost = compute_sse(values)
    split_costs = [
        (compute_sse(values[:i]) + compute_sse(values[i:]), i)
        for i in range(6, len(values) - 5)
    ]
    best_cost, split_index = min(split_costs, default=(unsplit_cost, None))
    if unsplit_cost - best_cost <= 200:
        return [
            (
                publisher_id,
                starts[0],
                starts[-1],
                len(values),
                sum(values) / len(values),
            )
        ]
    left = reference_segments(publisher_id, starts[:split_index], values[:split_index])
    return left + reference_segments(
        publisher_id, starts[split_index:], values[split_index:]
    )


def test_level_shifts_match_brute_force(spark, data_dir):
    series = select(
        data_dir,
        f"""SELECT publisher_id, list(window_start_ms ORDER BY window_start_ms),
                   list(greatest ORDER BY window_start_ms)
            FROM {MAXIMA_SQL} GROUP BY 1 ORDER BY 1""",
    )
    expected = [segment for row in series for segment in reference_segments(*row)]
    assert rows(models.level_shifts(spark, data_dir)) == expected


@pytest.mark.parametrize("task_windows", [20, 1_000])
def test_segmentation_ties_and_thresholds_are_exact_regardless_of_task_size(
    spark, task_windows
):
    series = {
        1: [0] * 8 + [30] * 5 + [60] * 8,
        2: [0] * 16 + [5] * 16,
        3: [0] * 16 + [5] * 17,
        4: [0] * 5 + [99] * 6,
        5: [20] * 12 + [40] * 12 + [-20] * 12 + [21] * 7,
        6: [7],
    }
    data = [
        (key, start, value)
        for key in series
        for start, value in enumerate(series[key], -9)
    ]
    result_df = find_steady_segments(
        spark.createDataFrame(data, MAXIMA_SCHEMA), task_windows=task_windows
    )
    expected = [
        segment
        for key, values in series.items()
        for segment in reference_segments(key, list(range(-9, len(values) - 9)), values)
    ]
    assert rows(result_df) == expected
    # The later tied split would give 7, 6 and 8; a cost reduction of exactly 200 does not split.
    assert [count for key, _, _, count, _ in expected if key <= 3] == [
        8,
        6,
        7,
        32,
        16,
        17,
    ]


def write_events(folder, events: list[tuple]) -> str:
    write_input_file(
        folder,
        "queue_messages",
        [make_message(i, *event) for i, event in enumerate(events)],
    )
    return str(folder)


def test_drift_requires_full_day_and_is_zero_for_constant_readings(spark, tmp_path):
    rising = [(0, 20, 1), (43_200, 21, 1), (86_400, 22, 1), (90_000, 151, 1)]
    too_short = [(0, 20, 2), (86_399.999999, 22, 2)]
    constant = [(0.1, 7, 3), (50_000.3, 7, 3), (99_999.7, 7, 3)]
    actual = rows(
        models.publisher_drift(
            spark, write_events(tmp_path, rising + too_short + constant)
        )
    )
    assert actual == [pytest.approx((1, 3, 2.0, 22.0)), (3, 3, 0.0, 7.0)]


def test_anomaly_requires_twelve_baseline_windows_and_abs_z_score_above_five(
    spark, tmp_path
):
    full_baseline = [(5 * window, 20 + 4 * (window % 2), 1) for window in range(12)]
    short_baseline = [(5 * window, 20, 2) for window in range(11)]
    last_day = [(86_400, 32, 1), (86_405, 11, 1), (86_400, 99, 2)]
    scored_df = models.window_anomalies(
        spark, write_events(tmp_path, full_baseline + short_baseline + last_day)
    )
    assert rows(scored_df.drop("window_start_ms")) == [
        (1, 11, 22.0, 2.0, -5.5, True),
        (1, 32, 22.0, 2.0, 5.0, False),
    ]


def test_forecast_has_no_leakage_from_current_or_future_windows(spark, tmp_path):
    rng = random.Random(3)
    events = [
        (day * 86_400 + t, rng.randint(15, 30), 1) for day in (0, 1) for t in range(200)
    ]
    shift_start = 86_400 + 100

    def run_forecast(name: str, shift: int) -> list[tuple]:
        shifted_events = [
            (t, value + shift * (t >= shift_start), key) for t, value, key in events
        ]
        result_df = models.next_max_forecast(
            spark, write_events(tmp_path / name, shifted_events)
        )
        return [
            value for _, value in rows(result_df, "window_start_ms", "predicted_max")
        ]

    baseline = run_forecast("plain", 0)
    altered = run_forecast("altered", 40)
    unaffected_count = 100 // 5 - 3 + 1
    assert baseline[:unaffected_count] == pytest.approx(altered[:unaffected_count])
    assert baseline[unaffected_count] != pytest.approx(altered[unaffected_count])


def assert_good_clusters(assignments: list[tuple]) -> None:
    matrix = np.array([row[1:] for row in assignments]).reshape(-1, 5)
    points = matrix[:, :2]
    labels = matrix[:, 2]
    centroids = matrix[:, 3:]
    assert set(labels) <= {0, 1, 2, 3}
    assigned_distances = np.linalg.norm(points - centroids, axis=1)
    for label in set(labels):
        (centroid,) = np.unique(centroids[labels == label], axis=0)
        assert centroid == pytest.approx(points[labels == label].mean(axis=0), abs=1e-3)
        assert (
            assigned_distances <= np.linalg.norm(points - centroid, axis=1) + 1e-9
        ).all()
    quartiles = np.array_split(points[np.argsort(points[:, 0], kind="stable")], 4)
    baseline_cost = sum(
        group.var(axis=0).sum() * len(group) for group in quartiles if len(group)
    )
    assert (assigned_distances**2).sum() <= baseline_cost + 1e-6


def test_clusters_converge_and_are_no_worse_than_quartile_baseline(spark, data_dir):
    actual = rows(models.publisher_clusters(spark, data_dir))
    profiles = select(
        data_dir,
        f"""SELECT publisher_id, avg(reading), stddev_pop(reading)
            FROM {PLAUSIBLE_READINGS_SQL} GROUP BY 1 ORDER BY 1""",
    )
    for row, profile in zip(actual, profiles, strict=True):
        assert row[:3] == pytest.approx(profile, rel=0, abs=1e-9)
    assert_good_clusters(actual)


@pytest.mark.parametrize(
    "levels",
    [[5.0], [5.0] * 9, [1.0, 2.0, 9.0], random.Random(5).choices(range(100), k=60)],
)
def test_clustering_handles_few_identical_or_uniformly_distributed_profiles(
    spark, levels
):
    data = [
        (publisher_id, float(level), 1.0) for publisher_id, level in enumerate(levels)
    ]
    schema = "publisher_id BIGINT, mean_reading DOUBLE, stddev_reading DOUBLE"
    actual = rows(cluster_profiles(spark.createDataFrame(data, schema).coalesce(1)))
    assert len(actual) == len(levels)
    assert_good_clusters(actual)


def test_forecast_covers_last_day_and_beats_naive_baseline(spark, data_dir, medium_dir):
    predictions = rows(models.next_max_forecast(spark, data_dir))
    assert [row[:4] for row in predictions] == select(
        data_dir,
        f"""SELECT publisher_id, window_start_ms, lag(greatest) OVER sent, greatest
            FROM {MAXIMA_SQL} WINDOW sent AS (PARTITION BY publisher_id ORDER BY window_start_ms)
            QUALIFY lag(window_start_ms, 3) OVER sent = window_start_ms - 15000
                AND utc_day = max(utc_day) OVER ()
            ORDER BY ALL""",
    )
    assert all(math.isfinite(row[4]) for row in predictions)
    if data_dir == medium_dir:
        _, _, previous, actual, predicted = zip(*predictions)
        assert math.dist(predicted, actual) < math.dist(previous, actual)


def test_classifier_covers_last_day_and_meets_macro_recall_threshold(
    spark, data_dir, medium_dir
):
    predictions = rows(models.fault_classifier(spark, data_dir))
    assert [row[:3] for row in predictions] == select(
        data_dir,
        """SELECT inspection_id, count(*), verdict
           FROM inspections JOIN publisher_readings USING (publisher_id)
           WHERE from_ts <= arrived_at AND arrived_at < to_ts
             AND from_ts::DATE = (SELECT max(from_ts)::DATE FROM inspections)
           GROUP BY ALL HAVING count(*) >= 10 ORDER BY 1""",
    )
    if data_dir == medium_dir:
        recalls = [
            np.mean(
                [
                    predicted == label
                    for *_, verdict, predicted in predictions
                    if verdict == label
                ]
            )
            for label in ("ok", "stuck", "noisy", "spiking")
        ]
        assert np.mean(recalls) >= 0.8


def with_verdicts(source_dir: str, target_dir, verdict_sql: str) -> str:
    target_dir.mkdir()
    shutil.copy(f"{source_dir}/queue_messages.parquet", target_dir)
    relabelled_rows = select(
        source_dir, f"SELECT * REPLACE ({verdict_sql} AS verdict) FROM inspections"
    )
    write_input_file(target_dir, "inspections", relabelled_rows)
    return str(target_dir)


def test_held_out_labels_do_not_leak_into_classifier(spark, small_dir, tmp_path):
    relabel_sql = "if(from_ts::DATE = max(from_ts::DATE) OVER (), 'melted', verdict)"
    folders = (small_dir, with_verdicts(small_dir, tmp_path / "data", relabel_sql))
    baseline_df, relabelled_df = (
        models.fault_classifier(spark, folder).drop("verdict") for folder in folders
    )
    assert rows(baseline_df) == rows(relabelled_df) != []


def test_classifier_defaults_to_ok_without_labels(spark, small_dir, tmp_path):
    result_df = models.fault_classifier(
        spark, with_verdicts(small_dir, tmp_path / "data", "NULL")
    )
    assert set(rows(result_df, "predicted")) == {("ok",)}
