"""Test each plan with an exact result against its reference SQL on normal, edge-case and empty data."""

import pytest

from tests.support import assert_matches_sql
from thermopeak.plans.catalog import get_all_plans, load_expected_sql

CASES = [
    f"{dataset}-{name}"
    for dataset in ("small", "awkward", "empty")
    for name in load_expected_sql()
]


@pytest.fixture(scope="module")
def outcomes(spark, small_slices, side_by_side, small_dir, awkward_dir, empty_dir):
    data_dirs = {"small": small_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_case(case: str) -> int:
        dataset, name = case.split("-")
        return assert_matches_sql(
            get_all_plans()[name](spark, data_dirs[dataset]), name, data_dirs[dataset]
        )

    return side_by_side(check_case)


@pytest.mark.parametrize("case", CASES)
def test_plan_matches_reference_sql(outcomes, case):
    row_count = outcomes[case].result()
    assert row_count > 0 or not case.startswith("awkward")
