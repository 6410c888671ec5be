"""Look up plans by name, along with the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from thermopeak.plans import (
    audits,
    estimates,
    intake,
    live,
    maxima,
    models,
    monitoring,
    publishing,
    queue_job,
    series,
    topic_job,
    zones,
)

PLAN_MODULES = (
    intake,
    maxima,
    publishing,
    queue_job,
    topic_job,
    live,
    series,
    zones,
    monitoring,
    audits,
    estimates,
    models,
)

_SQL_FOLDER = resources.files(__package__) / "sql"


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def load_shared_ctes() -> str:
    """Load the DuckDB CTEs that derive messages, records and readings from the input tables."""
    return (_SQL_FOLDER / "shared" / "definitions.sql").read_text("utf-8")


def load_expected_sql() -> dict[str, str]:
    """Load the DuckDB reference query for each plan that has an exact result."""
    shared_ctes = load_shared_ctes()
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_ctes}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(_SQL_FOLDER.iterdir(), key=lambda file: file.name)
        if file.is_file()
    }
