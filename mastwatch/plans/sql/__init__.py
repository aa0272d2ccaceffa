"""Reference implementations of the plans in plain DuckDB SQL over the archive tables.

The queries are written for clarity rather than scale and share no code with the Spark plans. The tests
compare the results of the two.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Views shared by multiple queries, in dependency order: each may only reference earlier ones.
_SHARED_VIEWS = (
    "decoded_messages",
    "valid_messages",
    "live_outages",
    "decoded_responses",
    "enriched_messages",
    "finite_readings",
    "valid_readings",
    "outage_towers",
    "graded_observations",
    "clean_cells",
    "current_towers",
    "tower_distances",
    "area_risk",
)


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def get_plan_sql(plan_name: str) -> str:
    """Return the self-contained reference query for a plan."""
    return with_views(_read_sql_file(f"{plan_name}.sql"))


def with_views(query: str) -> str:
    """Prepend the shared views that a query depends on as CTEs."""
    ctes: list[str] = []
    for view_name in reversed(_SHARED_VIEWS):
        if any(
            re.search(rf"\b(FROM|JOIN) {view_name}\b", sql) for sql in (query, *ctes)
        ):
            ctes.insert(
                0, f"{view_name} AS (\n{_read_sql_file(f'views/{view_name}.sql')}\n)"
            )
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)" if ctes else query
    )


def _read_sql_file(relative_path: str) -> str:
    return files(__name__).joinpath(relative_path).read_text(encoding="utf-8").strip()
