"""DuckDB reference SQL for the jobs, used to test them against an independent formulation.

Each ``<name>.sql`` states what one job returns over the raw tables (registered
as views under their table names).  Files that begin with ``-- needs: silver``
are prefixed with ``silver_views.sql``, a chain of CTEs that cleans,
deduplicates and validates the three feeds with window functions.
"""

from __future__ import annotations

from importlib import resources

PRELUDE_MARK = "-- needs: silver"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "silver_views.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL text for one job."""
    body = _read(name)
    if body.lstrip().startswith(PRELUDE_MARK):
        return _read("silver_views") + "\n" + body
    return body
