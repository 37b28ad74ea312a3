"""Reference SQL (DuckDB dialect) stating what each relational query returns.

The SQL reads the input tables as views named after them (``visit_log``,
``holiday_dates``, ...). Shared intermediate results live in ``sql/views`` and
are prepended as common table expressions where a query uses them. Tests run
the SQL in DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

import re
from importlib import resources

_VIEW_ORDER = [
    "visit_features",
    "clean_visits",
    "enriched_visits",
    "shift_summary",
    "normalized_months",
    "daily_visit_counts",
    "month_year_grid",
    "site_stations",
    "hourly_rain",
    "modelling_rows",
    "fixed_shifts",
    "roster_rows",
    "usual_load",
]


def _read(rel: str) -> str:
    return resources.files("wardcast.plans").joinpath("sql", rel).read_text(encoding="utf-8").strip()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    root = resources.files("wardcast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Standalone DuckDB SQL for query ``name``, with the views it needs inlined."""
    body = _strip_comments(_read(f"{name}.sql"))
    needed: set[str] = set()
    frontier = [body]
    while frontier:
        text = frontier.pop()
        for view in _VIEW_ORDER:
            if view not in needed and _uses(text, view):
                needed.add(view)
                frontier.append(_strip_comments(_read(f"views/{view}.sql")))
    ctes = [f"{v} AS (\n{_strip_comments(_read(f'views/{v}.sql'))}\n)" for v in _VIEW_ORDER if v in needed]
    if not ctes:
        return body
    if body.lstrip().upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body.lstrip()[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
