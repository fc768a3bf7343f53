"""Reference SQL for the jobs whose result can be stated exactly.

Each ``sql/<job>.sql`` file computes the same result as the job of that name,
written independently for DuckDB over the raw tables registered as views
under their own names. Tests compare every such job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files(__package__) / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
