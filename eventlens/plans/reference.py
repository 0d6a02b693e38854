"""Reference SQL for the jobs, as DuckDB statements over the feed tables.

Each ``sql/<job>.sql`` states what the job of that name returns, over views
named like the feed tables. Tests run it next to the Spark job and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
