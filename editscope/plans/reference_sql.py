"""Reference SQL for the jobs, one ``<job name>.sql`` file each in ``sql/``.

Each file states what its job returns in plain DuckDB SQL over the input
tables registered as views under their own names (``revisions``,
``prefix_rules``, ``response_pages``, ``coord_lines``, ``revisions_v1``).
The statements are deliberately naive, so they check the Spark plans
independently.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has reference SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
