"""Expected-result SQL for the jobs, in DuckDB's dialect, over the raw input tables.

Each ``evmart/plans/sql/<job>.sql`` file states what one job returns, starting
from the tables ``registrations``, ``income_responses`` and
``export_requests``; shared steps (cleaning, the six warehouse tables) come
from ``warehouse_ctes.sql`` and are prefixed where a file starts with the
marker line ``-- uses: warehouse``. Tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
SHARED = "warehouse_ctes.sql"
MARKER = "-- uses: warehouse"


def oracle_queries() -> dict[str, str]:
    """Job name -> complete SQL text."""
    if not SQL_DIR.is_dir():
        return {}
    shared_path = SQL_DIR / SHARED
    shared = shared_path.read_text() if shared_path.exists() else ""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name == SHARED:
            continue
        text = path.read_text()
        if text.startswith(MARKER):
            text = shared.rstrip().rstrip(",") + "\n" + text[len(MARKER) :].lstrip("\n")
        out[path.stem] = text
    return out
