"""DuckDB statements that state what some jobs return, used to test them.

Each `.sql` file in the `sql` folder beside this module is named for what it computes.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> SQL file that states its result.
STATEMENTS = {
    "scope_latest_batch": "scope_latest_batch.sql",
    "latest_successful_batch": "latest_successful_batch.sql",
    "batch_history": "batch_history.sql",
    "request_failures_by_scope": "request_failures_by_scope.sql",
}


def statement(name: str) -> str:
    return "\n".join(line for line in (SQL_DIR / STATEMENTS[name]).read_text().splitlines() if not line.startswith("--"))


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENTS}
