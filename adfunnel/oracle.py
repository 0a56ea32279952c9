"""DuckDB SQL that states what each query returns, over views named after the tables.

Each statement lives in a .sql file beside the code of its query; this module collects them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
# Statements that fix every column but ids and sequence numbers, which their jobs leave open.
PARTIAL_DIR = SQL_DIR / "partial"


def statements() -> dict[str, str]:
    """Query name -> SQL text stating the whole result, for every query that has one."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}


def partial_statements() -> dict[str, str]:
    """Query name -> SQL text stating every column but the open ones (id, _ingest_seq)."""
    return {path.stem: path.read_text() for path in sorted(PARTIAL_DIR.glob("*.sql"))}
