"""Plain-SQL statements (DuckDB dialect) of what the jobs compute.

Each ``<name>.sql`` file beside the operators states one job's result over
the raw input tables, independently of the Spark code, so the two can be
compared. Shared parts are written once and pulled in with
``{{part_name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "operators"
_PART = re.compile(r"\{\{([a-z_]+)\}\}")


def statement(name: str) -> str:
    """The SQL text of ``name`` with its shared parts expanded."""
    text = (SQL_FOLDER / f"{name}.sql").read_text()
    return _PART.sub(lambda m: statement(m.group(1)), text)


def available() -> list[str]:
    """Names of all statements that are whole queries (not shared parts)."""
    parts = {"sheet_info", "kept_body_rows", "gics_holdings", "return_entries"}
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql") if p.stem not in parts)
