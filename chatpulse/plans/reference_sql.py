"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is a query over the landed tables registered as
views under their names; files that read the merged store refer to ``store``,
which is defined once in ``sql/merged_store.sql`` and prefixed as a CTE.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STORE_VIEW = "store"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """Self-contained SQL for job ``name``."""
    body = _strip_comments(_read(name)).strip()
    if not re.search(rf"\b{STORE_VIEW}\b", body):
        return body
    store = _strip_comments(_read("merged_store")).strip()
    return f"WITH {STORE_VIEW} AS (\n{store}\n)\n{body}" if not body.upper().startswith("WITH ") else \
        f"WITH {STORE_VIEW} AS (\n{store}\n),\n{body[5:]}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "merged_store")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
