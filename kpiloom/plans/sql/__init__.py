"""Reference SQL (DuckDB dialect) stating what each query returns, one file per
query, used by the test-suite to check the Spark jobs. ``{{name}}`` includes
another statement as a sub-query."""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: f"({statement(m.group(1))})", text)


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
