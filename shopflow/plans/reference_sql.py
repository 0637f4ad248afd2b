"""Reference SQL for the queries, to check them against an independent engine.

Each ``sql/<name>.sql`` states, in plain DuckDB SQL over the raw tables
(registered as views under their table names), what the query of the same
name returns for its default parameters. A file may use another file's
result as a subquery by writing its name in braces, e.g. ``{log_pages}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{([a-z][a-z0-9_]*)\}")


@lru_cache(maxsize=None)
def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def expand(name: str) -> str:
    """The SQL of ``name`` with every ``{other}`` replaced by that file's SQL as a subquery."""
    def sub(match: re.Match) -> str:
        return "(\n" + expand(match.group(1)) + "\n)"

    text = "\n".join(line for line in _raw(name).splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(sub, text).strip().rstrip(";")


def names() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
