"""Whole jobs: read the input tables of a folder, run operators, store and return results.

Some jobs ship a SQL statement (``*.sql`` beside the job code) stating what
they return in plain SQL over the input tables; :func:`load_sql` reads one,
inlining the statements it names in braces (such as ``{enriched_mentions}``).
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The SQL statement ``<name>.sql`` of this folder, with the statements it names in braces inlined."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")

    def inline(match: re.Match) -> str:
        inner = match.group(1)
        return load_sql(inner) if (_HERE / f"{inner}.sql").exists() else match.group(0)

    return re.sub(r"\{([a-z_]+)\}", inline, text)


def sql_statements() -> list[str]:
    """Names of the SQL statements shipped with the jobs."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
