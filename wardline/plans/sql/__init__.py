"""Expected-result SQL (DuckDB dialect) stating what each query returns.

One file per query or shared building block, named for what it computes.
A file may start with ``-- needs: a, b``; ``expected_sql`` then places the
named building blocks in front of it as common table expressions. The SQL
runs over the raw tables registered as views under their own names and
serves as an independent statement of each query's result in the tests.

The rule predicates appear here as the delivered rules table states them
per tag; the Spark jobs read them from the rules table instead.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    m = _NEEDS.search(_text(name))
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def _ordered(name: str, seen: list[str]) -> None:
    for dep in _needs(name):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)


def expected_sql(name: str) -> str:
    """The standalone SQL for ``name``, its building blocks as CTEs."""
    deps: list[str] = []
    _ordered(name, deps)
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    """Names of the queries that have expected-result SQL (building blocks excluded)."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("block_"))
