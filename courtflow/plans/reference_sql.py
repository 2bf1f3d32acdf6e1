"""Reference SQL of the queries, for checking the Spark jobs with DuckDB.

Each ``<name>.sql`` file beside the operator modules states one relation in
plain SQL over the input tables (``play_by_play``, ``game_logs``,
``players``) and other such relations, listed on its ``-- uses:`` line.
:func:`statement` inlines those as common table expressions, giving one
self-contained statement per query.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIRS = [Path(__file__).resolve().parent.parent / "operators",
            Path(__file__).resolve().parent.parent / "sources",
            Path(__file__).resolve().parent.parent / "streaming"]


@lru_cache(maxsize=None)
def _file(name: str) -> Path:
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(f"no reference SQL named {name!r}")


def available() -> list[str]:
    return sorted(p.stem for folder in SQL_DIRS for p in folder.glob("*.sql"))


def body(name: str) -> str:
    return _file(name).read_text().strip().rstrip(";")


def uses(name: str) -> list[str]:
    for line in body(name).splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def statement(name: str) -> str:
    """``name``'s SQL with every relation it uses inlined in dependency order."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in uses(n):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{body(n)}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"
