"""DuckDB SQL stating what several queries return, over the stored tables
registered as views under their own names.  Tests compare each query with
its statement."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


ORACLES = _load()
