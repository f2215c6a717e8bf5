"""Reference SQL kept beside the queries it states, for checking them with another engine.

Each ``<query>.sql`` file is plain SQL over the billing tables registered as
views under their table names. Queries whose result SQL cannot state (sinks,
sketches, streams) have no file.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
