"""Reference SQL for some queries, for checking them against another engine.

Each ``<query>.sql`` file in ``sql/`` states what the query of that name
returns over the raw tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()
