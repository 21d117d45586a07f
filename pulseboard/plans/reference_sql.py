"""DuckDB SQL stating what several jobs return, kept beside the jobs.

Each ``<name>.sql`` in this folder is an independent statement of a job's
result over views named after the logs (feed_actions, message_actions,
feed_dumps, experiments).  The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
