"""Reference SQL for the queries whose results SQL can state exactly.

Each ``<query>.sql`` file computes what the query of the same name returns,
with the query's default parameters, over the tables registered as views under
their own names. Tests run them with DuckDB and compare. Files may start from
shared common table expressions written as ``{{name}}``, which stand for the
text of ``_name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The reference SQL of one query, with shared parts filled in."""
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: (HERE / f"_{m.group(1)}.sql").read_text().strip(), text)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
