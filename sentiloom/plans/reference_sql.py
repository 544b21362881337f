"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside this module is an independent formulation of a
job's result over the raw tables, registered as views under their table
names.  ``cleaned`` and ``normalized`` are shared stages
(``cleaned_reviews.sql``, ``normalized_reviews.sql``), prepended as common
table expressions when a statement uses them.  Tests run these statements
with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_STAGES = {"cleaned": "cleaned_reviews.sql", "normalized": "normalized_reviews.sql"}
_ORDER = ("cleaned", "normalized")


def _read(name: str) -> str:
    return (_HERE / name).read_text()


def statement(job: str) -> str:
    """Complete DuckDB statement for ``job``."""
    body = _read(f"{job}.sql")
    needed = [s for s in _ORDER if re.search(rf"\b{s}\b", body)]
    if "normalized" in needed and "cleaned" not in needed:
        needed.insert(0, "cleaned")
    if not needed:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read(_STAGES[s])}\n)" for s in needed)
    body = re.sub(r"^\s*(--[^\n]*\n)*", "", body)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n" + body.lstrip()[5:]
    return f"WITH {ctes}\n{body}"


def all_sql() -> dict[str, str]:
    """Every job's reference statement, by job name."""
    stages = set(_STAGES.values())
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.name not in stages}
