"""Reference SQL of the analyses, written independently of the DataFrame code.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect) what one
analysis returns, over the landed tables registered as views under their
table names. ``sql/_canonical.sql`` defines the canonical tables they share.
The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("leaguelens.plans") / "sql"


def names() -> list[str]:
    """Analyses that have a reference query."""
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete reference query of analysis ``name``."""
    canonical = (_SQL / "_canonical.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH\n{canonical}\nSELECT * FROM (\n{body}\n) AS result"
