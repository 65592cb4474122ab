"""Reference SQL (DuckDB dialect) that states what a query returns.

Each `<name>.sql` file is the plain-SQL statement of one report, over views
named after the tables. Files whose first line is `-- uses: ev` read the
cleaned event table `ev`, which `reference_sql` supplies as a CTE built from
`canonical_events.sql`. The tests compare each Spark report with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    if text.startswith("-- uses: ev"):
        canonical = (_DIR / "canonical_events.sql").read_text()
        return f"WITH ev AS (\n{canonical}\n)\nSELECT * FROM (\n{text}\n) AS result"
    return text
