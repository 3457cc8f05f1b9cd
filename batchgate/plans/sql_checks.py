"""SQL statements of what some jobs return, used to check the jobs.

Each ``sql/<job>.sql`` file states the result of the job of the same name
over tables registered as views named lot_status, spc_results, ncn_results,
cpv_results and lot_reports.  They are written for DuckDB and share no code
with the Spark jobs.  A file's first line may name shared common table
expressions it builds on (``-- uses: _feeds _reports``); those live in the
files starting with an underscore.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(text: str) -> str:
    """The text without its leading comment lines."""
    lines = text.strip().splitlines()
    while lines and lines[0].startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def _compose(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    parts = [_body((SQL_DIR / f"{name}.sql").read_text()) for name in first.split(":", 1)[1].split()]
    ctes = "\n".join(parts).lstrip()
    assert ctes.startswith(","), "shared expressions start with a comma"
    return "WITH " + ctes[1:].lstrip() + "\n" + text


def check_sql(name: str) -> str:
    """The complete SQL statement for job `name`."""
    return _compose((SQL_DIR / f"{name}.sql").read_text())


def all_checks() -> dict[str, str]:
    return {p.stem: check_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
