"""DataFrame plans of the school's jobs, grouped by purpose.

Some plans have a second statement of their result as plain SQL, kept in a
``<job>.sql`` file beside this module.  The SQL is written in plain join
form over the twelve tables (registered as views under their own names) and
serves to cross-check the DataFrame plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql(job: str) -> str:
    """The cross-check SQL of ``job``."""
    return (_HERE / f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_check_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
