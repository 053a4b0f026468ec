"""Named jobs over the raw tables.

Each job is a function of ``(spark, data_dir)`` that reads the tables it needs
from ``data_dir`` and returns a DataFrame; nothing runs until an action. Jobs
whose result can be stated in plain SQL ship that statement beside their code
as ``<job>.sql`` (DuckDB dialect, over views named like the tables), which the
test suite runs as an independent check.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql(package_file: str, name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` next to ``package_file``."""
    return (Path(package_file).parent / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Every job's reference SQL, keyed by job name."""
    root = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(root.glob("*/*.sql"))}
