"""Reference SQL for checking the jobs.

Each file in ``sql/`` states, in plain DuckDB SQL over the input tables
(``trace_spans``, ``api_requests``, ``landscapes``, ``export_batches``
registered as views), what one job returns. The tests run both and compare
the rows; nothing in the library executes these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference statement ``sql/<name>.sql``."""
    return resources.files("spanscope.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference statements."""
    folder = resources.files("spanscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
