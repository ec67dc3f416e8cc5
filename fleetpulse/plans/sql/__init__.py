"""Reference SQL, in DuckDB's dialect, stating what some reports return.

Each ``NAME.sql`` file reads the input tables as views under their own names and
returns the rows of the job ``NAME``; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
