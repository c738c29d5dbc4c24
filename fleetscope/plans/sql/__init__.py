"""Independent SQL statements of what some jobs return, used to test them.

Each ``NAME.sql`` file states, in DuckDB SQL over the raw tables registered
under their own names, the result of the job NAME at its default
parameters (snapshot 2025-06-15 00:00:00).  Exact half-up rounding is
written with integer arithmetic, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
