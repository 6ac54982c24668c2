"""DuckDB SQL that states what some reports return, over the input tables as views.

Each ``NAME.sql`` file beside this module computes the report of the same name;
tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
