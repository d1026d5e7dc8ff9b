"""Plain-SQL statements of what some jobs return, for checking them.

Each ``<job>.sql`` file here is DuckDB SQL over the delivered tables, which
are visible as views under their own names (``raw_sales``, ...).
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
