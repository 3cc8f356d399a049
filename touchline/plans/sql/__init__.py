"""Plain SQL statements of what some jobs compute, over the stored tables.

Each ``<job>.sql`` file states a job's result in portable SQL (DuckDB
dialect) over views named after the stored tables; the tests run it next to
the Spark job and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def statements() -> dict[str, str]:
    """``{job name: SQL text}`` for every statement file in this folder."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
