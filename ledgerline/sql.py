"""Reference SQL kept beside the jobs it checks.

Each ``<query name>.sql`` file in ``plans`` or ``stats`` states what that query
returns in plain DuckDB SQL over the input tables registered as views under
their table names; tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    out = {}
    for folder in ("plans", "stats"):
        for path in sorted((_HERE / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
