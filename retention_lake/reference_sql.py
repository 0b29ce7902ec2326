"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``.sql`` file sits in a ``reference`` folder beside the code of the
query it checks and is named after that query.  The SQL reads the source
tables as views of the same names.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "operators" / "reference", Path(__file__).parent / "plans" / "reference")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
