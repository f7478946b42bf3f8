"""Reference SQL queries (DuckDB) that specify the expected output of the entry points.

Each query is stored in ``<name>.sql`` next to the code it describes and can include another as a
subquery with ``{{other_name}}``. The queries favour clarity and correctness over performance.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def spec_files() -> dict[str, Path]:
    """Map each query name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def spec_sql(name: str) -> str:
    """Return the named query as self-contained SQL, recursively inlining referenced queries."""
    template = spec_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{spec_sql(match[1])})", template)
