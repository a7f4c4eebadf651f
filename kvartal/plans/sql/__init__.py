"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each file is named after the query it checks and reads the tables as views
named `listing_log`, `listing_pages`, `location_dim_current` and
`property_dim_current`. A file whose first line is `-- uses: clean_listings`
reads the cleaned table as `clean` (and its segments `sales` and `rents`);
the loader puts the cleaned table's definition, `clean_listings.cte`, in
front of it. Tests run both sides over the same tables and compare.
"""

from __future__ import annotations

import re
from importlib import resources

USES_CLEAN = "-- uses: clean_listings"
SEGMENTS = (
    "sales AS (SELECT * FROM clean WHERE listing_type = 'Sale'), "
    "rents AS (SELECT * FROM clean WHERE listing_type = 'Rent')"
)


def _with_clean(body: str, cte: str) -> str:
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    text = "\n".join(lines).strip()
    m = re.match(r"(?i)WITH\s", text)
    if m:
        return f"WITH {cte.strip()},\n{SEGMENTS},\n{text[m.end():]}"
    return f"WITH {cte.strip()},\n{SEGMENTS}\n{text}"


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file beside this module."""
    folder = resources.files(__name__)
    cte = folder.joinpath("clean_listings.cte").read_text(encoding="utf-8")
    cte = "\n".join(ln for ln in cte.splitlines() if not ln.startswith("--"))
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            body = entry.read_text(encoding="utf-8")
            out[entry.name[:-4]] = _with_clean(body, cte) if body.startswith(USES_CLEAN) else body
    return dict(sorted(out.items()))
