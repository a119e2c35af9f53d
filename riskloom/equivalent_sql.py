"""DuckDB SQL equivalents of the jobs, written against views of the raw tables.

The queries favor clarity over speed and share no code with the jobs, so they serve as both a
readable reference implementation and an independent check.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?: (\w+)=(\w+))?\}")


def list_sql_files() -> dict[str, Path]:
    """Return the path of every ``.sql`` file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_equivalent_sql(name: str, **overrides: str) -> str:
    """Render ``<name>.sql``, inlining each ``${other}`` include as a subquery.

    ``${other a=b}`` substitutes ``b`` wherever that subquery includes ``a``, at any depth.
    """

    def render_subquery(match: re.Match) -> str:
        included, old, new = match.groups()
        if included in overrides:
            return f"(\n{render_equivalent_sql(overrides[included])})"
        return f"(\n{render_equivalent_sql(included, **overrides, **({old: new} if old else {}))})"

    return _INCLUDE_PATTERN.sub(
        render_subquery, list_sql_files()[name].read_text(encoding="utf-8")
    )
