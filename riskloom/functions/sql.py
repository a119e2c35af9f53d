"""Safe quoting of identifiers and formatting of literals in SQL expressions."""

import math
import re
from collections.abc import Iterable

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .+-]*")


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def alias(expression: str, name: str) -> str:
    """Alias an expression as ``name``."""
    return f"{expression} AS {quote(name)}"


def number(value: float | None) -> str:
    """Return a double literal that round-trips to exactly ``value``."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def text(value: str) -> str:
    """Return a string literal.

    Strings with special characters are hex-encoded as UTF-8, so neither the session's escaping
    rules nor its variable substitution can alter them.
    """
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array(elements: Iterable[str], element_type: str) -> str:
    """Build an array expression, cast to an array of ``element_type`` if it is empty."""
    elements_sql = ", ".join(elements)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS ARRAY<{element_type}>)"
    )
