"""Format constants as Spark SQL literals.

Expressions with one term per feature are built as SQL strings and parsed once, because building them
from Column objects costs a JVM call for every node.
"""

import math
from collections.abc import Iterable


def number(value: float | None) -> str:
    """Format ``value`` as a double literal that round-trips exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def text(value: str | None) -> str:
    """Format a string literal, escaping quotes, backslashes and dollar signs to prevent SQL injection."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + "".join(f"\\u{ord(char):04x}" if char in "'\\$" else char for char in value)
        + "'"
    )


def array(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"
