"""Snippets shared by the plain-SQL statements of results (the ``*_SQL`` constants).

They are written for an ANSI-style engine over the same tables and state exactly what the
DataFrame plans compute: readable sizes, white-space folding, means rounded half-up.
"""

from __future__ import annotations

from saaslens.functions.columns import SIZE_UNITS


def size_sql(expr: str) -> str:
    """Readable size of a byte count: two decimals and the largest fitting unit of 1024."""
    parts = []
    for power, unit in reversed(list(enumerate(SIZE_UNITS))):
        if power == 0:
            parts.append(f"ELSE printf('%.2f {unit}', round(({expr})::DOUBLE, 2)) END")
        else:
            scale = float(1024 ** power)
            parts.append(f"WHEN ({expr}) >= {scale} THEN printf('%.2f {unit}', round(({expr}) / {scale}, 2))")
    return "CASE " + " ".join(parts)


def fold_sql(expr: str, n: int) -> str:
    """White-space runs (space, tab, newline) as one space, first ``n`` characters."""
    return f"left(regexp_replace({expr}, '[ \\t\\n]+', ' ', 'g'), {n})"


def avg2_sql(expr: str) -> str:
    """Mean of an integer column rounded half-up to two places, computed exactly in integers."""
    return (f"((200 * sum({expr})::HUGEINT + count({expr})) // (2 * count({expr})))::DOUBLE / 100")
