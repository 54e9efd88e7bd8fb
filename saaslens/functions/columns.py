"""Column expressions used across reports. All are built-in Spark expressions (codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Units of a human-readable byte size, powers of 1024.
SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB"]

# Canonical UUID text: 8-4-4-4-12 hexadecimal digits, any letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_size(c) -> Column:
    """Bytes as text, e.g. 127.72 MiB: divide by the largest power of 1024 not above the value."""
    b = _col(c).cast("double")
    expr = F.format_string("%.2f " + SIZE_UNITS[0], b)
    for power in range(1, len(SIZE_UNITS)):
        scale = float(1024 ** power)
        expr = F.when(b >= scale, F.format_string("%.2f " + SIZE_UNITS[power], b / scale)).otherwise(expr)
    return F.when(b.isNull(), F.lit(None)).otherwise(expr)


def collapse_ws(c, length: int | None = None) -> Column:
    """Replace each run of spaces, tabs and newlines by one space, then keep the first ``length`` characters."""
    folded = F.regexp_replace(_col(c), r"[ \t\n]+", " ")
    return F.substring(folded, 1, length) if length else folded


def event_month(c) -> Column:
    """year*100+month of an instant, in UTC (the session time zone is pinned to UTC)."""
    ts = _col(c)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def is_uuid(c) -> Column:
    return _col(c).rlike(UUID_PATTERN)


def lower_quantile(name: str, q: float) -> Column:
    """Exact discrete quantile of column ``name``: the smallest value with at least ``q`` of the
    rows at or below it.

    Spark's ``percentile_disc`` keeps a value->count map per task and merges the maps, so a hot
    group collapses map-side; its memory grows with the number of distinct values, not rows.
    The result is cast back to an integral type.
    """
    return F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY `{name}`)").cast("bigint")


def newest_time(df: DataFrame, column: str) -> Column:
    """The newest value of timestamp ``column`` as a literal (null when there is none).

    It is computed once, as exact microseconds, before the report is planned: a window such as
    "the last two hours before the newest record" then folds to constant bounds that reach the
    Parquet scan as pushed filters, which a scalar subquery in the predicate cannot.
    """
    micros = df.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(micros)))
