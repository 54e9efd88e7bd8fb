"""One row per key, chosen by an ordering: the "latest record" operator.

Implemented as a single aggregation of ``min(struct(sort keys..., payload...))`` so Spark runs
it as a partial (map-side) aggregate followed by a final aggregate: a key that holds a third of
all rows collapses to one struct per task before the shuffle, instead of being sorted in one task
as a ``row_number()`` window would. Descending numeric and time keys are negated so every key
sorts the same way; strings cannot be negated, so an ordering that mixes ascending and descending
strings falls back to a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _negate(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return -c.cast("int")
    return -c


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """For each ``keys`` group keep the first row under ``order``.

    ``order`` is a list of ``(column, descending)`` pairs; ``columns`` are the payload columns to
    return (default: all non-key columns). Nulls in sort keys sort first.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    is_str = {c: isinstance(types[c], T.StringType) for c, _ in order}
    str_desc = any(desc and is_str[c] for c, desc in order)
    str_asc = any((not desc) and is_str[c] for c, desc in order)
    if str_desc and str_asc:
        return _pick_with_window(df, keys, order, columns)
    use_max = str_desc
    comps = []
    for i, (c, desc) in enumerate(order):
        col = F.col(c)
        if not is_str[c] and desc != use_max:
            col = _negate(col, types[c])
        comps.append(col.alias(f"__k{i}"))
    payload = [F.col(c).alias(c) for c in columns]
    agg = F.max if use_max else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*comps, *payload)).alias("__pick"))
    return picked.select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in columns])


def _pick_with_window(df, keys, order, columns):
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first() for c, d in order])
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1)
              .select(*keys, *columns))
