"""Exact de-duplication of whole rows, including rows that carry map columns.

Spark cannot compare maps, so each top-level map is turned into its entries sorted by key for
the comparison and rebuilt afterwards. The work is one hash aggregation over all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_rows(df: DataFrame) -> DataFrame:
    maps = {f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)}
    if not maps:
        return df.dropDuplicates()
    encoded = df.select(*[F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c) for c in df.columns])
    return encoded.dropDuplicates().select(
        *[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])
