"""Exact multiset comparison of two DataFrames with the same columns.

Both sides are tagged, unioned and grouped by every column once: one shuffle, with map-side
partial counts (so many copies of one row collapse before the shuffle). Nulls group with nulls.
Returns one row: rows of the left without a one-to-one partner on the right, and vice versa.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_counts(left: DataFrame, right: DataFrame, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Every distinct row of either side with its number of copies on the left (``__l``) and on
    the right (``__r``).

    With ``partitions``, rows are dealt over so many tasks before any are counted. This bounds the memory of a
    task where nearly all rows differ, so that counting them before the shuffle would only hold them.
    """
    cols = list(columns)
    tagged = (left.select(*cols).withColumn("__side", F.lit(1))
              .unionByName(right.select(*cols).withColumn("__side", F.lit(-1))))
    if partitions:
        tagged = tagged.repartition(partitions, *cols)
    return tagged.groupBy(*cols).agg(
        F.sum(F.when(F.col("__side") == 1, 1).otherwise(0)).cast("bigint").alias("__l"),
        F.sum(F.when(F.col("__side") == -1, 1).otherwise(0)).cast("bigint").alias("__r"))


def difference_columns() -> list:
    """Aggregates over :func:`multiset_counts`: rows without a partner on the other side."""
    return [
        F.coalesce(F.sum(F.greatest(F.col("__l") - F.col("__r"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col("__r") - F.col("__l"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_right")]


def multiset_difference(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    return multiset_counts(left, right, columns).agg(*difference_columns())
