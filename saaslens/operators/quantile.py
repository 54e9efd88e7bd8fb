"""Exact quantiles of groups of any size.

Each group's values are counted, and the counts summed over slices of neighbouring values: a slice holds
the values that share their length in bits and their first eight bits. The slice sums, a bounded number
for each group, tell in which slice the wanted rank falls; only that slice is looked at value by value.
So no task holds or orders all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEADING_BITS = 8


def value_slice(value: Column) -> Column:
    """The slice of a whole number; slices are ordered like their values."""
    size = F.abs(value)
    dropped = F.greatest(F.length(F.bin(size)) - LEADING_BITS, F.lit(0))
    return F.signum(value).cast("long") * (dropped * (1 << LEADING_BITS) + F.call_function("shiftright", size, dropped))


def group_quantile(df: DataFrame, keys: Sequence[str], value: str, percent: int, name: str) -> DataFrame:
    """For each group the smallest ``value`` with at least ``percent`` % of the group's rows at or below it.

    ``value`` is a whole number; null values don't count, and a group without others has no row.
    """
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("long").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("slice", value_slice(F.col("value"))))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("slice")
    rank = F.call_function("div", F.sum("n").over(group) * percent + 99, F.lit(100))
    slices = (counts.groupBy(*keys, "slice").agg(F.sum("n").alias("n"))
              .select(*keys, "slice", rank.alias("rank"), F.sum("n").over(so_far).alias("upto"), "n")
              .where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
              .select(*[F.col(k).alias(f"wanted_{k}") for k in keys], F.col("slice").alias("wanted_slice"),
                      (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")))
    same = F.col("slice") == F.col("wanted_slice")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"wanted_{key}"))
    inside = F.sum("n").over(group.orderBy("value"))
    return (counts.join(slices, same).select(*keys, "value", "rank", inside.alias("upto"))
            .where("upto >= rank").groupBy(*keys).agg(F.min("value").alias(name)))
