"""A filter of keys that is small enough to send to every task.

Each key sets three bits in one 64-bit block. Rows of a large table whose bits are not all set cannot match
any key, so they need not be shuffled to find that out. The number of blocks is bounded: with more keys than
it was made for, the filter lets more rows pass and still never drops a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 20


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """Three bits chosen by a second hash, independent of the block."""
    mixed = F.xxhash64(key, F.lit(1))
    picked = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(mixed, at).bitwiseAND(F.lit(63)).cast("int")) for at in (0, 6, 12)]
    return picked[0].bitwiseOR(picked[1]).bitwiseOR(picked[2])


def may_match(df: DataFrame, column: str, keys: DataFrame, n_keys: int) -> DataFrame:
    """The rows of ``df`` whose ``column`` may be among the first column of ``keys``, and few others.

    ``n_keys`` is the number of keys, roughly. Null never matches.
    """
    blocks = min(MAX_BLOCKS, n_keys // KEYS_PER_BLOCK + 1)
    key = F.col(keys.columns[0])
    made = (keys.where(key.isNotNull()).groupBy(_block(key, blocks).alias("filter_block"))
            .agg(F.bit_or(_bits(key)).alias("filter_bits")))
    value = F.col(column)
    return (df.where(value.isNotNull()).withColumn("filter_block", _block(value, blocks))
            .join(F.broadcast(made), "filter_block")
            .where(F.col("filter_bits").bitwiseAND(_bits(value)) == _bits(value)).select(*df.columns))
