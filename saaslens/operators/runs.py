"""Maximal runs of consecutive flagged rows in an ordered series (gaps and islands).

Each series (``partition_cols``) is ordered by ``order_col``; a run starts at a flagged row whose
predecessor is absent or unflagged. The running count of run starts numbers the runs. The window
is partitioned by the series key, so one series is ordered inside one task: series here are
per-consumer or per-partition telemetry samples, small next to the event data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flagged_runs(df: DataFrame, partition_cols: Sequence[str], order_col: str, flag: Column) -> DataFrame:
    """Return the flagged rows with ``run_id`` numbering their run inside the series."""
    w = Window.partitionBy(*partition_cols).orderBy(F.col(order_col))
    flagged = df.withColumn("__flag", F.coalesce(flag, F.lit(False)))
    prev = F.lag("__flag").over(w)
    start = (F.col("__flag") & (prev.isNull() | ~prev)).cast("int")
    numbered = flagged.withColumn("__start", start).withColumn(
        "run_id", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.where(F.col("__flag")).drop("__flag", "__start")
