"""File-level helpers for tables stored as folders of Parquet files.

Paths go through Spark's Hadoop file-system layer, so the same code works on a local disk, HDFS
or an object store. A table is replaced by writing the new copy next to it and renaming: the old
copy is moved aside (to ``<table>_replaced/<run>``), never deleted, so a replacement can be
undone and no data the job did not create is removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in a folder; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(p)) if fs.exists(p) else []


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created (never called on a caller's table)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def staging_path(table_path: str, run: str) -> str:
    return f"{table_path.rstrip('/')}_staging/{run}"


def backup_path(table_path: str, run: str) -> str:
    return f"{table_path.rstrip('/')}_replaced/{run}"


def replace_table(spark: SparkSession, new_path: str, table_path: str, run: str) -> str | None:
    """Put the folder ``new_path`` in place of ``table_path``; returns where the old copy went."""
    moved = None
    if exists(spark, table_path):
        moved = backup_path(table_path, run)
        rename(spark, table_path, moved)
    try:
        rename(spark, new_path, table_path)
    except Exception:
        if moved:
            rename(spark, moved, table_path)
        raise
    return moved


def _plan_path(table_path: str, run: str) -> str:
    return f"{staging_path(table_path, run)}.plan"


def swap_parts(spark: SparkSession, table_path: str, run: str, leaving: Iterable[str], arriving: Iterable[str]) -> None:
    """Move files or folders out of a table, and others from the run's staging folder into it.

    Names are relative to the table. The list of moves is written first, so that ``finish_swaps`` can
    complete a swap whose job died half way.
    """
    moves = [(f"out\t{name}",) for name in leaving] + [(f"in\t{name}",) for name in arriving]
    draft = f"{staging_path(table_path, run)}.draft"
    spark.createDataFrame(moves, "value string").write.text(draft)
    rename(spark, draft, _plan_path(table_path, run))
    _carry_out(spark, table_path, run)


def _carry_out(spark: SparkSession, table_path: str, run: str) -> None:
    """Do the moves of a plan that are not done yet, month by month, then file the plan with the old parts."""
    table, staged, backup, plan = table_path.rstrip("/"), staging_path(table_path, run), backup_path(table_path, run), _plan_path(table_path, run)
    moves = [row["value"].split("\t", 1) for row in spark.read.text(plan).collect()]
    for way, name in sorted(moves, key=lambda move: (move[1].split("/")[0], move[0] == "in")):
        if way == "in" and exists(spark, f"{staged}/{name}"):
            rename(spark, f"{staged}/{name}", f"{table}/{name}")
        elif way == "out" and exists(spark, f"{table}/{name}") and not exists(spark, f"{backup}/{name}"):
            rename(spark, f"{table}/{name}", f"{backup}/{name}")
    rename(spark, plan, f"{backup}/plan")


def finish_swaps(spark: SparkSession, table_path: str) -> None:
    """Complete the swaps of jobs that died while they replaced parts of a table.

    Jobs that replace parts of one table must not run at the same time.
    """
    for name in names(spark, f"{table_path.rstrip('/')}_staging"):
        if name.endswith(".plan"):
            _carry_out(spark, table_path, name.removesuffix(".plan"))


def data_files(df: DataFrame) -> list[str]:
    """The data files a DataFrame reads (from the file index, no data is scanned)."""
    return list(df.inputFiles())


def file_layout(table: DataFrame, partition_cols: list[str] | None = None) -> DataFrame:
    """One row per data file of a table read from files: path, size, rows and partition values."""
    parts = [c for c in (partition_cols or []) if c in table.columns]
    return (table.select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_size").alias("file_bytes"), *parts)
                 .groupBy("file_path", "file_bytes", *parts)
                 .agg(F.count(F.lit(1)).alias("rows")))


def write_tsv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write tab-separated text, with or without a header line."""
    df.write.option("sep", "\t").option("header", str(header).lower()).csv(path)
