"""Shared pieces of the training-data operators: tables, settled intermediates, bounded maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.session import new_work_path
from saaslens.sources.tables import read_table

# The ASCII letters A to Z and their lower-case forms; other letters keep their case.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame below the session's shared folder and read it back.

    This cuts the lineage: whatever follows restarts from the written files, so a lost executor
    costs only its own tasks, and values drawn or numbered once stay the same in every later use.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so (in either case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def byte_map(lower: bool, keep) -> bytes:
    """A 256-entry byte table: A-Z to a-z if ``lower``; bytes that ``keep`` refuses become blanks."""
    out = bytearray(range(256))
    if lower:
        for byte in range(0x41, 0x5B):
            out[byte] = byte + 32
    return bytes(byte if keep(byte) else 0x20 for byte in out)


def utf8_bytes(text: F.Column) -> F.Column:
    """UTF-8 length of a text; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
