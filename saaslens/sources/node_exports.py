"""Tables exported by each node as tab-separated text, and gathered again in one scan.

A node's rows lie in a folder named after it; the files have a header line and do not hold the node. Text is
escaped (see ``ESCAPES``) so that a row is one line: two backslashes stand for one, and ``NULL`` alone for a
missing value. Maps and other nested values are JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaslens.session import new_work_path
from saaslens.sources.tables import read_table

NULL = "\\N"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
_FOLDER = "node"
_PREFIX = "of-"  # keeps the folder of a node without a name apart from that of null
_FORMAT = {"sep": "\t", "header": "true", "quote": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _nested(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.MapType, T.ArrayType, T.StructType))


def _escape(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    text = F.replace(F.to_json(column) if _nested(field) else column.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for character, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL)).alias(field.name)


def _unescape(field: T.StructField) -> Column:
    raw = F.coalesce(F.col(f"`{field.name}`"), F.lit(""))  # the reader takes empty text for null

    def plain(piece: Column) -> Column:
        for character, escaped in ESCAPES.items():
            piece = F.replace(piece, F.lit(escaped), F.lit(character))
        return piece

    # Between double backslashes, each backslash starts an escape.
    text = F.when(raw != NULL, F.array_join(F.transform(F.split(raw, r"\\\\", -1), plain), "\\"))
    return (F.from_json(text, field.dataType) if _nested(field) else text.cast(field.dataType)).alias(field.name)


def write_node_exports(table: DataFrame, path: str, node: str = "host") -> None:
    """Write the rows of each ``node`` into a folder of its own below the new folder ``path``."""
    columns = [_escape(f) for f in table.schema.fields if f.name != node]
    (table.select(*columns, F.concat(F.lit(_PREFIX), F.url_encode(node)).alias(_FOLDER))
     .hint("rebalance", _FOLDER).write.partitionBy(_FOLDER).options(**_FORMAT).csv(path))


def read_node_exports(spark: SparkSession, path: str, schema: T.StructType, node: str = "host") -> DataFrame:
    """All nodes' rows as one table of ``schema``, in one scan however many nodes there are."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields if f.name != node])
    rows = spark.read.schema(texts.add(_FOLDER, "string")).options(**_FORMAT).csv(path)
    name = F.url_decode(F.substring(_FOLDER, len(_PREFIX) + 1, 2 ** 31 - 1)).alias(node)
    return rows.select(*(name if f.name == node else _unescape(f) for f in schema.fields))


def run_gather_node_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query log, exported by every node and gathered from all their folders."""
    log = read_table(spark, data_dir, "query_log")
    path = new_work_path(spark, "node-logs")
    write_node_exports(log, path)
    return read_node_exports(spark, path, log.schema)


GATHERED_LOG_SQL = "SELECT * FROM query_log"
