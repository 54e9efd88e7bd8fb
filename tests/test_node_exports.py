import os
from datetime import datetime

from saaslens.sources.node_exports import GATHERED_LOG_SQL, read_node_exports, run_gather_node_logs, write_node_exports
from tests.compare import assert_same, duck


def test_gathered_log_matches_table(spark, sf001, odd):
    for data in (sf001, odd):
        assert_same(run_gather_node_logs(spark, data), duck(data), GATHERED_LOG_SQL)


def test_every_text_comes_back(spark, scratch_dir):
    texts = ["", " ", "\t", "\\", "\\N", "\\\\N", "a\\tb", "a\\\tb\\\\\tc", "two\nlines\r\n", '"quoted" ""', "'", "\0", "\\0", "#x", " é \x85日本 ",
             "a,b", None, "null", "\\n\\", "﻿x"]
    hosts = ["", "node-1", "007", "a/b=c%2F", "日本 *?{}", None, "..", "__HIVE_DEFAULT_PARTITION__"]
    at = datetime(2026, 1, 1, 0, 0, 0, 123456)
    maps = [{}, None, {"a\t\"b\\": 2 ** 62, "": None}]
    rows = [(t, hosts[i % len(hosts)], maps[i % 3], at, i if i % 4 else None, t) for i, t in enumerate(texts * 8)]
    table = spark.createDataFrame(rows, "first string, host string, counts map<string,long>, at timestamp, n int, `a.b` string")
    write_node_exports(table, os.path.join(scratch_dir, "x"))
    back = read_node_exports(spark, os.path.join(scratch_dir, "x"), table.schema)
    assert back.columns == table.columns
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    assert len([n for n in os.listdir(os.path.join(scratch_dir, "x")) if n.startswith("node=")]) == len(hosts)


def test_no_rows(spark, scratch_dir):
    table = spark.createDataFrame([], "host string, a int")
    write_node_exports(table, os.path.join(scratch_dir, "x"))
    assert read_node_exports(spark, os.path.join(scratch_dir, "x"), table.schema).collect() == []
