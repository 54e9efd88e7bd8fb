"""Query load and patterns against plain Python over the same rows."""

import math
import os
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from saaslens.operators.quantile import group_quantile, value_slice
from saaslens.plans.workload import concurrent_query_load, workload_patterns

LOG = ("host string, user string, type string, query string, query_duration_ms long, read_rows long, memory_usage long, "
       "exception_code int, profile_events map<string,long>, event_time_microseconds timestamp")


def _log_rows(log):
    rows = {}
    for r in log.collect():
        key = tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r)
        rows[key] = r
    return list(rows.values())


def _pattern(query):
    query = re.sub(r"'[^']*'", "?", query)
    query = re.sub(r"(?<![A-Za-z0-9_])[0-9]+(?![A-Za-z0-9_])", "?", query)
    query = re.sub(r"[ \t\n\r]+", " ", query).strip(" ")
    return re.sub("[A-Z]", lambda m: m.group().lower(), query)


def _expected_patterns(rows):
    groups = defaultdict(list)
    for r in rows:
        if r["type"] != "QueryStart":
            groups[_pattern(r["query"])].append(r)
    for pattern, found in groups.items():
        runs = [r for r in found if r["type"] == "QueryFinish"]
        failed = [r for r in found if r["type"] != "QueryFinish"]
        memory = sorted(r["memory_usage"] for r in runs)
        yield (pattern, len(runs), len(failed), sum(r["exception_code"] == 241 for r in failed), len({r["user"] for r in found}),
               sum(r["query_duration_ms"] for r in runs), sum(r["read_rows"] for r in runs),
               sum((r["profile_events"] or {}).get("SelectedMarks", 0) for r in runs),
               memory[math.ceil(95 * len(memory) / 100) - 1] if runs else None, memory[-1] if runs else None)


def _expected_load(rows):
    spans = defaultdict(list)
    for r in rows:
        if r["type"] in ("QueryFinish", "ExceptionWhileProcessing") and r["query_duration_ms"] > 0:
            end = r["event_time_microseconds"]
            start = end - timedelta(milliseconds=r["query_duration_ms"])
            day = datetime(start.year, start.month, start.day)
            while day < end:
                spans[r["host"], day].append((max(start, day), min(end, day + timedelta(days=1)), r["memory_usage"]))
                day += timedelta(days=1)
    for (host, day), found in spans.items():
        changes = defaultdict(lambda: [0, 0])
        for start, end, memory in found:
            for at, sign in ((start, 1), (end, -1)):
                changes[at][0] += sign
                changes[at][1] += sign * memory
        running = held = peak = 0
        most = None
        for at in sorted(changes):
            running, held = running + changes[at][0], held + changes[at][1]
            peak = max(peak, running)
            if running and (most is None or held > most[0]):
                most = (held, at)
        yield host, day.date(), len(found), peak, *most


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reports_match_plain_python(spark, folder):
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "query_log.parquet"))
    rows = _log_rows(log)
    assert sorted(map(tuple, workload_patterns(log).collect()), key=str) == sorted(_expected_patterns(rows), key=str)
    assert sorted(map(tuple, concurrent_query_load(log).collect())) == sorted(_expected_load(rows))


def test_patterns_of_made_up_queries(spark):
    queries = ["SELECT 'a\nb' ,  12 FROM t1 WHERE x=7.5", "select '' , 3 from t1 where x=00.1", "select v12a, 'open", "É 5é _6 7"]
    log = spark.createDataFrame([("h", "u", "QueryFinish", q, 1, 1, 1, 0, {}, datetime(2026, 1, 1)) for q in queries], LOG)
    assert {r["pattern"]: r["runs"] for r in workload_patterns(log).collect()} == {
        "select ? , ? from t1 where x=?.?": 2, "select v12a, 'open": 1, "É ?é _6 ?": 1}


def test_load_over_midnight(spark):
    at = [datetime(2026, 1, 2, 0, 0, 10), datetime(2026, 1, 2), datetime(2026, 1, 2, 0, 0, 10)]
    log = spark.createDataFrame(
        [("h", "u", "QueryFinish", "q", ms, 0, memory, 0, {}, t) for t, ms, memory in zip(at, (20_000, 5_000, 10_000), (5, 7, 1))], LOG)
    midnight = datetime(2026, 1, 2)
    assert sorted(map(tuple, concurrent_query_load(log).collect())) == [
        ("h", date(2026, 1, 1), 2, 2, 12, midnight - timedelta(seconds=5)), ("h", date(2026, 1, 2), 2, 2, 6, midnight)]
    assert concurrent_query_load(log.limit(0)).count() == 0


def test_quantile_of_large_groups(spark):
    values = [(g, v) for g in (None, 1) for v in [-(10**12), -5000, -1, 0, 1, 2047, 2048, 2049, 10**9, 10**9 + 1, 2**62] * 3]
    df = spark.createDataFrame(values + [(2, None)], "g int, v long")
    for percent in (1, 34, 50, 95, 100):
        found = sorted(v for g, v in values if g == 1)
        wanted = found[math.ceil(percent * len(found) / 100) - 1]
        assert {tuple(r) for r in group_quantile(df, ["g"], "v", percent, "q").collect()} == {(None, wanted), (1, wanted)}
    slices = [r[0] for r in df.where("g = 1").distinct().orderBy("v").select(value_slice(F.col("v"))).collect()]
    assert slices == sorted(slices)
