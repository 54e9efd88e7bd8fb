import os
from functools import reduce

import pytest
from pyspark.sql import functions as F

from saaslens.plans import queries as q


def test_stage_comparison_orders_stages(spark, sf001):
    rows = q.run_stage_comparison(spark, sf001).collect()
    for r in rows:
        assert r.stage in q.STAGE_ORDER
        assert r.stage_rank == q.STAGE_ORDER.index(r.stage) + 1


def test_stages_keep_every_finished_run(spark, sf001):
    """Made-up runs of one query: finished, failed, finished, failed, finished."""
    template = spark.read.parquet(os.path.join(sf001, "query_log.parquet")).limit(1)
    runs = [("q0", 0), ("q1", 241), ("q2", 0), ("q3", 241), ("q4", 0)]
    log = reduce(lambda a, b: a.unionByName(b), [
        template.withColumns({
            "query_id": F.lit(query_id), "query": F.lit("SELECT  heavy"), "exception_code": F.lit(code).cast("int"),
            "type": F.lit(q.EXCEPTION_TYPES[-1] if code else q.FINISH),
            "event_time_microseconds": F.lit(f"2026-03-01 00:0{i}:00").cast("timestamp")})
        for i, (query_id, code) in enumerate(runs)])
    stages = [(r.stage, r.runs) for r in q.stage_comparison(log).collect()]
    assert stages == [("baseline", 1), ("failure", 2), ("recovery", 2)]
    chosen = q.stage_comparison(log, {"baseline": "q2", "failure": "q3", "recovery": "q4"}).collect()
    assert [(r.stage, r.runs, r.exception_code) for r in chosen] == [("baseline", 1, 0), ("failure", 1, 241), ("recovery", 1, 0)]
