import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from saaslens.functions import newest_time
from saaslens.plans import events as ev
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (ev.run_tenant_kpi_block, ev.TENANT_KPI_BLOCK_SQL),
    (ev.run_tenant_kpi_monthly, ev.TENANT_KPI_MONTHLY_SQL),
    (ev.run_dashboard_overview, ev.DASHBOARD_OVERVIEW_SQL),
    (ev.run_event_volume_buckets, ev.EVENT_VOLUME_BUCKETS_SQL),
    (ev.run_event_id_group_count, ev.EVENT_ID_GROUP_COUNT_SQL),
    (ev.run_event_dedup_check, ev.EVENT_DEDUP_CHECK_SQL),
    (ev.run_marker_visibility, ev.MARKER_VISIBILITY_SQL),
    (ev.run_retention_assess, ev.RETENTION_ASSESS_SQL),
    (ev.run_retention_by_partition, ev.RETENTION_BY_PARTITION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_tolerance(spark, folder):
    d = os.path.join(data_root(), folder)
    got = ev.run_approx_distinct_profile(spark, d).first()
    exact = duck(d).execute("SELECT count(*), count(DISTINCT event_id), count(DISTINCT user_id), "
                            "count(DISTINCT tenant_id) FROM saas_events").fetchall()[0]
    assert got.rows == exact[0]
    for est, want in zip((got.approx_event_ids, got.approx_users, got.approx_tenants), exact[1:]):
        assert abs(est - want) <= 0.05 * want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    for r in ev.run_approx_latency_quantiles(spark, d).collect():
        durations = [x[0] for x in con.execute(
            "SELECT duration_ms FROM saas_events WHERE service_name IS NOT DISTINCT FROM ? "
            "AND event_type IS NOT DISTINCT FROM ? ORDER BY duration_ms", [r.service_name, r.event_type]).fetchall()]
        n = len(durations)
        assert r.events == n
        slack = max(1, 0.01 * n)
        for q, est in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(durations) if x == est]
            assert ranks and any(abs(k - q * n) <= slack for k in ranks), (r, q, est)


def test_newest_time_is_exact_and_pushed(spark, scratch_dir):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 12, 0, 0, 123456),), (None,),
                                (dt.datetime(2026, 2, 1),)], "t timestamp")
    got = df.select(newest_time(df, "t").alias("x")).first().x
    assert got == dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
    empty = df.where("t is null")
    assert empty.select(newest_time(empty, "t").alias("x")).first().x is None
    path = os.path.join(scratch_dir, "t")
    df.write.parquet(path)
    table = spark.read.parquet(path)
    plan = table.where(F.col("t") >= newest_time(table, "t"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(t," in plan
