import os

import pytest
from pyspark.sql import functions as F

from saaslens.plans import operations as ops
from saaslens.plans.layout import rewrite_event_layout
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_nodes(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(ops.run_cluster_nodes(spark, d), duck(d), ops.CLUSTER_NODES_SQL)


def test_alerts_cover_rules(spark, sf001):
    rows = ops.run_alert_rules(spark, sf001).collect()
    assert rows and set(r.rule for r in rows) <= {
        "partition_lagging", "consumer_exceptions_rising", "commits_stalled", "replicas_unhealthy",
        "memory_errors_recurring", "too_many_parts", "data_past_retention"}
    assert "data_past_retention" in {r.rule for r in rows}


def test_run_checks_shape(spark, odd):
    rows = ops.run_run_checks(spark, odd).collect()
    assert len(rows) == 5
    for r in rows:
        assert r.passed == (r.actual == r.expected)
    by_name = {r.check: r for r in rows}
    assert not by_name["event_rows_without_duplicates"].passed


def test_smoke_load_is_idempotent(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "events")
    rewrite_event_layout(spark, spark.read.parquet(os.path.join(sf001, "saas_events.parquet")), table)
    first = {r.event_id: r for r in ops.smoke_event_load(spark, table).collect()}
    assert len(first) == 8 and all(r.visible_once and r.loaded_now for r in first.values())
    second = {r.event_id: r for r in ops.smoke_event_load(spark, table).collect()}
    assert all(r.visible_once and not r.loaded_now for r in second.values())


def test_mutation_status_latest(spark):
    m = spark.createDataFrame(
        [("db", "t", "DELETE WHERE x", 1, 0, "2026-01-01 00:00:00", ""),
         ("db", "t", "MODIFY TTL", 0, 3, "2026-01-02 00:00:00", "timeout"),
         ("db", "u", "UPDATE y", 1, 0, "2026-01-01 00:00:00", "")],
        "database string, table string, command string, is_done int, parts_to_do bigint, create_time string, "
        "latest_fail_reason string").selectExpr("*", "cast(create_time as timestamp) as ts").drop("create_time") \
        .withColumnRenamed("ts", "create_time")
    got = {r.table: r for r in ops.mutation_status(m).collect()}
    assert got["t"].command == "MODIFY TTL" and got["t"].parts_to_do == 3 and got["u"].is_done == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mutation_status_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(ops.run_mutation_status(spark, d), duck(d), ops.MUTATION_STATUS_SQL)


def test_queued_mutations_counts_tasks_once(spark):
    q = spark.createDataFrame(
        [("h1", "db", "t", "MUTATE_PART", "2026-01-01 00:00:00", "p_1_1_0", 2, "Checksum mismatch"),
         ("h1", "db", "t", "MUTATE_PART", "2026-01-01 00:00:00", "p_1_1_0", 2, "Checksum mismatch"),
         ("h2", "db", "t", "MUTATE_PART", "2026-01-03 00:00:00", "p_1_1_0", 0, ""),
         ("h1", "db", "t", "MUTATE_PART", "2026-01-02 00:00:00", "p_2_2_0", 1, "Timeout"),
         ("h1", "db", "t", "GET_PART", "2026-01-05 00:00:00", "p_3_3_0", 9, "Connection refused"),
         ("h1", "db", "u", "MUTATE_PART", "2026-01-01 00:00:00", "p_4_4_0", 0, "")],
        "host string, database string, table string, type string, create_time string, new_part_name string, "
        "num_tries int, last_exception string").withColumn("create_time", F.col("create_time").cast("timestamp"))
    got = {r.table: r for r in ops.mutation_status(ops.queued_mutations(q)).collect()}
    assert got["t"].parts_to_do == 3 and got["t"].latest_fail_reason == "Timeout"
    assert str(got["t"].create_time) == "2026-01-03 00:00:00"
    assert got["u"].parts_to_do == 1 and got["u"].latest_fail_reason == "" and got["u"].is_done == 0
