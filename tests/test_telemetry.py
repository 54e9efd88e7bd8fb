import os

import pytest

from saaslens.plans import consumers as c
from saaslens.plans import replicas as r
from saaslens.plans import storage as s
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (s.run_storage_summary, s.STORAGE_SUMMARY_SQL),
    (s.run_partition_distribution, s.PARTITION_DISTRIBUTION_SQL),
    (s.run_largest_parts, s.LARGEST_PARTS_SQL),
    (s.run_small_file_report, s.SMALL_FILE_REPORT_SQL),
    (s.run_too_many_parts_alert, s.TOO_MANY_PARTS_ALERT_SQL),
    (s.run_reconcile_replica_rows, s.RECONCILE_REPLICA_ROWS_SQL),
    (s.run_retention_storage_delta, s.RETENTION_STORAGE_DELTA_SQL),
    (s.run_ttl_definitions, s.TTL_DEFINITIONS_SQL),
    (s.run_stream_tables, s.STREAM_TABLES_SQL),
    (r.run_replica_health, r.REPLICA_HEALTH_SQL),
    (r.run_replica_summary, r.REPLICA_SUMMARY_SQL),
    (r.run_dashboard_replica_health, r.DASHBOARD_REPLICA_HEALTH_SQL),
    (r.run_replica_paths, r.REPLICA_PATHS_SQL),
    (r.run_replication_state_tuple, r.REPLICATION_STATE_TUPLE_SQL),
    (r.run_replica_recovery_time, r.REPLICA_RECOVERY_TIME_SQL),
    (r.run_replication_queue_recent, r.REPLICATION_QUEUE_RECENT_SQL),
    (r.run_replica_queue_stuck_tasks, r.REPLICA_QUEUE_STUCK_TASKS_SQL),
    (c.run_consumer_report, c.CONSUMER_REPORT_SQL),
    (c.run_consumer_summary, c.CONSUMER_SUMMARY_SQL),
    (c.run_consumer_exceptions, c.CONSUMER_EXCEPTIONS_SQL),
    (c.run_dashboard_consumer_health, c.DASHBOARD_CONSUMER_HEALTH_SQL),
    (c.run_consumer_exception_growth, c.CONSUMER_EXCEPTION_GROWTH_SQL),
    (c.run_commit_stall_alert, c.COMMIT_STALL_ALERT_SQL),
    (c.run_consumer_lag, c.CONSUMER_LAG_SQL),
    (c.run_partition_stall_intervals, c.PARTITION_STALL_INTERVALS_SQL),
    (c.run_group_ingest_stalls, c.GROUP_INGEST_STALLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
