from saaslens.plans import storage
from tests.compare import assert_same, duck


def test_disk_usage_matches_sql(spark, odd):
    usage = storage.run_disk_usage(spark, odd)
    assert usage.count() > 0
    assert_same(usage.drop("total_text", "free_text"), duck(odd), storage.DISK_USAGE_SQL)
