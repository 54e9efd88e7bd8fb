import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saaslens.plans import layout as lay
from saaslens.sources import files
from saaslens.sources.tables import EVENT_COLUMNS
from tests.compare import assert_same, duck, rows_of_spark


def _events(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "saas_events.parquet"))


def test_rewrite_keeps_rows_and_sorts_files(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "events")
    out = lay.rewrite_event_layout(spark, _events(spark, sf001), table)
    assert_same(out, duck(sf001), lay.REWRITTEN_EVENT_TABLE_SQL)
    again = lay.rewrite_event_layout(spark, spark.read.parquet(table), table, sort_key=lay.TIME_ORDER)
    assert_same(again, duck(sf001), lay.REWRITTEN_EVENT_TABLE_SQL)
    assert os.path.isdir(table) and os.path.isdir(table + "_replaced")
    # rows inside each written file follow the sort key
    part = spark.read.parquet(table).withColumn("f", F.input_file_name())
    for f in [r.f for r in part.select("f").distinct().limit(3).collect()]:
        ts = [r.event_timestamp for r in part.where(F.col("f") == f).collect()]
        assert ts == sorted(ts)


def test_compaction_checks_and_swaps(spark, odd, scratch_dir):
    table = os.path.join(scratch_dir, "events")
    lay.with_month(_events(spark, odd)).repartition(12).write.partitionBy("event_month").parquet(table)
    before = rows_of_spark(spark.read.parquet(table).select(*lay.TABLE_COLUMNS))
    check = lay.compact_small_files(spark, table, files_per_partition=1).first()
    assert check.equal and check.signature_before == check.signature_after
    months = spark.read.parquet(table).select("event_month").distinct().count()
    assert check.files_after <= months < check.files_before
    after = rows_of_spark(spark.read.parquet(table).select(*lay.TABLE_COLUMNS))
    assert sorted(map(str, before)) == sorted(map(str, after))
    rows, dsum, errors = check.signature_before.split(":")
    assert int(rows) == len(before)


def test_compaction_leaves_compact_months_and_full_files(spark, odd, scratch_dir):
    table = os.path.join(scratch_dir, "events table")
    events = lay.with_month(_events(spark, odd)).where("event_month is not null")
    months = sorted(r.event_month for r in events.select("event_month").distinct().collect())
    compact, crowded = months[0], months[1]
    events.where(F.col("event_month") == compact).coalesce(1).write.partitionBy("event_month").parquet(table)
    rows = events.where(F.col("event_month") == crowded)
    rows.unionByName(rows).unionByName(rows).unionByName(rows).coalesce(1).write.mode("append").partitionBy("event_month").parquet(table)
    large = set(os.listdir(f"{table}/event_month={crowded}"))
    rows.limit(20).repartition(5).write.mode("append").partitionBy("event_month").parquet(table)
    kept = sorted(os.listdir(f"{table}/event_month={compact}"))
    before = sorted(map(str, rows_of_spark(spark.read.parquet(table).select(*lay.TABLE_COLUMNS))))
    check = lay.compact_small_files(spark, table, files_per_partition=2).first()
    assert check.equal and check.signature_before == check.signature_after and check.files_after == len(_parts(table)) < check.files_before
    assert sorted(os.listdir(f"{table}/event_month={compact}")) == kept
    assert _only_parts(large) < _only_parts(os.listdir(f"{table}/event_month={crowded}"))
    assert sorted(map(str, rows_of_spark(spark.read.parquet(table).select(*lay.TABLE_COLUMNS)))) == before
    again = lay.compact_small_files(spark, table, files_per_partition=2).first()
    assert again.equal and again.files_before == again.files_after == check.files_after


def test_compaction_sorts_a_month_in_pieces(spark, sf001, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "events")
    lay.with_month(_events(spark, sf001)).repartition(6).write.partitionBy("event_month").parquet(table)
    remove, largest = files.remove_own, []

    def removed(spark, path):
        largest.append(max(pq.read_metadata(name).num_rows for name in _paths(path)) if path.endswith(".sorted") else 0)
        remove(spark, path)

    monkeypatch.setattr(files, "remove_own", removed)
    monkeypatch.setattr(lay, "PIECE_BYTES", 1 << 16)
    check = lay.compact_small_files(spark, table, files_per_partition=2).first()
    assert check.equal and check.files_after == len(_parts(table))
    months = {}
    for path in _paths(table):
        rows = pq.ParquetFile(path).read(columns=lay.TENANT_ORDER).to_pylist()
        keys = [tuple((row[c] is not None, row[c]) for c in lay.TENANT_ORDER) for row in rows]
        assert keys == sorted(keys)
        months.setdefault(os.path.dirname(path), []).append((keys[0], keys[-1]))
    # No sorted piece has as many rows as the files made of them.
    assert 0 < 2 * max(largest) < max(pq.read_metadata(path).num_rows for path in _paths(table))
    assert all(len(ranges) == 2 and min(ranges)[1] <= max(ranges)[0] for ranges in months.values())


def _only_parts(names):
    return {name for name in names if name.endswith(".parquet")}


def _parts(table):
    return [name for _, _, names in os.walk(table) for name in _only_parts(names)]


def _paths(folder):
    return [os.path.join(at, name) for at, _, names in os.walk(folder) for name in _only_parts(names)]


def test_a_swap_that_died_is_completed(spark, odd, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "events")
    lay.with_month(_events(spark, odd)).repartition(3).write.partitionBy("event_month").parquet(table)
    before = sorted(map(str, rows_of_spark(spark.read.parquet(table).select(*lay.TABLE_COLUMNS))))
    rename, moved = files.rename, []

    def dies(spark, src, dst):
        if len(moved) == 4:
            raise OSError("the job dies here")
        moved.append(src)
        rename(spark, src, dst)

    with monkeypatch.context() as patch:
        patch.setattr(files, "rename", dies)
        with pytest.raises(OSError, match="dies here"):
            lay.compact_small_files(spark, table)
    assert lay.compact_small_files(spark, table).first().equal
    assert sorted(map(str, rows_of_spark(spark.read.parquet(table).select(*lay.TABLE_COLUMNS)))) == before


def test_file_layout_lists_every_file(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "events")
    lay.rewrite_event_layout(spark, _events(spark, sf001), table)
    report = lay.file_layout_report(spark, table)
    assert report.count() == len(files.data_files(spark.read.parquet(table)))
    assert report.agg(F.sum("rows")).first()[0] == _events(spark, sf001).count()


def test_reconcile_detects_differences(spark, odd):
    left = _events(spark, odd)
    same = {r.metric: r for r in lay.reconcile_event_copies(left, left.orderBy("event_id")).collect()}
    assert all(r.equal for r in same.values()) and len(same) == 7
    right = left.limit(left.count() - 3).unionByName(left.limit(1))
    diff = {r.metric: r for r in lay.reconcile_event_copies(left, right).collect()}
    assert not diff["rows"].equal
    assert diff["only_left"].left_value >= 2 and not diff["only_left"].equal


def test_reconcile_matches_sql_for_equal_copies(spark, sf001):
    ev = _events(spark, sf001)
    assert_same(lay.reconcile_event_copies(ev, ev), duck(sf001), lay.RECONCILE_EVENT_COPIES_SQL)


def test_pruning_study_matches_sql(spark, sf001):
    df = lay.run_layout_pruning_study(spark, sf001, granule_rows=8192)
    assert_same(df, duck(sf001), lay.LAYOUT_PRUNING_STUDY_SQL)


def test_pruning_study_small_granules(spark, odd):
    rows = {r.design: r for r in lay.run_layout_pruning_study(spark, odd, granule_rows=64).collect()}
    good, bad = rows["tenant_order"], rows["time_order"]
    assert good.selected_granules < bad.selected_granules
    assert (good.requests, good.errors, good.avg_duration_ms, good.p95_duration_ms) == \
           (bad.requests, bad.errors, bad.avg_duration_ms, bad.p95_duration_ms)


def test_pruning_study_matches_sorted_granules(spark, odd):
    """Against the sorted rows themselves, for granules and filters of many sizes."""
    events = _events(spark, odd).where("event_timestamp is not null")
    rows = lay.with_month(events).toPandas()
    rows["event_timestamp"] = rows["event_timestamp"].dt.tz_localize(None)
    for size, tenant, start, end in ((7, 101, "2026-02-03", "2026-02-09"), (64, 1, "2026-01-01", "2026-06-01"), (50, 5000, "2026-03-01", "2026-03-01"),
                                     (10**6, 101, "2020-01-01", "2020-02-01")):
        got = {r.design: r for r in lay.layout_pruning_study(events, size, tenant=tenant, start=start, end=end).collect()}
        for design, key in lay.DESIGNS.items():
            prefix = key[:key.index("event_timestamp") + 1]
            fixed = {"tenant_id": tenant, "service_name": lay.KPI_SERVICE, "event_type": lay.KPI_EVENT_TYPE}
            low, high = (tuple(fixed.get(c, pd.Timestamp(t)) for c in prefix) for t in (start, end))
            granules = [part for _, month in rows.groupby("event_month") for order in [sorted(month[prefix].itertuples(index=False, name=None))]
                        for part in [order[i:i + size] for i in range(0, len(order), size)]]
            chosen = [g for g in granules if g[0] < high and g[-1] >= low]
            assert got[design][1:4] == (len(granules), len(chosen), sum(map(len, chosen)))


def test_pruning_study_of_an_empty_table(spark, odd):
    rows = lay.layout_pruning_study(_events(spark, odd).limit(0)).collect()
    assert sorted(r.design for r in rows) == sorted(lay.DESIGNS) and all(r[1:] == (0, 0, 0, 0, 0, None, None) for r in rows)


def test_retention_apply_rewrites_only_expired_months(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "events")
    lay.rewrite_event_layout(spark, _events(spark, sf001), table)
    untouched = sorted(os.listdir(os.path.join(table, "event_month=202604")))
    out = lay.retention_apply(spark, table, days=7)
    assert_same(out, duck(sf001), lay.RETAINED_EVENTS_SQL)
    months = sorted(d for d in os.listdir(table) if d.startswith("event_month="))
    assert months == ["event_month=202604"]
    assert sorted(os.listdir(os.path.join(table, "event_month=202604"))) != untouched
    again = lay.retention_apply(spark, table, days=7)
    assert_same(again, duck(sf001), lay.RETAINED_EVENTS_SQL)


def test_kpi_on_month_partitioned_table_prunes_months(spark, sf001, scratch_dir):
    from saaslens.plans import events as ev
    table = os.path.join(scratch_dir, "events")
    lay.rewrite_event_layout(spark, _events(spark, sf001), table)
    df = ev.tenant_kpi_block(spark.read.parquet(table))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in plan and "PushedFilters" in plan
    assert_same(df, duck(sf001), ev.TENANT_KPI_BLOCK_SQL)


def test_design_ratio(spark, odd):
    study = lay.run_layout_pruning_study(spark, odd, granule_rows=64)
    r = lay.design_ratio(study).first()
    assert r.granule_ratio > 1 and r.poor_granules > r.good_granules


def test_tsv_and_host_union(spark, scratch_dir):
    from saaslens.sources.files import write_tsv
    from saaslens.sources.tables import union_hosts
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    both = union_hosts({"node-1": a, "node-2": a})
    assert sorted(r.host for r in both.collect()) == ["node-1", "node-2"]
    write_tsv(both, os.path.join(scratch_dir, "t"), header=True)
    text = "".join(open(os.path.join(scratch_dir, "t", f)).read()
                   for f in sorted(os.listdir(os.path.join(scratch_dir, "t"))) if f.endswith(".csv"))
    assert text.splitlines()[0] == "n\ts\thost"


def test_compare_copies_matches_direct_sums(spark, odd):
    left = lay.with_month(_events(spark, odd))
    ids = [r.event_id for r in left.select("event_id").distinct().orderBy("event_id").limit(3).collect()]
    right = left.where(~F.col("event_id").isin(ids[:2])).unionByName(left.where(F.col("event_id") == ids[2]))
    got = lay.compare_copies(left, right).first()
    for side, df in (("signature_before", left), ("signature_after", right)):
        r = df.agg(F.count(F.lit(1)), F.coalesce(F.sum("duration_ms"), F.lit(0)),
                   F.count_if(F.col("status_code") >= 400)).first()
        assert got[side] == f"{r[0]}:{r[1]}:{r[2]}"
    only_left = left.exceptAll(right).count()
    only_right = right.exceptAll(left).count()
    assert (got.only_left, got.only_right) == (only_left, only_right)
    assert only_left + only_right > 0


def test_design_ratio_matches_sql(spark, odd):
    assert_same(lay.run_design_ratio(spark, odd), duck(odd), lay.DESIGN_RATIO_SQL)


def test_design_ratio_without_matching_granules(spark):
    study = spark.createDataFrame([("time_order", 4, 1000), ("tenant_order", 0, 0)],
                                  "design string, selected_granules bigint, selected_rows bigint")
    r = lay.design_ratio(study).first()
    assert r.granule_ratio is None and r.row_ratio is None and r.poor_granules == 4
