import os

import pytest
from pyspark.sql import functions as F

from saaslens.plans.messages import STRICT_INGEST_EVENTS_SQL
from saaslens.streaming import jobs
from saaslens.streaming.ingest import ingest_batch, read_events, read_quarantine, start_ingest
from saaslens.streaming.offsets import OffsetLedger
from saaslens.streaming.sources import file_message_stream
from tests.compare import assert_same, duck


def test_ingest_and_quarantine_match_sql(spark, sf001, scratch_dir):
    paths = jobs.ingest_folder(spark, sf001, work=os.path.join(scratch_dir, "w"))
    con = duck(sf001)
    assert_same(read_events(spark, paths["events"]), con, jobs.STREAM_INGEST_EVENTS_SQL)
    assert_same(read_quarantine(spark, paths["quarantine"]), con, jobs.STREAM_QUARANTINE_EVENTS_SQL)


def _split_messages(spark, src, dst, parts=4):
    msgs = spark.read.parquet(os.path.join(src, "event_messages.parquet"))
    bounds = msgs.approxQuantile("kafka_offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("kafka_offset") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("kafka_offset") <= edges[i + 1])
        msgs.where(cond).coalesce(1).write.parquet(os.path.join(dst, f"part{i}"))
        f = [x for x in os.listdir(os.path.join(dst, f"part{i}")) if x.endswith(".parquet")][0]
        os.rename(os.path.join(dst, f"part{i}", f), os.path.join(dst, f"event_messages_{i}.parquet"))
    # a redelivered copy of the second file arrives last
    msgs.where((F.col("kafka_offset") > edges[1]) & (F.col("kafka_offset") <= edges[2])).coalesce(1) \
        .write.parquet(os.path.join(dst, "again"))
    f = [x for x in os.listdir(os.path.join(dst, "again")) if x.endswith(".parquet")][0]
    os.rename(os.path.join(dst, "again", f), os.path.join(dst, "event_messages_9.parquet"))


def test_many_batches_copies_and_restart(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    os.makedirs(src)
    _split_messages(spark, odd, src)
    work = os.path.join(scratch_dir, "w")
    paths = jobs.ingest_folder(spark, src, work=work, max_files_per_trigger=1)
    con = duck(odd)
    assert_same(read_events(spark, paths["events"]), con, jobs.STREAM_INGEST_EVENTS_SQL)
    # restarting on the same checkpoint finds nothing new and writes nothing twice
    jobs.ingest_folder(spark, src, work=work, max_files_per_trigger=1)
    assert_same(read_events(spark, paths["events"]), con, jobs.STREAM_INGEST_EVENTS_SQL)
    assert_same(read_quarantine(spark, paths["quarantine"]), con, jobs.STREAM_QUARANTINE_EVENTS_SQL)


@pytest.fixture
def landed_folder(spark, odd, scratch_dir):
    """A data folder whose messages are a folder of several files."""
    table = os.path.join(scratch_dir, "landed", "event_messages.parquet")
    spark.read.parquet(os.path.join(odd, "event_messages.parquet")).repartition(3).write.parquet(table)
    return os.path.dirname(table)


def test_ingest_of_a_folder_of_files(spark, odd, landed_folder, scratch_dir):
    paths = jobs.ingest_folder(spark, landed_folder, work=os.path.join(scratch_dir, "w"), max_files_per_trigger=2)
    assert_same(read_events(spark, paths["events"]), duck(odd), jobs.STREAM_INGEST_EVENTS_SQL)


def test_quarantine_of_a_folder_of_files(spark, odd, landed_folder):
    assert_same(jobs.run_stream_quarantine_events(spark, landed_folder), duck(odd), jobs.STREAM_QUARANTINE_EVENTS_SQL)


def test_error_windows_of_a_folder_of_files(spark, odd, landed_folder):
    assert_same(jobs.run_stream_error_windows(spark, landed_folder), duck(odd), jobs.STREAM_ERROR_WINDOWS_SQL)


def test_replayed_batch_is_idempotent(spark, odd, scratch_dir):
    msgs = spark.read.parquet(os.path.join(odd, "event_messages.parquet"))
    events, quarantine = os.path.join(scratch_dir, "e"), os.path.join(scratch_dir, "q")
    ingest_batch(msgs, events, quarantine)
    ingest_batch(msgs, events, quarantine)
    con = duck(odd)
    assert_same(read_events(spark, events), con, jobs.STREAM_INGEST_EVENTS_SQL)
    assert_same(read_quarantine(spark, quarantine), con, jobs.STREAM_QUARANTINE_EVENTS_SQL)


def test_ledger_after_an_append_that_was_cut_off(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("saaslens.streaming.offsets.SNAPSHOT_EVERY", 2)
    table, schema = os.path.join(scratch_dir, "t"), "topic string, kafka_partition int, kafka_offset long"
    os.makedirs(table)

    def rows(*offsets):
        return spark.createDataFrame([("t", 0, o) for o in offsets], schema)

    def held():
        return spark.read.schema(schema).parquet(table)

    def write(new):
        new.write.mode("append").parquet(table)

    def write_half(new):
        write(new.where("kafka_offset % 2 = 0"))
        raise OSError("made up: the writer is lost")

    write(rows(7))  # older than the ledger
    ledger = OffsetLedger(spark, os.path.join(scratch_dir, "t_offsets"), held)
    ledger.append(rows(1, 40000, 7), write)
    with pytest.raises(OSError):
        ledger.append(rows(1, 2, 3, 4, 40001), write_half)
    for batch in ((1, 2, 3, 4, 40001), (2, 3), (5,), (5, 7, 6), (1, 2, 3, 4, 5, 6, 7, 40000, 40001)):
        ledger.append(rows(*batch), write)
    assert sorted(r["kafka_offset"] for r in held().collect()) == [1, 2, 3, 4, 5, 6, 7, 40000, 40001]


def test_old_message_again_reads_no_events(spark, odd, scratch_dir):
    msgs = spark.read.parquet(os.path.join(odd, "event_messages.parquet"))
    events = os.path.join(scratch_dir, "e")
    ingest_batch(msgs, events)
    files = [os.path.join(folder, name) for folder, _, names in os.walk(events) for name in names if name.endswith(".parquet")]
    months = [os.path.dirname(f) for f in files]
    assert len(months) == len(set(months))  # one file for each month of a small batch
    for f in files:
        with open(f, "wb"):  # made up: reading any event would now fail
            pass
    ingest_batch(msgs.limit(10), events)


def test_strict_mode_blocks_partitions(spark, sf001, scratch_dir):
    events, blocked, ck = (os.path.join(scratch_dir, n) for n in ("e", "b", "c"))
    q = start_ingest(file_message_stream(spark, sf001), events, ck, blocked_path=blocked, available_now=True)
    q.awaitTermination()
    got = read_events(spark, events).drop("event_month")
    assert_same(got, duck(sf001), STRICT_INGEST_EVENTS_SQL.replace(
        "       (year(TRY_CAST(replace(replace(t_ts, 'T', ' '), 'Z', '') AS TIMESTAMP)) * 100\n"
        "        + month(TRY_CAST(replace(replace(t_ts, 'T', ' '), 'Z', '') AS TIMESTAMP)))::INTEGER AS event_month,\n", ""))
    assert spark.read.parquet(blocked).count() >= 1


def test_error_windows_match_sql(spark, sf001):
    assert_same(jobs.run_stream_error_windows(spark, sf001), duck(sf001), jobs.STREAM_ERROR_WINDOWS_SQL)


def test_error_windows_over_many_batches(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    os.makedirs(src)
    _split_messages(spark, odd, src)
    from saaslens.streaming.windows import final_windows, start_error_windows
    work = os.path.join(scratch_dir, "w")
    q = start_error_windows(file_message_stream(spark, src, max_files_per_trigger=1), f"{work}/u", f"{work}/c", available_now=True)
    q.awaitTermination()
    assert_same(final_windows(spark, f"{work}/u"), duck(odd), jobs.STREAM_ERROR_WINDOWS_SQL)
