import os

from saaslens.sources import files
from saaslens.streaming.offsets import offsets_of, unseen
from saaslens.streaming.rollup import EVENT_ROLLUP_SQL, build_rollup, read_rollup, refresh_rollup, run_event_rollup_refresh, start_rollup
from saaslens.streaming.sources import file_message_stream
from tests.compare import assert_same, duck
from tests.test_streaming import _split_messages


def test_rollup_matches_fresh_count(spark, sf001):
    assert_same(run_event_rollup_refresh(spark, sf001), duck(sf001), EVENT_ROLLUP_SQL)


def test_messages_in_a_folder_of_files(spark, odd, scratch_dir):
    for table in ("saas_events.parquet", "event_messages.parquet"):
        spark.read.parquet(os.path.join(odd, table)).repartition(3).write.parquet(os.path.join(scratch_dir, table))
    assert_same(run_event_rollup_refresh(spark, scratch_dir), duck(odd), EVENT_ROLLUP_SQL)


def test_batches_replays_and_restarts_change_nothing(spark, odd, scratch_dir):
    landing, rollup = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "rollup")
    os.makedirs(landing)
    _split_messages(spark, odd, landing)
    build_rollup(spark.read.parquet(os.path.join(odd, "saas_events.parquet")), rollup)
    messages = spark.read.parquet(os.path.join(odd, "event_messages.parquet"))
    # Taken in before the stream starts, as by a job that died before it noted its progress.
    refresh_rollup(messages.where("kafka_offset % 3 = 0"), rollup)
    for checkpoint, files_at_once in (("first", 2), ("second", None)):
        stream = file_message_stream(spark, landing, max_files_per_trigger=files_at_once)
        start_rollup(stream, rollup, os.path.join(scratch_dir, checkpoint), available_now=True).awaitTermination()
        assert_same(read_rollup(spark, rollup), duck(odd), EVENT_ROLLUP_SQL)


def test_unfinished_version_is_invisible(spark, odd, scratch_dir):
    rollup = os.path.join(scratch_dir, "rollup")
    build_rollup(spark.read.parquet(os.path.join(odd, "saas_events.parquet")), rollup)
    before = sorted(map(tuple, read_rollup(spark, rollup).collect()))
    spark.range(3).write.parquet(files.staging_path(rollup, "died") + "/kind=days")
    assert sorted(map(tuple, read_rollup(spark, rollup).collect())) == before


def test_offsets_are_exact(spark):
    rows = [("t", p, o) for p in (0, 1) for o in (0, 7, 8, 32767, 32768, 10**12)]
    some = spark.createDataFrame(rows[::2] + rows[:1], "topic string, kafka_partition int, kafka_offset long")
    every = spark.createDataFrame(rows, some.schema)
    twice = offsets_of(some).unionByName(offsets_of(some.limit(1)))
    assert sorted(map(tuple, unseen(every, twice).collect())) == sorted(rows[1::2])
    assert unseen(every, twice.limit(0)).count() == len(rows)
