import os
from collections import defaultdict

from saaslens.plans.recovery import find_stops, recover_blocked_partitions
from saaslens.sources.messages import unique_messages, validate_messages
from saaslens.streaming.ingest import read_events, read_quarantine


def _expected(rows):
    series = defaultdict(list)
    for topic, partition, offset, violations in sorted(rows, key=lambda r: r[:3]):
        series[topic, partition].append((offset, violations or []))
    for (topic, partition), found in series.items():
        at = 0
        while at < len(found):
            end = at
            while end < len(found) and found[end][1]:
                end += 1
            if end > at:
                stop = next((i for i in range(end, len(found)) if found[i][1]), len(found))
                yield (topic, partition, found[at][0], found[end - 1][0] + 1, end - at,
                       sorted({code for _, codes in found[at:end] for code in codes}), len(found) - at, stop - end)
            at = max(end, at + 1)


def test_stops_over_block_borders(spark):
    bad = {0: [0, 1, 32767, 32768, 32769, 98304, 98306], 1: [32766, 70000], 2: []}
    offsets = [0, 1, 2, 32766, 32767, 32768, 32769, 32770, 65000, 70000, 98304, 98305, 98306]
    rows = [("t", p, o, [["bad_uuid"], ["not_json", "bad_uuid"]][o % 2] if o in skipped else None) for p, skipped in bad.items() for o in offsets]
    rows += [("late", 0, o, ["not_json"]) for o in (5, 99999)]
    stops = find_stops(spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, violations array<string>"))
    assert sorted(map(tuple, stops.collect())) == sorted(_expected(rows))


def test_recovery_loads_and_keeps_everything(spark, odd, scratch_dir):
    messages = spark.read.parquet(os.path.join(odd, "event_messages.parquet"))
    events, skipped = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "skipped")
    first = sorted(map(tuple, recover_blocked_partitions(messages, events, skipped).collect()))
    checked = validate_messages(unique_messages(messages)).select("topic", "kafka_partition", "kafka_offset", "violations").collect()
    assert first == sorted(_expected([tuple(r) for r in checked]))
    assert first == sorted(map(tuple, recover_blocked_partitions(messages, events, skipped).collect()))
    valid = sum(not r["violations"] for r in checked)
    assert (read_events(spark, events).count(), read_quarantine(spark, skipped).count()) == (valid, len(checked) - valid)
