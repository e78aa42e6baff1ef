"""Streams that carry state between micro-batches, against plain Python over whole tables."""

import json
from base64 import b64decode, b64encode
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from invkit import schemas
from invkit.streaming import uploads

DAY, HOUR = timedelta(days=1), timedelta(hours=1)
START = datetime(2025, 4, 1, tzinfo=timezone.utc)


def times(rows):
    """Rows as tuples, with times in seconds, so that no time zone matters."""
    return sorted((tuple(v.timestamp() if isinstance(v, datetime) else v for v in r) for r in rows), key=repr)


def in_files(table, folder, name, by, files=2):
    """Write a table as files that arrive one after the other."""
    ranked = table.withColumn("part", F.ntile(files).over(Window.orderBy(by)))
    for part in range(1, files + 1):
        ranked.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def generation_of(body):
    """The generation a push body names, as text."""
    try:
        value = json.loads(b64decode(json.loads(body)["message"]["data"]))["generation"]
        return str(value)
    except Exception:
        return None


def brute_unannounced(events, pushes):
    uploads_of = {e.event_id: e for e in events if e.event_type == "OBJECT_FINALIZE"}
    told = defaultdict(list)
    for p in pushes:
        if p.status == "decoded":
            told[p.bucket, p.name, generation_of(p.body)].append(p.received_at)
    latest = max((p.received_at for p in pushes), default=None)
    return [(e.event_id, e.bucket, e.name, e.generation, e.event_time) for e in uploads_of.values()
            if latest and e.event_time + DAY <= latest
            and not any(abs(t - e.event_time) <= DAY for t in told[e.bucket, e.name, str(e.generation)])]


def brute_bursts(events):
    by_bucket = defaultdict(list)
    for e in {e.event_id: e for e in events if e.event_type == "OBJECT_FINALIZE"}.values():
        by_bucket[e.bucket].append((e.event_time, e.size_bytes or 0))
    out = []
    for bucket, all_uploads in by_bucket.items():
        burst = []
        for time, size in [*sorted(all_uploads), (None, 0)]:
            if burst and (time is None or time - burst[-1][0] >= 6 * HOUR):
                out.append((bucket, burst[0][0], burst[-1][0], len(burst), sum(s for _, s in burst)))
                burst = []
            burst.append((time, size))
    return out


def brute_unrepaired(outcomes, latest):
    by_name = defaultdict(list)
    for o in outcomes:
        if o.status in ("loaded", "load_failed", "download_failed"):
            by_name[o.bucket, o.name].append(o)
    out = []
    for deliveries in by_name.values():
        left = sorted(deliveries, key=lambda o: (o.received_at, o.delivery_id))
        while left:
            first, *left = left
            if first.status == "loaded":
                continue
            failures = 1
            while left and left[0].received_at <= first.received_at + HOUR:
                one, *left = left
                if one.status == "loaded":
                    break
                failures += 1
            else:
                if first.received_at + HOUR <= latest:
                    out.append((first.delivery_id, first.bucket, first.name, first.status, first.received_at, failures))
    return out


def test_late_and_repeated_events(spark, tmp_path):
    """Made-up events: some come two days late, some twice, in files of their own."""
    def event(i, hours, bucket="b", size=1, generation=7):
        return (i, START + hours * HOUR, "OBJECT_FINALIZE", bucket, f"n{i}", generation, size, "text/csv")

    def push(i, hours, name, generation):
        data = b64encode(json.dumps({"bucket": "b", "name": name, "generation": generation}).encode()).decode()
        return (i, START + hours * HOUR, json.dumps({"message": {"data": data, "messageId": str(i)}}))

    parts = [
        ([event(1, 0), event(2, 5), event(2, 5)], [push(1, 1, "n1", 7)]),
        ([event(3, 200), event(4, 206), event(5, 211.9, size=None)], [push(2, 201, "n3", "7"), push(3, 207, "n4", 8)]),
        ([event(6, 164, generation=None), event(2, 5), event(3, 200), event(7, 170)], [push(4, 235, "n5", 7)]),
        ([event(8, 400)], [push(5, 236, "n4", 7), push(6, 401, "n9", 7)]),
    ]
    folder = str(tmp_path / "tables")
    for events, pushes in parts:
        spark.createDataFrame(events, schemas.BUCKET_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/bucket_events")
        spark.createDataFrame(pushes, schemas.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/push_envelopes")
        got = {r.event_id for r in uploads.run_unannounced(spark, folder, str(tmp_path / "u")).collect()}
        bursts = uploads.run_bursts(spark, folder, str(tmp_path / "b"))
    assert got == {2, 4, 6, 7}
    assert sorted((round((r.started_at.timestamp() - START.timestamp()) / 3600, 1), r.uploads, r.bytes) for r in bursts.collect()) == [
        (0, 2, 2), (164, 1, 1), (170, 1, 1), (200, 1, 1), (206, 2, 1), (400, 1, 1)]
