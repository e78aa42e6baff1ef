"""Push envelopes and bucket events, checked against plain Python."""

import base64
from invkit.plans import catalog
from invkit.sources.tables import read_table

import brute


def _replay(events):
    state = {}
    for e in sorted(events, key=lambda e: (e.event_time, e.event_id)):
        key = (e.bucket, e.name)
        cur = state.get(key)
        if e.event_type == "OBJECT_FINALIZE":
            versions = (cur["versions"] if cur else set()) | ({e.generation} if e.generation is not None else set())
            state[key] = {"g": e.generation, "s": e.size_bytes, "c": e.content_type, "t": e.event_time,
                          "versions": versions, "present": True}
        elif cur and cur["present"] and cur["g"] == e.generation:
            if e.event_type == "OBJECT_DELETE":
                cur["present"] = False
            elif e.event_type == "OBJECT_METADATA_UPDATE":
                cur["t"] = max(cur["t"], e.event_time)
    return {k: (v["g"], v["s"], v["c"], v["t"]) for k, v in state.items() if v["present"]}


def test_object_catalog_matches_replay(spark, tables, tmp_path):
    events = read_table(spark, tables, "bucket_events")
    distinct = {e.event_id: e for e in events.collect()}.values()
    want = _replay(distinct)
    root = str(tmp_path / "catalog")
    first = catalog.merge_events(spark, events, root)
    got = {(r.bucket, r.name): (r.generation, r.size_bytes, r.content_type, r.last_event_time) for r in first.collect()}
    assert got == want
    again = catalog.merge_events(spark, events, root)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
