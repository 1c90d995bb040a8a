"""Inferred places against comparing every event with every located event.  All events are made up for the tests."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

from logloom.operators.locations import PLACE_ORDER, infer_locations
from logloom.plans import enrichment
from logloom.sources import stage

START = dt.datetime(2025, 3, 1)


def nearest_in_memory(events, evidence):
    """(event, place, time of evidence) for each event of a located gamer; ``evidence`` has the columns of PLACE_ORDER last."""
    rows = []
    for event, gamer, time in events:
        found = [(abs(time - utc), utc, tuple((x is None, x or "") for x in place), place) for name, utc, *place in evidence if name == gamer]
        if found:
            _, utc, _, place = min(found, key=lambda x: x[:3])
            rows.append((event, *place, utc))
    return sorted(rows, key=str)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    time = lambda: START + dt.timedelta(hours=rng.choice([1, 5, 23, 24, 25, 400, rng.randint(0, 2_000)]))
    place = lambda: (rng.choice(["Asia/Tokyo", "UTC"]), rng.choice(["JP", None, "GB"]), rng.choice(["a", None]), rng.choice(["x", "y", None]))
    evidence = [(rng.choice("abc"), time(), *place()) for _ in range(150)]
    events = [(n, rng.choice("abcd"), time()) for n in range(200)]
    located = spark.createDataFrame(evidence + evidence[:40], f"gamer_name string, game_event_utc timestamp_ntz, {', '.join(f'{name} string' for name in PLACE_ORDER)}")
    odd = [(900, None, START), (901, "a", None)]
    asked = spark.createDataFrame(events + odd, "event int, gamer_name string, game_event_utc timestamp_ntz")
    found = infer_locations(asked, located).select("event", *PLACE_ORDER, "evidence_utc")
    assert sorted(map(tuple, found.collect()), key=str) == nearest_in_memory(events, evidence)


def test_staged_events_get_local_time(spark, odd):
    rows = enrichment.infer_missing_locations(spark, odd).collect()
    lines = stage.typed_logs(spark.read.parquet(f"{odd}/log_documents.parquet"))
    lines = lines.where("ip_address is null and user_login is not null and datetime_iso8601 is not null").collect()
    events = [((r.file_name, r.file_row), r.user_login, r.datetime_iso8601) for r in lines]
    table = spark.read.parquet(f"{odd}/enriched_logs.parquet").where("gamer_name is not null and game_event_utc is not null")
    want = nearest_in_memory(events, [tuple(r) for r in table.select("gamer_name", "game_event_utc", *PLACE_ORDER).collect()])
    got = [((r.file_name, r.file_row), *[r[name] for name in PLACE_ORDER], r.evidence_utc) for r in rows]
    assert rows and sorted(got, key=str) == want
    for row in rows:
        local = row.game_event_utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(row.gamer_ltz_name)).replace(tzinfo=None)
        assert (row.game_event_ltz, row.dow_name) == (local, f"{local:%a}")
