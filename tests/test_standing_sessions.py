"""The standing session table against a plain search, with late, repeated and odd events."""

import datetime as dt
import random

import pytest

from logloom.operators.sessions import next_in_order
from logloom.sources.loading import create_landing
from logloom.sources.tables import LANDING_SCHEMA, work_dir
from logloom.streaming import sessions

START = dt.datetime(2025, 1, 30, 22)


def plain_sessions(rows):
    events = sorted({(r[5], r[3], r[4] == "logout") for r in rows if r[4] in ("login", "logout") and None not in (r[3], r[5])})
    found = []
    for event, following in zip(events, [*events[1:], (None, None, False)]):
        if not event[2]:
            out = following[1] if following[0] == event[0] and following[2] else None
            minutes = out and int(out.timestamp() // 60 - event[1].timestamp() // 60)
            found.append((event[0], event[1], out, minutes))
    return found


def made_up_rows(count):
    """Landing rows made up for the test: busy and quiet gamers, equal times, nulls, other events."""
    pick = random.Random(5)
    for number in range(count):
        time = START + dt.timedelta(minutes=pick.choice([0, 1, 59, 600, 1500, 90_000]) + pick.randrange(90), seconds=pick.choice([0, 59]))
        event = pick.choice(["login", "login", "logout", "logout", "Login", None])
        yield (f"pipeline/{number}.json", 1, START, pick.choice([time] * 9 + [None]), event, pick.choice(["ann", "ann", "Ann", "", "bo", None]), None)


def stored(spark, table):
    return sorted(map(tuple, sessions.read_sessions(spark, table).collect()), key=lambda row: row[:2])


def test_sessions_follow_the_landing_table_across_stops(spark, monkeypatch):
    work = work_dir(spark, "sessions")
    rows = list(made_up_rows(240))
    waves = [rows[:100], rows[100:180], rows[180:] + rows[:40]]
    for number, wave in enumerate(waves):
        create_landing(spark, spark.createDataFrame(wave, LANDING_SCHEMA), f"{work}/landing", f"wave-{number}")
        if number == 1:
            # The job stops after it changed the table and before it noted its progress.
            with monkeypatch.context() as patch:
                patch.setattr(sessions.change_stream, "_record", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="ZeroDivisionError"):
                    sessions.follow_sessions(spark, f"{work}/landing", f"{work}/consumer", f"{work}/table").awaitTermination()
        sessions.follow_sessions(spark, f"{work}/landing", f"{work}/consumer", f"{work}/table").awaitTermination()
        assert stored(spark, f"{work}/table") == plain_sessions(sum(waves[: number + 1], []))


def test_rows_without_sessions_leave_an_empty_table(spark):
    table = f"{work_dir(spark, 'sessions')}/table"
    sessions.add_events(spark, spark.createDataFrame([], LANDING_SCHEMA), table)
    assert stored(spark, table) == []


def test_reading_sessions_broadcasts_no_events(spark):
    table = f"{work_dir(spark, 'sessions')}/table"
    sessions.add_events(spark, spark.createDataFrame(list(made_up_rows(40)), LANDING_SCHEMA), table)
    following = next_in_order(sessions.read_sessions(spark, table), "gamer_name", ["login_utc"], "hour")
    assert "Broadcast" not in following._jdf.queryExecution().executedPlan().toString()
