"""Corrections of stored tables.  Ranges and the injected rows are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logloom.operators.corrections import unify_names
from logloom.operators.ranges import normalise_ranges
from logloom.plans import corrections
from logloom.sources import loading, rewrite
from logloom.sources.tables import ENRICHED_COLUMNS, copy_enriched, read_enriched, read_table, work_dir
from tests.oracle import assert_same, duck, rows_of_spark

RELOCATE_SQL = """
WITH e AS (SELECT row_number() OVER () AS id, *, {ip} AS n FROM enriched_logs),
r AS (
  SELECT e.id, r.*, row_number() OVER (PARTITION BY e.id ORDER BY r.start_ip_int DESC) AS k
  FROM e JOIN ip_ranges r ON e.n BETWEEN r.start_ip_int AND r.end_ip_int WHERE r.timezone IS NOT NULL
), j AS (
  SELECT e.*, r.id IS NOT NULL AS found, r.city AS city2, r.region AS region2, r.country AS country2, r.timezone AS zone2
  FROM e LEFT JOIN r ON e.id = r.id AND r.k = 1
)
SELECT ip_address, gamer_name, game_event_name, game_event_utc,
  CASE WHEN found THEN city2 ELSE city END AS city, CASE WHEN found THEN region2 ELSE region END AS region,
  CASE WHEN found THEN country2 ELSE country END AS country, CASE WHEN found THEN zone2 ELSE gamer_ltz_name END AS gamer_ltz_name,
  CASE WHEN found THEN timezone(zone2, timezone('UTC', game_event_utc)) ELSE game_event_ltz END AS game_event_ltz,
  found AND (city IS DISTINCT FROM city2 OR region IS DISTINCT FROM region2 OR country IS DISTINCT FROM country2
    OR gamer_ltz_name IS DISTINCT FROM zone2) AS relocated
FROM j
"""


@pytest.fixture
def enriched(spark, odd):
    target = f"{work_dir(spark, 'corrections')}/enriched"
    copy_enriched(spark, read_table(spark, odd, "enriched_logs"), target)
    return target


def test_relocation_follows_changed_locations(spark, odd, enriched):
    from logloom.plans.enrichment import duckdb_ip_int

    con = duck(odd)
    # The first half of the places moved.
    con.execute("CREATE TABLE moved AS SELECT * REPLACE (CASE WHEN start_ip_int % 2 = 0 THEN 'Newtown' ELSE city END AS city, CASE WHEN start_ip_int % 3 = 0 THEN 'Asia/Tokyo' ELSE timezone END AS timezone) FROM ip_ranges")
    con.execute("CREATE OR REPLACE VIEW ip_ranges AS SELECT * FROM moved")
    moved = read_table(spark, odd, "ip_ranges").withColumns(
        {
            "city": F.when(F.col("start_ip_int") % 2 == 0, "Newtown").otherwise(F.col("city")),
            "timezone": F.when(F.col("start_ip_int") % 3 == 0, "Asia/Tokyo").otherwise(F.col("timezone")),
        }
    )
    found = corrections.relocate(spark, enriched, moved)
    assert_same(found, con, RELOCATE_SQL.format(ip=duckdb_ip_int("ip_address")), [c for c in [*ENRICHED_COLUMNS, "relocated"] if c not in ("dow_name", "tod_name")])
    stored = rows_of_spark(read_enriched(spark, enriched))
    assert stored == rows_of_spark(found, ENRICHED_COLUMNS) and found.where("relocated").count() > 0
    again = corrections.relocate(spark, enriched, moved)
    assert again.where("relocated").count() == 0 and rows_of_spark(read_enriched(spark, enriched)) == stored


def test_names_get_their_most_frequent_spelling(spark, odd, enriched):
    found = corrections.unify_names(spark, enriched).collect()
    counts, best = Counter(r.original_name for r in found), {}
    folded = lambda name: name.strip(" ").upper()
    for name in sorted((n for n in counts if n is not None), key=lambda n: (-counts[n], n.encode())):
        best.setdefault(folded(name), name)
    assert all(r.gamer_name == (None if r.original_name is None else best[folded(r.original_name)]) for r in found)
    assert any(r.gamer_name != r.original_name for r in found)
    original = rows_of_spark(read_table(spark, odd, "enriched_logs"), ENRICHED_COLUMNS)
    place = ENRICHED_COLUMNS.index("gamer_name")
    assert Counter(tuple(r.original_name if n == place else r[c] for n, c in enumerate(ENRICHED_COLUMNS)) for r in found) == original
    assert rows_of_spark(read_enriched(spark, enriched)) == Counter(tuple(r[c] for c in ENRICHED_COLUMNS) for r in found)


def test_full_case_mapping(spark):
    names = ["Straße", "STRASSE", "STRASSE", " strasse ", "\tSTRASSE", "ann", "Ann"]
    schema = ", ".join(f"{c} string" for c in ENRICHED_COLUMNS)
    rows = spark.createDataFrame([tuple(n if c == "gamer_name" else None for c in ENRICHED_COLUMNS) for n in names], schema)
    found = {r.original_name: r.gamer_name for r in unify_names(rows).collect()}
    assert found == {"Straße": "STRASSE", "STRASSE": "STRASSE", " strasse ": "STRASSE", "\tSTRASSE": "\tSTRASSE", "ann": "Ann", "Ann": "Ann"}


def test_ranges_match_every_address_once(spark):
    rng, base = random.Random(2), 65_536 * 3
    spans = [(s := base + rng.randint(-60, 60), s + rng.choice([-1, 0, 3, 20, 70])) for _ in range(40)] + [(base - 70_000, base + 2), (-5, 3), (5, 2**32)]
    rows = [(s, e, f"c{n}", None, "XX", "UTC") for n, (s, e) in enumerate(spans)]
    ranges = spark.createDataFrame(rows, "start_ip_int long, end_ip_int long, city string, region string, country string, timezone string")
    found = normalise_ranges(ranges)
    owner = {}
    for address in range(base - 70_010, base + 200):
        held = [(-s, e) for s, e in spans if 0 <= s <= address <= e < 2**32]
        if held:
            owner[address] = min(held)
    cities = {(-s, e): {f"c{n}" for n, span in enumerate(spans) if span == (s, e)} for s, e in spans}
    runs = []
    for address in sorted(owner):
        if runs and runs[-1][1] == address - 1 and runs[-1][2] == owner[address] and address % 65_536:
            runs[-1][1] = address
        else:
            runs.append([address, address, owner[address]])
    got = sorted(found.collect(), key=lambda r: r.start_ip_int)
    assert [(r.start_ip_int, r.end_ip_int, r.join_key) for r in got] == [(a, b, a - a % 65_536) for a, b, _ in runs]
    assert all(r.city in cities[run[2]] for r, run in zip(got, runs))
    assert got[0].start_ip == "0.1.238.144"
    assert rows_of_spark(normalise_ranges(found), found.columns) == rows_of_spark(found)


def test_erased_gamers_do_not_come_back(spark, odd):
    report = {r.table_name: (r.removed, r.kept) for r in corrections.erase_gamers(spark, odd).collect()}
    con = duck(odd)
    for table, column in (("log_landing", "user_login"), ("enriched_logs", "gamer_name")):
        removed, total = con.sql(f"SELECT count(*) FILTER ({column} = 'skyvault_rho'), count(*) FROM {table}").fetchall()[0]
        assert report[table] == (removed, total - removed) and removed
    assert sum(report["log_documents"]) == con.sql("SELECT count(*) FROM log_documents").fetchall()[0][0]

    work = work_dir(spark, "erase-twice")
    paths = [f"{work}/{name}" for name in ("raw", "quarantine", "landing", "enriched")]
    line = '{{"user_login": "{}", "user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00", "ip_address": "1.0.1.1"}}'
    texts = [line.format("ann"), line.format("bob"), '{"other key": "ann"}', '{"n": {"user_login": "ann"}}', '{"user_login": "ann ', '{"user_login": "ann", ', "[1]", '{"user_login": "ann "}']
    lines = spark.createDataFrame([("pipeline/a.json", n, text) for n, text in enumerate(texts, 1)], "file_name string, file_row long, raw_log string")
    lines = lines.withColumn("file_modified", F.lit("2025-01-02").cast("timestamp"))
    loading.load_raw(spark, lines, paths[0], f"{work}/history", paths[1], ["pipeline"])
    loading.load_landing(spark, lines, paths[2], f"{work}/bad")
    copy_enriched(spark, read_table(spark, odd, "enriched_logs").limit(3), paths[3])
    assert corrections.erase(spark, ["ann"], *paths) == {"log_documents": (3, 5), "log_landing": (1, 4), "enriched_logs": (0, 3)}
    assert corrections.erase(spark, ["ann"], *paths)["log_documents"] == (0, 5)
    assert loading.load_landing(spark, lines, paths[2], f"{work}/bad") is None


def test_hours_of_each_label(spark, odd):
    found = {r.tod_name: (r.hours, r.events) for r in corrections.time_of_day_labels(spark, odd).collect()}
    assert len(found) == 10 and found["Mid-morning"][0] == "9,10"
    assert sorted(int(h) for hours, _ in found.values() for h in hours.split(",")) == list(range(24))
    evening = duck(odd).sql("SELECT count(*) FROM enriched_logs WHERE hour(game_event_ltz) IN (19, 20)").fetchall()[0][0]
    assert found["Early evening"] == ("19,20", evening)


@pytest.mark.parametrize("stop_at", ["_write_text", "_apply", "empty_partition"])
def test_a_stopped_rewrite_loses_no_row(spark, enriched, monkeypatch, stop_at):
    before = rows_of_spark(read_enriched(spark, enriched))

    def stop(*args):
        raise KeyboardInterrupt

    by = ["event_month", "load_id"]
    stored = rewrite.read_stored(spark, enriched)
    names = [tuple(r) for r in stored.select(*by).distinct().collect()]
    with monkeypatch.context() as patch:
        patch.setattr(rewrite, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            rewrite.rewrite(spark, enriched, stored.withColumn("load_id", F.lit("merged")), by, rewrite.partition_folders(names))
    assert rewrite.finish_rewrites(spark, enriched) == (stop_at != "_write_text")
    assert rewrite.finish_rewrites(spark, enriched) == 0
    assert rows_of_spark(read_enriched(spark, enriched)) == before
