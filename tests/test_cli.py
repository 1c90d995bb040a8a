import json

import pytest

from logloom.__main__ import COMMANDS, find_job, main
from logloom.plans import reports
from logloom.sources.tables import read_enriched, work_dir
from logloom.streaming.sessions import read_sessions


def test_find_job_resolves_plan_functions():
    assert find_job("kpi_engagement") is reports.kpi_engagement
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_writes_output(spark, sf0001):
    out = work_dir(spark, "cli") + "/count"
    main(["saturday_evening_count", sf0001, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].event_count >= 0


def test_commands_take_staged_files_to_the_enriched_table(spark, sf0001, tmp_path, capsys):
    # Made-up log lines of one gamer, sent in two files.
    address = spark.read.parquet(f"{sf0001}/ip_ranges.parquet").first().start_ip
    lines = [
        json.dumps({"ip_address": address, "user_event": event, "datetime_iso8601": f"2025-03-0{day} 10:00:00", "user_login": "ada"})
        for day, event in enumerate(["login", "logout", "login"], 1)
    ]
    folder = tmp_path / "stage" / "pipeline" / "2025"
    folder.mkdir(parents=True)
    paths = {name: str(tmp_path / name) for name in ("stage", "landing", "quarantine", "checkpoint", "target", "consumer", "sessions")}
    paths["ranges"] = f"{sf0001}/ip_ranges.parquet"

    def run(name):
        needed = COMMANDS[name][1]
        main([name, *[part for path in needed for part in (f"--{path}", paths[path])], *(["--once"] if name != "files" else [])])

    for name, part, total in (("a.json", lines[:2], 2), ("b.json", lines[2:], 3)):
        (folder / name).write_text("\n".join(part) + "\n")
        run("ingest")
        run("merge")
        run("merge")
        assert read_enriched(spark, paths["target"]).where("gamer_name = 'ada'").count() == total
    # The merge has a consumer of its own.
    paths["consumer"] = str(tmp_path / "session_consumer")
    run("sessions")
    assert sorted(row.minutes or 0 for row in read_sessions(spark, paths["sessions"]).collect()) == [0, 24 * 60]
    run("files")
    assert "pipeline/2025/b.json" in capsys.readouterr().out
