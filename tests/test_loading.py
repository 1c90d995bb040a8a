"""Loads that stop halfway, and lines that only look like JSON.  All log lines are made up for the tests."""

import os

import pytest

from logloom.functions.documents import is_json_object, parse_document
from logloom.sources import loading
from logloom.sources.tables import LANDING_COLUMNS, read_landing
from logloom.streaming import ingest

GOOD = '{"user_login": "ann", "user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00", "ip_address": "1.0.0.1"}'


def staged(spark, files):
    rows = [(f"pipeline/{name}.json", i, line) for name in files for i, line in enumerate([GOOD, GOOD, "{broken"], 1)]
    lines = spark.createDataFrame(rows, "file_name string, file_row long, raw_log string")
    return lines.selectExpr("file_name", "file_row", "timestamp '2025-01-02' AS file_modified", "raw_log")


@pytest.mark.parametrize("stop_at", ["quarantine", "_record_files"])
def test_a_stopped_load_is_done_again(spark, tmp_path, monkeypatch, stop_at):
    landing, bad = f"{tmp_path}/landing", f"{tmp_path}/bad"
    loading.load_landing(spark, staged(spark, ["a"]), landing, bad)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(loading, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            loading.load_landing(spark, staged(spark, ["a", "b", "c"]), landing, bad)
    # Part of the stopped load's data never arrived.
    part = next(p for p in sorted(tmp_path.glob("landing/load_id=*"), key=os.path.getmtime, reverse=True))
    spark.read.parquet(str(part)).limit(1).write.parquet(f"{tmp_path}/part")
    for file in part.glob("*.parquet"):
        file.unlink()
    for file in (tmp_path / "part").glob("*.parquet"):
        file.rename(part / file.name)

    for _ in range(2):
        loading.load_landing(spark, staged(spark, ["a", "b", "c"]), landing, bad)
        rows = read_landing(spark, landing).select("log_file_name", "log_file_row_id").collect()
        assert sorted(map(tuple, rows)) == [(f"pipeline/{name}.json", i) for name in "abc" for i in (1, 2)]
        assert sorted(r.file_name for r in spark.read.parquet(bad).collect()) == [f"pipeline/{name}.json" for name in "abc"]


def test_text_after_a_document_makes_it_invalid(spark):
    lines = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] x', "[1]", "", None]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    good = df.where(is_json_object(parse_document("line"))).collect()
    assert sorted(r.i for r in good) == [0, 1]


def test_ingest_finds_files_at_any_depth(spark, tmp_path):
    for folder in ("pipeline", "pipeline/2025", "pipeline/2025/01/01/extra"):
        (tmp_path / "stage" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "stage" / folder / "log.json").write_text(GOOD)
    ingest.ingest_now(spark, str(tmp_path / "stage"), f"{tmp_path}/landing", f"{tmp_path}/bad", f"{tmp_path}/progress")
    found = read_landing(spark, f"{tmp_path}/landing")
    assert found.columns == LANDING_COLUMNS and found.count() == 3


def test_a_load_reads_its_lines_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = staged(spark, ["a", "b"])
    loading.load_landing(spark, lines.mapInArrow(counted, lines.schema), f"{tmp_path}/landing", f"{tmp_path}/bad")
    assert read_landing(spark, f"{tmp_path}/landing").count() == 4 and read.value == 6
