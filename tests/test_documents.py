import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logloom.operators.quality import quarantine_lines
from logloom.plans import documents
from logloom.sources import stage
from tests.oracle import assert_same, duck

CASES = [
    (documents.typed_log_view, documents.TYPED_FIELDS_SQL),
    (documents.events_missing_agent, documents.EVENTS_MISSING_AGENT_SQL),
    (documents.events_with_ip, documents.EVENTS_WITH_IP_SQL),
    (documents.quarantine_bad_documents, documents.QUARANTINE_BAD_DOCUMENTS_SQL),
    (documents.stage_list, documents.STAGE_LIST_SQL),
    (documents.ingest_status, documents.INGEST_STATUS_SQL),
    (documents.trace_log_lines, documents.TRACE_LOG_LINES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_document_query_matches_duckdb(spark, odd, fn, sql):
    df = fn(spark, odd)
    assert_same(df, duck(odd), sql, [c for c in df.columns if c != "raw_log"])


def _lines(spark, texts):
    rows = [("f/1.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, file_row long, raw_log string")


def test_quarantine_reasons_in_order(spark):
    # Made-up log lines, one per problem.
    texts = [
        '{"user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00", "user_login": "a", "ip_address": "1.2.3.4"}',
        '{"user_event": "login", "datetime_iso8601": "2025-01-01 00:00',
        "[1, 2]",
        '{"user_event": "login", "datetime_iso8601": "2025-02-30 00:00:00", "user_login": "a"}',
        '{"user_event": "login", "datetime_iso8601": "2025-01-01T00:00:00Z", "User_Login": "a"}',
        '{"user_event": null, "datetime_iso8601": "2025-01-01 00:00:00", "user_login": "a"}',
        '{"user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00", "user_login": "a", "ip_address": "1.2.3.999"}',
        '{"user_event": "login", "datetime_iso8601": "2025-01-01 00:00:00", "user_login": "a", "ip_address": null}',
    ]
    got = {r.file_row: r.reason for r in quarantine_lines(_lines(spark, texts)).collect()}
    assert got == {
        2: "malformed_json",
        3: "malformed_json",
        4: "bad_timestamp",
        5: "missing_user_login",
        6: "missing_user_event",
        7: "bad_ip",
    }


def test_text_search_reads_string_values_only(spark):
    from logloom.operators.filters import documents_containing

    texts = [
        '{"user_login": "skyvault_rho", "n": 1}',
        '{"skyvault_rho": "key only"}',
        '{"user_login": "sky\\u0076ault_rho"}',
        '{"user_login": "Skyvault_rho"}',
        '{"user_login": "skyvault_rho"',
        '{"n": 5, "user_login": "x skyvault_rho y"}',
    ]
    got = sorted(r.file_row for r in documents_containing(_lines(spark, texts), "skyvault_rho").collect())
    assert got == [1, 3, 6]


def test_stage_files_read_with_lineage(spark):
    root = tempfile.mkdtemp(prefix="stage-")
    folder = os.path.join(root, "pipeline", "2025", "01", "02")
    os.makedirs(folder)
    # Made-up staged file whose name holds a space and a plus sign.
    with open(os.path.join(folder, "logs a+b.json"), "w") as f:
        f.write('{"user_login": "a"}\n\n{"user_login": "b"\n')
    lines = stage.read_stage_lines(spark, root).orderBy("file_row").collect()
    assert [(r.file_name, r.file_row, r.raw_log) for r in lines] == [
        ("pipeline/2025/01/02/logs a+b.json", 1, '{"user_login": "a"}'),
        ("pipeline/2025/01/02/logs a+b.json", 2, ""),
        ("pipeline/2025/01/02/logs a+b.json", 3, '{"user_login": "b"'),
    ]
    listed = stage.stage_list(stage.read_stage_lines(spark, root)).collect()
    assert [(r.feed, r.line_count) for r in listed] == [("pipeline", 3)]


def test_scan_keeps_bad_lines_and_layers_add_up(spark, sf001):
    scanned = documents.stage_scan_lineage(spark, sf001)
    total = spark.read.parquet(f"{sf001}/log_documents.parquet").count()
    assert scanned.count() == total
    layers = {r.layer: r.row_count for r in documents.layer_counts(spark, sf001).collect()}
    assert layers["staged"] == total
    assert layers["typed"] == layers["raw"] == scanned.where(F.col("document").isNotNull()).where(
        F.schema_of_variant("document").startswith("OBJECT")
    ).count()
    assert layers["landing"] == spark.read.parquet(f"{sf001}/log_landing.parquet").count()
    assert layers["enriched"] >= spark.read.parquet(f"{sf001}/enriched_logs.parquet").count()


def test_json_array_files_give_the_same_documents(spark):
    root = tempfile.mkdtemp(prefix="stage-")
    folder = os.path.join(root, "kickoff", "2025", "01", "02")
    os.makedirs(folder)
    # Made-up records, staged once as JSON Lines and once as a top-level array.
    records = ['{"user_login": "a", "n": 1}', '{"user_login": "b", "n": 2}', '{"user_login": "c"}']
    with open(os.path.join(folder, "lines.json"), "w") as f:
        f.write("\n".join(records) + "\n")
    with open(os.path.join(folder, "array.json"), "w") as f:
        f.write("[\n  " + ",\n  ".join(records) + "\n]\n")
    got = stage.read_stage_lines(spark, root, layout="auto").select(
        "file_name", "file_row", F.to_json(F.parse_json("raw_log")).alias("doc")
    )
    by_file = {}
    for r in got.collect():
        by_file.setdefault(r.file_name.rsplit("/", 1)[-1], []).append((r.file_row, r.doc))
    assert sorted(by_file["lines.json"]) == sorted(by_file["array.json"])
    assert [n for n, _ in sorted(by_file["array.json"])] == [1, 2, 3]


def test_key_profile_counts_types_per_feed(spark):
    # Made-up lines, some of them deliberately broken.
    texts = ['{"a": 1, "b": null}', '{"b": "x", "a": 2.5}', '{"a": [1], "A": {"c": true}}', '{"a": false', "[1]"]
    when = dt.datetime(2025, 1, 1)
    lines = spark.createDataFrame(
        [("one/x.json", i, when + dt.timedelta(days=i), text) for i, text in enumerate(texts)] + [("bare", 0, when, '{"a": true}')],
        "file_name string, file_row long, file_modified timestamp, raw_log string",
    )
    found = {(r.feed, r.key_name, r.value_type): (r.documents, round(r.share_of_feed, 3)) for r in stage.key_profile(lines).collect()}
    assert found == {
        ("one", "a", "number"): (2, 0.667),
        ("one", "a", "array"): (1, 0.333),
        ("one", "A", "object"): (1, 0.333),
        ("one", "b", "null"): (1, 0.333),
        ("one", "b", "string"): (1, 0.333),
        ("bare", "a", "boolean"): (1, 1.0),
    }


def test_list_files_gives_plain_names_and_sizes(spark, tmp_path):
    sizes = {"top.json": 3, "feed/a b+c%20.json": 5, "feed/2025/é.txt": 1}
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    found = stage.list_files(spark, str(tmp_path)).collect()
    assert {r.file_name: r.size_bytes for r in found} == sizes and all(r.last_modified for r in found)
