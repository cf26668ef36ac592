import io
import json
import urllib.error
import urllib.request
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelindex.operators.responses import extract_acknowledgements
from reelindex.plans import bulk
from reelindex.schemas import DOCUMENT_COLUMNS
from reelindex.sources.bulk_files import read_line_pairs
from reelindex.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    load,
    collect_rows,
    run_sql,
    write_tables,
)


def test_bulk_export_round_trips_documents(spark, source_dir, out):
    bulk.bulk_export(spark, source_dir, out)
    result_df, pairs = bulk.bulk_export(spark, source_dir, out), []
    for file in Path(out, "bulk").glob("part-*"):
        *lines, trailing_text = file.read_bytes().decode().split("\n")
        assert trailing_text == ""
        pairs += zip(lines[::2], lines[1::2], strict=True)
    sources = [json.loads(source) for _, source in pairs]
    assert all(tuple(source) == DOCUMENT_COLUMNS for source in sources)
    assert [json.loads(a) for a, _ in pairs] == [
        {"index": {"_index": "movies", "_id": s["id"]}} for s in sources
    ]
    expected = json.loads(
        json.dumps(run_sql(source_dir, "film_documents")), parse_constant=lambda _: None
    )
    assert {source["id"]: source for source in sources} == {
        document["id"]: document for document in expected
    }
    assert_same_rows(
        result_df,
        [(source["id"], *pair) for source, pair in zip(sources, pairs, strict=True)],
    )


@pytest.mark.parametrize("split_bytes", ["257", "4099"])
def test_restore_is_independent_of_split_size(
    spark, awkward_dir, set_conf, out, split_bytes
):
    bulk.bulk_restore(spark, awkward_dir, out)
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.files.maxPartitionNum", "8")
    assert_same_rows(
        bulk.restore_documents(spark, f"{out}/backup"),
        run_sql(awkward_dir, "bulk_restore"),
    )


def test_file_with_irregular_whitespace_is_read_in_parallel(
    spark, tmp_path, set_conf, many_blocks
):
    set_conf("spark.sql.files.maxPartitionBytes", "5000")
    pairs = [
        (
            f'{" " * 70}{{ "index" : {{"_id": "{i}"}}}}',
            f'{{"title": "index", "id": "{i}"}}',
        )
        for i in range(500)
    ]
    (tmp_path / "backup.txt").write_text(
        "".join(f"{action}\n{source}\n" for action, source in pairs)
    )
    actual = collect_rows(
        read_line_pairs(spark, str(tmp_path / "backup.txt")).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert max(Counter(row.pop("task") for row in actual).values()) < 250
    assert_same_rows(actual, pairs)


def test_parses_response_with_duplicate_keys(spark, tmp_path, out):
    # Synthetic responses. The last two items have invalid types.
    items = [
        '{"index":{"_id":"x","_id":"a","status":429,"error":{"type":"busy","reason":"say \\"when\\""}}}',
        '{"index":{"_id":"b","status":201,"result":"created","result":"created"}}',
        '{"index":{"_id":7,"status":"500","error":{"type":{},"reason":1.0}}}',
        json.dumps('{"index":{"error":{}}}'),
    ]
    body = f'{{"took":1,"took":2,"items":[{",".join(items)}]}}'
    responses = [
        (1, 1, 1, timestamp_at(0), 200, body),
        (2, 2, 1, timestamp_at(1), 200, body + "}"),
        (3, 3, 1, timestamp_at(2), 200, '"{}"'),
    ]
    source = write_tables(
        tmp_path / "source",
        bulk_responses=responses,
        film_work=[("a", "A"), ("b", "B")],
    )
    parse_errors = [
        (response_id, 0, None, 200, "unreadable_body", None) for response_id in (2, 3)
    ]
    expected_errors = [
        (1, 1, "a", 429, "busy", 'say "when"'),
        (1, 3, None, None, None, None),
        *parse_errors,
    ]
    assert_same_rows(
        bulk.load_errors(spark, source).drop("request_id"), expected_errors
    )
    assert_same_rows(
        extract_acknowledgements(read_table(spark, source, "bulk_responses")),
        [("b", timestamp_at(0))],
    )
    assert_same_rows(
        bulk.retry_failed_loads(spark, source, out).select("id", "last_status"),
        [("a", 429)],
    )
    assert_same_rows(
        bulk.restore_documents(spark, f"{out}/bulk").select("id", "title"), [("a", "A")]
    )


@pytest.mark.parametrize("split_bytes", ["23", "70", "1m"])
def test_restore_quarantines_malformed_lines(
    spark, tmp_path, out, set_conf, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)

    def build_action_line(film_id):
        return json.dumps({"index": {"_index": "movies", "_id": film_id}})

    # A synthetic, deliberately corrupted backup: (error type, action line, source line).
    entries = [
        ("no_action", None, '{"title":"stray"}'),
        ("no_source", build_action_line("a"), None),
        (None, build_action_line("b"), '{"title":"B"}'),
        (None, '{ "index" : {"_id": "c"}}', '{"title":"C"}'),
        ("unreadable_source", build_action_line("d"), '{"title":"cut'),
        ("unreadable_source", build_action_line("e"), '{"actors":7}'),
        ("unreadable_source", build_action_line("f"), '{"title":"F"}{"title":"G"}'),
        ("unreadable_action", '{"index":{"_id"', "{}"),
        ("no_source", build_action_line("h"), None),
    ]
    (tmp_path / "backup.txt").write_text(
        "".join(f"{line}\n" for _, *lines in entries for line in lines if line)
    )
    restored_df = bulk.restore_documents(spark, str(tmp_path / "backup.txt"), out)
    assert_same_rows(restored_df.select("id", "title"), [("b", "B"), ("c", "C")])
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine"),
        [entry for entry in entries if entry[0]],
    )


def test_dry_run_records_every_outcome(spark, source_dir, out):
    result_df = bulk.bulk_load(spark, source_dir, out)
    responses = {True: (400, "mapper_parsing_exception"), False: (201, None)}
    expected = [
        (film["id"], 2, *responses[film["title"] is None])
        for film in load(source_dir, "film_work")
    ]
    assert_same_rows(result_df.drop("request_key"), expected)
    assert all(
        size <= 100
        for size in Counter(
            row["request_key"] for row in collect_rows(result_df)
        ).values()
    )
    assert spark.read.parquet(f"{out}/rejects").count() == sum(
        row[2] == 400 for row in expected
    )
