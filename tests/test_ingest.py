import json
from collections import defaultdict

from reelindex.plans import ingest
from tests.support import plain_json
from tests.support.plain_json import load_valid_submissions
from tests.support.tables import assert_same_rows, timestamp_at, load, write_tables


def classify_submissions(source_dir):
    return [
        row | {"verdict": plain_json.classify_raw_document(row["raw"])}
        for row in load(source_dir, "raw_documents")
    ]


def get_expected_rejects(source_dir):
    return [
        row for row in classify_submissions(source_dir) if row["verdict"] != "valid"
    ]


def get_expected_upserts(source_dir):
    index = {
        document["id"]: document | {"submission_id": None}
        for document in load(source_dir, "movie_index")
    }
    for row in load_valid_submissions(source_dir):
        index[row["doc_id"]] = {
            "id": row["doc_id"],
            **row["content"],
            "submission_id": row["submission_id"],
        }
    return list(index.values())


def test_validates_submissions_and_quarantines_rejects(spark, source_dir, out):
    expected = [
        (row["submission_id"], row["doc_id"], row["verdict"])
        for row in classify_submissions(source_dir)
    ]
    assert_same_rows(ingest.validate_documents(spark, source_dir, out), expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine"), get_expected_rejects(source_dir)
    )
    accepted = [
        (r["submission_id"], r["doc_id"], *r["content"].values())
        for r in load_valid_submissions(source_dir)
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/accepted").drop("received_at"), accepted
    )


def test_rejects_unknown_top_level_and_nested_fields(spark, source_dir):
    jobs = {
        "unknown_field": ingest.reject_unknown_fields,
        "unknown_nested": ingest.reject_unknown_nested,
    }
    for verdict, job in jobs.items():
        assert_same_rows(
            job(spark, source_dir),
            [
                row
                for row in classify_submissions(source_dir)
                if row["verdict"] == verdict
            ],
        )


def test_valid_submissions_are_cast_to_schema_types(spark, source_dir):
    expected = [
        (r["submission_id"], r["doc_id"], *r["content"].values())
        for r in load_valid_submissions(source_dir)
    ]
    assert_same_rows(ingest.conform_types(spark, source_dir), expected)


def test_unmapped_fields(spark, source_dir):
    occurrences = defaultdict(list)
    for row in load(source_dir, "raw_documents"):
        for key in plain_json.find_unknown_keys(plain_json.parse(row["raw"]) or {}):
            occurrences[key].append((row["received_at"], row["doc_id"]))
    expected = [
        (
            *key,
            len(rows),
            len({doc_id for _, doc_id in rows}),
            min(rows)[0],
            max(rows)[0],
        )
        for key, rows in occurrences.items()
    ]
    assert_same_rows(ingest.unmapped_fields(spark, source_dir), expected)


def test_upsert_is_idempotent_and_keeps_latest_valid_submission(spark, source_dir, out):
    for _ in range(2):
        assert_same_rows(
            ingest.upsert_documents(spark, source_dir, out),
            get_expected_upserts(source_dir),
        )


def test_versions_are_numbered_across_blocks(spark, source_dir, many_blocks):
    submissions_by_doc = defaultdict(list)
    expected = []
    for row in load_valid_submissions(source_dir):
        submissions_by_doc[row["doc_id"]].append(row)
    for doc_id, rows in submissions_by_doc.items():
        for i, row in enumerate(rows):
            valid_to = rows[i + 1]["received_at"] if i + 1 < len(rows) else None
            changed = i == 0 or row["content"] != rows[i - 1]["content"]
            expected.append(
                (
                    row["submission_id"],
                    doc_id,
                    i + 1,
                    row["received_at"],
                    valid_to,
                    changed,
                )
            )
    assert_same_rows(ingest.document_versions(spark, source_dir), expected)


def test_large_submission_is_not_truncated(spark, tmp_path):
    body = {
        "description": 'ж "7" \\ ' * 100_000,
        "actors": [{"id": i} for i in range(30_000)],
    }
    source = write_tables(
        tmp_path, raw_documents=[(1, "f", timestamp_at(0), json.dumps(body))]
    )
    document = ingest.conform_types(spark, source).first()
    assert document.description == body["description"]
    assert [actor.id for actor in document.actors] == [str(i) for i in range(30_000)]
