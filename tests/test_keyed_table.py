import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelindex.folders import Folder
from reelindex.runtime import create_local_df
from reelindex.schemas import LONG, STRING, SchemaError, build_schema
from reelindex.sinks import keyed_table
from reelindex.sinks.keyed_table import DELETED, KeyedTable
from tests.support.tables import assert_same_rows

SCHEMA = build_schema(key=LONG, value=STRING)


@pytest.fixture
def table(spark, out):
    return KeyedTable(spark, out, SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda values: create_local_df(spark, values.items(), SCHEMA)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert table.read().count() == 0


def test_merge_applies_upserts_and_deletes_across_compactions(
    table, rows, out, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    rng = random.Random(1)
    expected = {key: ("first", 0) for key in range(100)}
    table.replace(rows(dict.fromkeys(expected, "first")))
    for run in range(1, 9):
        deleted_key, *upserted_keys = rng.sample(range(80, 115), 5)
        changes_df = rows(dict.fromkeys([deleted_key, *upserted_keys], f"run {run}"))
        table.merge(changes_df.withColumn(DELETED, F.col("key") == deleted_key))
        expected.pop(deleted_key, None)
        expected.update(dict.fromkeys(upserted_keys, (f"run {run}", run)))
        assert_same_rows(
            table.read(with_run=True), [(key, *row) for key, row in expected.items()]
        )
    live_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(live_dirs) <= 3
    live_dirs |= {Path(file).parent.name for file in table.last_written().inputFiles()}
    assert set(table.unused_folders()) == {
        str(path) for path in Path(out).glob("data-*") if path.name not in live_dirs
    }


def test_duplicate_run_is_skipped(table, rows):
    table.merge(rows({1: "a"}), run=0)
    table.merge(rows({1: "b"}), run=0)
    assert_same_rows(table.read(), [(1, "a")])


def test_failed_write_preserves_previous_state(table, rows):
    table.replace(rows({1: "a"}))
    for write in (table.merge, table.replace):
        with pytest.raises(Exception, match="disk full"):
            write(
                table.read().withColumn(
                    "value", F.raise_error("disk full").cast("string")
                )
            )
    assert_same_rows(table.read(), [(1, "a")])


@pytest.mark.parametrize(
    "columns", [["key"], ["key", "1 AS value"], ["key", "value", "1 AS extra"]]
)
def test_merge_rejects_schema_mismatch(table, rows, columns):
    with pytest.raises(SchemaError):
        table.merge(rows({1: "a"}).selectExpr(*columns))


def test_aggregates_accumulate_across_compactions(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    schema = build_schema(key=LONG, total=LONG)
    expected = Counter()
    table = KeyedTable(
        spark, out, schema, ["key"], fold=F.struct(F.sum("total").alias("total"))
    )
    for keys in (range(50), [1, 2], [2, 60], [2, 3], range(45, 65), [60]):
        table.merge(create_local_df(spark, [(key, 1) for key in keys], schema))
        expected.update(keys)
        assert_same_rows(table.read(), expected.items())


def test_finds_latest_manifest_without_linear_scan(
    spark, table, rows, out, monkeypatch
):
    table.replace(rows({1: "a"}))
    manifest = next(Path(out).glob("manifest-*")).read_text()
    probes = []
    original_exists = Folder.exists
    for run in range(2, 3001):
        Path(out, f"manifest-{run:012d}.json").write_text(
            manifest.replace('"last_run": 0', f'"last_run": {run}')
        )
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: probes.append(name) or original_exists(folder, name),
    )
    assert KeyedTable(spark, out, SCHEMA, ["key"]).last_run == 3000
    assert len(probes) < 50


def test_writer_removes_only_its_own_superseded_dirs(
    spark, table, rows, out, monkeypatch
):
    KeyedTable(spark, out, SCHEMA, ["key"]).replace(rows({1: "from an earlier writer"}))
    existing_dirs = set(Path(out).glob("data-*"))
    for retention, expected_count in ((3600, 5), (0, 3)):
        monkeypatch.setattr(keyed_table, "RETENTION_SECONDS", retention)
        for value in "abcd":
            table.replace(rows({1: value}))
        assert (
            existing_dirs <= set(Path(out).glob("data-*"))
            and len(list(Path(out).glob("data-*"))) == expected_count
        )
    assert_same_rows(table.read(), [(1, "d")])
