"""Tests for keyed files: partition pruning, consistent results for any number of ids, and source mirroring."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reelindex.cli import main
from reelindex.plans.changes import select_by_keys
from reelindex.sinks.keyed_table import document_table
from reelindex.sources.keyed_files import MAX_PARTITIONS, KeyedFiles, write_keyed_tables
from tests.support.tables import (
    build_arrow_table,
    assert_same_rows,
    timestamp_at,
    load,
    write_tables,
)


def test_key_lookup_prunes_partitions(spark, out):
    files = KeyedFiles(spark, f"{out}/with space", "genre")
    genres = build_arrow_table("genre", [(f"g{n}", f"Genre {n}") for n in range(20)])
    files.create(spark.createDataFrame(genres), MAX_PARTITIONS)

    def read_partitions_for(*ids):
        return files.near(
            spark.createDataFrame(
                build_arrow_table("genre", [(key,) for key in ids])
            ).select("id")
        )

    assert len(read_partitions_for("g3", "g4", "unknown").inputFiles()) == 2
    assert_same_rows(
        read_partitions_for("g3", "g4", "unknown"),
        [("g3", "Genre 3", None), ("g4", "Genre 4", None)],
    )
    for empty_df in (read_partitions_for(), read_partitions_for("unknown")):
        assert (
            empty_df.isEmpty() and empty_df.schema == read_partitions_for("g3").schema
        )
    assert files.near(
        spark.range(10 * MAX_PARTITIONS).selectExpr("'g' || id AS id")
    ).count() == len(genres)


def test_stream_command_reads_unpartitioned_files_through_mirror(spark, tmp_path, out):
    source = write_tables(tmp_path / "source", film_work=[("f", "Title")])
    inbox = tmp_path / "inbox" / "change_feed"
    inbox.mkdir(parents=True)
    pq.write_table(
        build_arrow_table(
            "change_feed", [(1, "film_work", "f", None, timestamp_at(0))]
        ),
        inbox / "0.parquet",
    )
    main(
        [
            "stream",
            "index",
            "--source",
            source,
            "--mirror",
            "--inbox",
            str(inbox.parent),
            "--output",
            out,
            "--drain",
        ]
    )
    assert_same_rows(
        document_table(spark, f"{out}/index").read().select("title"), [("Title",)]
    )
    assert len(list(Path(out).glob("mirror/copy-*"))) == 1


def test_existing_table_is_not_overwritten(spark, awkward_dir):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_keyed_tables(
            awkward_dir,
            {"genre": spark.createDataFrame(build_arrow_table("genre", []))},
            {"genre": 2},
        )
