"""Tests for shuffle volume when comparing two versions of the documents."""

import random

from reelindex.reconcile import _compute_repairs
from reelindex.sources.tables import read_table
from tests.support.shuffles import shuffles
from tests.support.tables import assert_same_rows, write_tables


def test_each_document_version_is_shuffled_once(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Use random hex digits so that the descriptions don't compress.
    rng = random.Random(0)
    versions = [
        [{"id": str(n), "description": rng.randbytes(40_000).hex()} for n in range(10)]
        for _ in range(2)
    ]
    sources = [
        write_tables(tmp_path / str(version), movie_index=rows)
        for version, rows in enumerate(versions)
    ]
    with shuffles(spark) as shuffle_metrics:
        repairs_df = _compute_repairs(
            *[read_table(spark, source, "movie_index") for source in sources]
        )
        expected = [("replace", *row.values()) for row in versions[1]]
        assert_same_rows(repairs_df.select("action", "id", "description"), expected)
    assert shuffle_metrics.bytes < 1.2 * 2 * 10 * 80_000
