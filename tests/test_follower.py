"""Tests for streaming table changes and applying them incrementally to the index."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from reelindex.cli import main
from reelindex.schemas import ENTITIES
from reelindex.sources.cursors import (
    START_CURSOR,
    NULL_TIMESTAMP_MICROS,
    Cursor,
    cursors_from_marks,
    cursors_after_edits,
    cursors_to_table,
)
from reelindex.sources.edit_stream import EditReader
from reelindex.streaming.follower import CatalogueFollower
from tests.support.tables import (
    build_arrow_table,
    assert_same_rows,
    timestamp_at,
    write_tables,
)


def create_appendable_source(folder: Path, **tables) -> str:
    """Write the source tables with ``person`` as a directory so that files can be appended to it."""
    source = write_tables(folder, **tables)
    (folder / "person.parquet").unlink()
    (folder / "person.parquet" / "_temporary").mkdir(parents=True)
    (folder / "person.parquet" / "_temporary" / "unfinished.parquet").touch()
    return source


def append_persons(source: str, rows, **options) -> None:
    folder = Path(source, "person.parquet")
    pq.write_table(
        build_arrow_table("person", rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
        **options,
    )


def read_between(reader: EditReader, start: dict, end: dict) -> list[tuple]:
    partitions = reader.partitions(*json.loads(json.dumps([start, end])))
    return [
        tuple(row.values())
        for part in partitions
        for batch in reader.read(part)
        for row in batch.to_pylist()
    ]


@given(
    st.dictionaries(
        st.text("aéＡ🎬", max_size=2),
        st.sampled_from(
            [
                None,
                timestamp_at(-1),
                timestamp_at(0),
                timestamp_at(1e-6),
                timestamp_at(9),
            ]
        ),
    ),
    st.sampled_from([{}, {"person": timestamp_at(0)}]),
    st.sampled_from(
        [{}, {"use_deprecated_int96_timestamps": True}, {"write_statistics": False}]
    ),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=40)
def test_reads_each_edit_once_when_ties_span_batches(
    tmp_path_factory, edits, watermarks, options, batch_size
):
    source = create_appendable_source(tmp_path_factory.mktemp("source"))
    offset = cursors_from_marks(watermarks)
    actual = []
    rows = sorted(
        ((key, None, ts) for key, ts in edits.items()),
        key=lambda row: (row[2] or timestamp_at(-9), row[0]),
    )
    for batch_start in range(0, len(rows), batch_size):
        append_persons(
            source,
            rows[batch_start : batch_start + batch_size][::-1],
            row_group_size=2,
            **options,
        )
        reader = EditReader(f"file:{source}", offset, rows_per_task=2)
        start_offset = reader.initialOffset()
        offset = reader.latestOffset()
        actual += read_between(reader, start_offset, offset)
    assert_same_rows(
        actual,
        [
            ("person", key, ts)
            for key, _, ts in rows
            if not watermarks or (ts and ts > timestamp_at(0))
        ],
    )


def test_prunes_old_row_groups_and_reads_new_ones_in_parallel(tmp_path):
    source = create_appendable_source(tmp_path)
    append_persons(
        source,
        [(f"p{second:02}", None, timestamp_at(second)) for second in range(100)],
        row_group_size=10,
    )
    reader = EditReader(
        f"file:{source}",
        cursors_from_marks({"person": timestamp_at(69)}),
        rows_per_task=10,
    )
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [[row_group.number for row_group in part.groups] for part in partitions] == [
        [7],
        [8],
        [9],
    ]


def test_cursors_round_trip_through_table(spark):
    edge_case_cursors = dict(
        zip(
            ENTITIES,
            [
                START_CURSOR,
                Cursor(NULL_TIMESTAMP_MICROS, False, "🎬"),
                Cursor(-1, False, ""),
            ],
            strict=True,
        )
    )
    for cursors in (
        edge_case_cursors,
        cursors_from_marks({"genre": timestamp_at(1e-6)}),
    ):
        assert cursors_after_edits(cursors_to_table(spark, cursors)) == cursors


def test_restart_preserves_tied_rows_and_cursors_advance_after_write(
    spark, tmp_path, out
):
    credits = [("f1", "a", "actor"), ("f2", "b", "actor")]
    attempted_ids = []
    source = create_appendable_source(
        tmp_path / "source", film_work=[("f1",), ("f2",)], person_film_work=credits
    )

    def record_and_fail(documents_df):
        attempted_ids.extend(document.id for document in documents_df.collect())
        raise RuntimeError("power cut")

    follower = CatalogueFollower(spark, out, source, record_and_fail)
    follower.start_from(dict.fromkeys(ENTITIES, timestamp_at(0)))
    append_persons(source, [("a", "Ann", timestamp_at(5))])
    with pytest.raises(StreamingQueryException, match="power cut"):
        follower.follow()
    assert attempted_ids == ["f1"] and follower.cursors()[
        "person"
    ].instant == timestamp_at(0)

    append_persons(source, [("b", "Bo", timestamp_at(5))])
    main(["follow", "--source", source, "--output", out, "--drain"])
    assert_same_rows(
        follower.result().select("id", "actors_names"),
        [("f1", ["Ann"]), ("f2", ["Bo"])],
    )
    assert [row.id for row in follower.index.last_written().collect()] == ["f2"]
    assert follower.cursors()["person"].id == "b"
