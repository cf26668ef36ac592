import random
from bisect import bisect_right

import pytest

from reelindex.operators.ordering import number_rows
from reelindex.operators.paging import fetch_first_pages, paginate_by_time_cursor
from reelindex.plans.changes import paged_drain
from reelindex.runtime import create_local_df
from reelindex.schemas import LONG, STRING, TIMESTAMP, build_schema
from tests.support.tables import assert_same_rows, timestamp_at, load

CURSOR_SCHEMA = build_schema(id=STRING, updated_at=TIMESTAMP)


def paginate_by_timestamp(rows, page_size):
    """Return each (id, updated_at) with its page number under a timestamp-only cursor, or None if it is skipped."""
    sorted_rows = sorted((ts, row_id) for row_id, ts in rows if ts)
    timestamps, page_by_id, start, page_number = [ts for ts, _ in sorted_rows], {}, 0, 0
    while page := sorted_rows[start : start + page_size]:
        page_number += 1
        page_by_id.update((row_id, page_number) for _, row_id in page)
        start = bisect_right(timestamps, page[-1][0])
    return [(row_id, ts, page_by_id.get(row_id)) for row_id, ts in rows]


def test_row_numbers_are_consecutive_across_blocks(spark, many_blocks):
    groups = {"hot": range(400), None: range(5), "small": range(90)}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_df(
        spark,
        random.Random(0).sample(rows, len(rows)),
        build_schema(group=STRING, value=LONG),
    )
    assert_same_rows(
        number_rows(df, ["value"], within=["group"]),
        [(*row, row[1] + 1) for row in rows],
    )


def test_pagination_preserves_rows_with_equal_timestamps(spark):
    df = create_local_df(
        spark,
        [*((row_id, timestamp_at(0)) for row_id in "cab"), ("undated", None)],
        CURSOR_SCHEMA,
    )
    assert_same_rows(
        fetch_first_pages(df, 9, size=2).drop("updated_at"),
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")],
    )


@pytest.mark.parametrize("size", [1, 3, 10, 200])
def test_time_cursor_across_blocks_and_batches(spark, many_blocks, set_conf, size):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = random.Random(size)
    rows = [
        (
            str(i),
            rng.choice(
                [
                    timestamp_at(50),
                    timestamp_at(rng.randrange(100)),
                    timestamp_at(rng.randrange(400)),
                ]
            ),
        )
        for i in range(900)
    ]
    rows.append(("undated", None))
    assert_same_rows(
        paginate_by_time_cursor(create_local_df(spark, rows, CURSOR_SCHEMA), size),
        paginate_by_timestamp(rows, size),
    )


def test_paged_drain_lists_rows_to_backfill(spark, source_dir, out):
    expected = [
        (entity, *row)
        for entity in ("film_work", "person")
        for row in paginate_by_timestamp(
            [(row["id"], row["updated_at"]) for row in load(source_dir, entity)], 100
        )
    ]
    assert_same_rows(paged_drain(spark, source_dir, out), expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/backfill"),
        [row[:3] for row in expected if row[3] is None],
    )
