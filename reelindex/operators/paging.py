"""Cursor-based pagination over a table of (id, updated_at), oldest first."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelindex.operators.ordering import range_partition_and_sort, union_all
from reelindex.runtime import materialize
from reelindex.schemas import INT, LONG, STRING, build_schema

PAGE_SIZE = 100
_MIN_CURSOR_TIME = np.iinfo(np.int64).min

# The (updated_at in microseconds, id) of a page's last row.
Cursor = tuple[int, str]


def fetch_page_after(
    df: DataFrame, cursor: Cursor | None, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``size`` timestamped rows strictly after ``cursor``, with a 1-based ``position``.

    The cursor includes the id as a tiebreaker, so rows with equal timestamps are not lost at a page boundary.
    """
    df = df.filter(F.col("updated_at").isNotNull())
    if cursor:
        updated_at = F.col("updated_at")
        cursor_time = F.timestamp_micros(F.lit(cursor[0]))
        df = df.filter(
            (updated_at > cursor_time)
            | ((updated_at == cursor_time) & (F.col("id") > cursor[1]))
        )
    sorted_rows = F.sort_array(F.collect_list(F.struct("updated_at", "id")))
    page = (
        df.orderBy("updated_at", "id")
        .limit(size)
        .select(F.posexplode(sorted_rows).alias("offset", "row"))
    )
    return page.select(
        (F.col("offset") + 1).alias("position"), "row.id", "row.updated_at"
    )


def get_next_cursor(page: DataFrame) -> Cursor | None:
    """Return the cursor for the next page, or None if ``page`` is empty."""
    last_row = page.agg(F.max(F.struct(F.unix_micros("updated_at"), "id"))).first()[0]
    return tuple(last_row) if last_row else None


def fetch_first_pages(
    df: DataFrame, max_pages: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Fetch up to ``max_pages`` pages, numbered in ``page``, each using only the previous page's cursor."""
    pages = [fetch_page_after(df, None, size)]
    while len(pages) < max_pages:
        pages[-1] = materialize(pages[-1])
        cursor = get_next_cursor(pages[-1])
        if cursor is None:
            break
        pages.append(fetch_page_after(df, cursor, size))
    return union_all(
        page.select(F.lit(page_no).alias("page"), "*")
        for page_no, page in enumerate(pages, 1)
    )


class _TimeCursors:
    """A vectorized set of timestamp-only cursors that scan the same ascending timestamps."""

    def __init__(self, taken: Sequence[int], after: Sequence[int], size: int):
        self.taken = np.array(taken, np.int64)
        self.after = np.array(after, np.int64)
        self.size = size

    def walk(self, timestamps: np.ndarray) -> np.ndarray:
        """Advance over ``timestamps`` and return each row's page number for the first cursor, or 0 if skipped."""
        pages = np.zeros(len(timestamps), np.int64)
        start = timestamps.searchsorted(self.after, "right")
        while (start < len(timestamps)).any():
            stop = np.minimum(
                start + self.size - self.taken % self.size, len(timestamps)
            )
            pages[start[0] : stop[0]] = self.taken[0] // self.size + 1
            self.taken += stop - start
            page_full = (stop > start) & (self.taken % self.size == 0)
            self.after = np.where(page_full, timestamps[stop - 1], self.after)
            start = np.maximum(stop, timestamps.searchsorted(self.after, "right"))
        return pages


def _compute_block_transitions(
    size: int, block: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a block's exit state for every possible entry state.

    States 0 to size - 1 give the number of rows already on the current page. In state ``size``, the previous
    page ended on the same timestamp as the block's first row.
    """
    first_batch = next(block, None)
    if first_batch is None:
        return
    first_time = first_batch["micros"][0].as_py()
    cursors = _TimeCursors(
        [*range(size), 0], [_MIN_CURSOR_TIME] * size + [first_time], size
    )
    for batch in chain([first_batch], block):
        cursors.walk(batch["micros"].to_numpy())
    yield pa.record_batch(
        {
            "block": first_batch["block"][:1],
            "first_time": [first_time],
            "taken": [cursors.taken],
            "after": [cursors.after],
        }
    )


def _resolve_entry_states(
    transitions: Sequence[Row], size: int
) -> dict[int, tuple[int, int]]:
    """Apply the transitions in order to get each block's entry state: (rows returned, cursor timestamp)."""
    entries, taken, after = {}, 0, _MIN_CURSOR_TIME
    for transition in sorted(transitions):
        entries[transition.block] = taken, after
        state = size if transition.first_time == after else taken % size
        taken += transition.taken[state] - taken % size
        after = max(after, transition.after[state])
    return entries


def _assign_pages(
    size: int, entries: dict, block: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cursor = None
    for batch in block:
        if cursor is None:
            taken, after = entries[batch["block"][0].as_py()]
            cursor = _TimeCursors([taken], [after], size)
        pages = cursor.walk(batch["micros"].to_numpy())
        yield batch.select(["id", "micros"]).append_column(
            "page", pa.array(pages, mask=pages == 0)
        )


def paginate_by_time_cursor(df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Assign each row the ``page`` on which a timestamp-only cursor returns it, or null if it is skipped.

    Such a cursor skips rows with a null timestamp, and rows that tie with a page's last row but don't fit on it.
    Each page boundary depends on all earlier ones, but a block (sorted partition) has only ``size + 1`` entry
    states. A first parallel pass computes the transitions for all of them (one row per block), the driver
    applies these in order, and a second parallel pass assigns the pages.
    """
    timestamped = df.select("id", F.unix_micros("updated_at").alias("micros")).dropna(
        subset="micros"
    )
    sorted_df = range_partition_and_sort(timestamped, ["micros", "id"])
    transition_schema = build_schema(
        block=INT, first_time=LONG, taken=ArrayType(LONG), after=ArrayType(LONG)
    )
    transitions = sorted_df.select("block", "micros").mapInArrow(
        partial(_compute_block_transitions, size), transition_schema
    )
    assign_pages = partial(
        _assign_pages, size, _resolve_entry_states(transitions.collect(), size)
    )
    paged = sorted_df.drop("serial").mapInArrow(
        assign_pages, build_schema(id=STRING, micros=LONG, page=LONG)
    )
    null_timestamp_rows = df.filter(F.col("updated_at").isNull()).select(
        "id", "updated_at"
    )
    page_assignments = paged.select(
        "id", F.timestamp_micros("micros").alias("updated_at"), "page"
    )
    return page_assignments.unionByName(null_timestamp_rows, allowMissingColumns=True)
