"""Keyset cursors: positions in a table ordered by ``updated_at`` (nulls first) and then by id.

A watermark holds only a timestamp, so it would miss late-arriving rows with the same timestamp as the last row read.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.functions.columns import EPOCH, MICROSECOND
from reelindex.runtime import create_local_df
from reelindex.schemas import ENTITIES, STRING, TIMESTAMP, build_schema
from reelindex.sources.marks import Marks

# Sentinel, in epoch microseconds, that sorts rows with a null timestamp first.
NULL_TIMESTAMP_MICROS = -(2**62)
# Schema of a changed row. In a persisted cursor, a null id means the position after all rows with that timestamp.
EDIT_SCHEMA = build_schema(entity=STRING, id=STRING, updated_at=TIMESTAMP)


class Cursor(NamedTuple):
    """The position just after one row, or after all rows with one timestamp. Cursors compare in table sort order."""

    micros: int
    behind_all_ids: bool = True
    id: str = ""

    @property
    def instant(self) -> datetime | None:
        return (
            EPOCH + self.micros * MICROSECOND
            if self.micros > NULL_TIMESTAMP_MICROS
            else None
        )

    def precedes_row(self) -> Column:
        """Return a predicate for rows after the cursor. Ids are compared in Spark, never with a database collation."""
        return _cursor_position() > F.struct(
            F.lit(self.micros).cast("long"), F.lit(self.behind_all_ids), F.lit(self.id)
        )


START_CURSOR = Cursor(NULL_TIMESTAMP_MICROS - 1)
Cursors = Mapping[str, Cursor]


def _cursor_position() -> Column:
    micros = F.coalesce(F.unix_micros("updated_at"), F.lit(NULL_TIMESTAMP_MICROS))
    return F.struct(micros, F.isnull("id"), F.coalesce("id", F.lit("")))


def cursors_from_marks(watermarks: Marks) -> Cursors:
    """Return cursors that select exactly the rows changed since ``watermarks``."""
    return {
        name: (
            Cursor((watermarks[name] - EPOCH) // MICROSECOND)
            if name in watermarks
            else START_CURSOR
        )
        for name in ENTITIES
    }


def cursors_after_edits(edits: DataFrame) -> Cursors:
    """Return a cursor for each tracked table, positioned after its last row in ``edits``."""
    latest = {
        entity: Cursor(*position)
        for entity, position in edits.groupBy("entity")
        .agg(F.max(_cursor_position()))
        .collect()
    }
    return {name: latest.get(name, START_CURSOR) for name in ENTITIES}


def max_cursors(*cursor_maps: Cursors) -> Cursors:
    return {name: max(cursors[name] for cursors in cursor_maps) for name in ENTITIES}


def cursors_to_table(spark: SparkSession, cursors: Cursors) -> DataFrame:
    """Serialize cursors to a DataFrame from which ``cursors_after_edits`` can restore them."""
    rows = [
        (name, None if cursor.behind_all_ids else cursor.id, cursor.instant)
        for name, cursor in cursors.items()
        if cursor != START_CURSOR
    ]
    return create_local_df(spark, rows, EDIT_SCHEMA)
