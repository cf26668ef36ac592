"""High-water marks: the timestamp up to which each tracked table's changes have been synced."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.runtime import create_local_df
from reelindex.schemas import TABLE_SCHEMAS
from reelindex.sources.tables import read_table

# Keyed by table name. A table without a mark has never been synced, so all of its rows count as changed.
Marks = Mapping[str, datetime]

# The key under which each table's mark is stored.
MARK_KEYS = {
    "film_work": "films_last_update",
    "person": "persons_last_update",
    "genre": "genres_last_update",
}

_MARK_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?) *(Z|[+-]\d\d(?::?[0-5]\d)?)",
    re.ASCII,
)


def parse_mark(text: str | None) -> datetime | None:
    """Parse a timestamp with a date, time and UTC offset. Return None for any other input."""
    match = _MARK_PATTERN.fullmatch((text or "").strip())
    try:
        return datetime.fromisoformat(match[1] + match[2]) if match else None
    except ValueError:
        return None


def parse_mark_column(text: Column) -> Column:
    """Parse a string column into timestamps. Column equivalent of ``parse_mark``."""
    local_time, offset = (
        F.regexp_extract(text, rf"\A\s*{_MARK_PATTERN.pattern}\s*\z", group)
        for group in (1, 2)
    )
    return F.concat(
        F.regexp_replace(local_time, r"\A.{16}\z", "$0:00"), offset
    ).try_cast("timestamp_ltz")


def marks_from_table(marks_df: DataFrame) -> Marks:
    """Return the valid marks from a table of unique (mark_key, mark_value) rows. Collects at most three rows."""
    raw_marks = dict(
        marks_df.filter(F.col("mark_key").isin(*MARK_KEYS.values())).collect()
    )
    parsed_marks = {
        entity: parse_mark(raw_marks.get(key)) for entity, key in MARK_KEYS.items()
    }
    return {entity: mark for entity, mark in parsed_marks.items() if mark}


def marks_to_table(spark: SparkSession, marks: Marks) -> DataFrame:
    rows = [
        (MARK_KEYS[entity], mark.isoformat(" ", "microseconds"))
        for entity, mark in marks.items()
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["sync_marks"])


def read_marks(spark: SparkSession, source_dir: str) -> Marks:
    return marks_from_table(read_table(spark, source_dir, "sync_marks"))
