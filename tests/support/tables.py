"""Helpers for writing small input tables and comparing results regardless of row order."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reelindex.plans.sql import load_statement
from reelindex.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2021, 7, 10, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def build_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(source_dir: str, query_name: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(load_statement(query_name))).to_pylist()


def _extract_floats(value, floats: list[float]):
    """Return a hashable form of ``value``, moving its finite floats to ``floats`` and leaving placeholders."""
    if isinstance(value, dict):
        return tuple(
            _extract_floats(field_value, floats) for field_value in value.values()
        )
    if isinstance(value, list | tuple):
        return tuple(_extract_floats(element, floats) for element in value)
    if isinstance(value, float):
        if not math.isfinite(value):
            return repr(value)
        floats.append(value)
        return "float"
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, within float tolerance. Rows may be dicts or tuples, in column order."""

    def normalize_rows(rows) -> list[tuple]:
        result = []
        for row in collect_rows(rows) if isinstance(rows, DataFrame) else rows:
            floats = []
            result.append((_extract_floats(row, floats), floats))
        return sorted(result, key=lambda pair: (repr(pair[0]), pair[1]))

    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    actual_counts = Counter(row for row, _ in actual_rows)
    expected_counts = Counter(row for row, _ in expected_rows)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    for (row, floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert all(
            map(math.isclose, floats, expected_floats)
        ), f"{row}: {floats} is not {expected_floats}"
