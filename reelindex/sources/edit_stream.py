"""Streaming source that polls a folder's tracked tables for edits, for catalogues without a change feed.

Offsets are ``(updated_at, id)`` cursors, so appended and rewritten files are handled the same way, and a restart
neither skips nor duplicates rows that share a timestamp with the last row read. As with any polling source,
late-arriving rows that sort before the cursor are missed.

Batches are planned from Parquet footer statistics, and each footer is read only once. Executors then read the row
groups that may contain newer rows. Avoid the legacy INT96 timestamp type: it has no statistics, so the planner
would have to scan the ids and timestamps of every new file.
"""

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.folders import Folder
from reelindex.retry import Backoff
from reelindex.schemas import ENTITIES
from reelindex.sources.cursors import (
    EDIT_SCHEMA,
    START_CURSOR,
    NULL_TIMESTAMP_MICROS,
    Cursor,
    Cursors,
)

ROWS_PER_TASK = 2_000_000
_FOOTER_READER_THREADS = 32
_UNKNOWN_BOUND = Cursor(2**63 - 1)
_TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class _File:
    path: str
    size: int
    modified: int | None

    @classmethod
    def of(cls, info: fs.FileInfo) -> "_File":
        return cls(info.path, info.size, info.mtime_ns)


@dataclass
class _RowGroup:
    """A Parquet row group. ``bound`` is an upper bound on its cursors and becomes ``exact`` after a scan."""

    file: _File
    number: int
    rows: int
    bound: Cursor
    exact: bool = False

    def read(self, files: fs.FileSystem) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield ids and microsecond timestamps in batches of bounded size."""
        with pq.ParquetFile(
            self.file.path, filesystem=files, coerce_int96_timestamp_unit="us"
        ) as parquet_file:
            if _File.of(files.get_file_info(self.file.path)) != self.file:
                raise OSError(
                    f"{self.file.path} was replaced while it was being followed"
                )
            for batch in parquet_file.iter_batches(
                row_groups=[self.number], columns=["id", "updated_at"]
            ):
                timestamps = batch["updated_at"].cast(
                    pa.timestamp("us", "UTC"), safe=False
                )
                yield batch["id"].cast(pa.string()), timestamps.cast(
                    pa.int64()
                ).fill_null(NULL_TIMESTAMP_MICROS)

    def last(self, files: fs.FileSystem) -> Cursor:
        if not self.exact:
            batch_cursors = []
            for ids, micros in self.read(files):
                max_micros = pc.max(micros)
                batch_cursors.append(
                    Cursor(
                        max_micros.as_py(),
                        False,
                        pc.max(ids.filter(pc.equal(micros, max_micros))).as_py(),
                    )
                )
            self.bound, self.exact = max(batch_cursors, default=START_CURSOR), True
        return self.bound


def _list_row_groups(files: fs.FileSystem, file: _File) -> list[_RowGroup]:
    footer = pq.read_metadata(file.path, filesystem=files)
    ticks_per_second = _TICKS_PER_SECOND[
        footer.schema.to_arrow_schema().field("updated_at").type.unit
    ]

    def get_upper_bound(group: pq.RowGroupMetaData) -> Cursor:
        time_stats, id_stats = (
            group.column(footer.schema.names.index(name)).statistics
            for name in ("updated_at", "id")
        )
        if time_stats is None or not (
            time_stats.has_min_max or time_stats.null_count == group.num_rows
        ):
            return _UNKNOWN_BOUND
        micros = (
            time_stats.max_raw * 10**6 // ticks_per_second
            if time_stats.has_min_max
            else NULL_TIMESTAMP_MICROS
        )
        return (
            Cursor(micros, False, id_stats.max)
            if id_stats is not None and id_stats.has_min_max
            else Cursor(micros)
        )

    groups = enumerate(map(footer.row_group, range(footer.num_row_groups)))
    return [
        _RowGroup(file, index, group.num_rows, get_upper_bound(group))
        for index, group in groups
        if group.num_rows
    ]


def _is_after_cursor(cursor: Cursor, ids: pa.Array, micros: pa.Array) -> pa.Array:
    """Return a boolean mask of the rows that sort after the cursor."""
    is_later_id = pc.and_(pc.greater(ids, cursor.id), not cursor.behind_all_ids)
    return pc.if_else(
        pc.equal(micros, cursor.micros), is_later_id, pc.greater(micros, cursor.micros)
    )


@dataclass
class _Slice(InputPartition):
    entity: str
    groups: list[_RowGroup]
    after: Cursor
    through: Cursor


class EditReader(DataSourceStreamReader):
    """Stream reader whose offsets hold one cursor per table. Retries with backoff if the folder is unreachable."""

    def __init__(
        self,
        uri: str,
        start: Cursors,
        backoff: Backoff = Backoff(),
        rows_per_task: int = ROWS_PER_TASK,
    ):
        self._uri = uri
        self._start = dict(start)
        self._latest = dict(start)
        self._backoff = backoff
        self._rows_per_task = rows_per_task
        self._footers: dict[str, dict[_File, list[_RowGroup]]] = {
            entity: {} for entity in ENTITIES
        }

    def initialOffset(self) -> dict:
        return self._start

    def latestOffset(self) -> dict:
        for entity in ENTITIES:
            self._backoff.run(partial(self._advance, entity), OSError)
        return dict(self._latest)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        input_partitions = []
        for entity in ENTITIES:
            start_cursor, end_cursor, remaining_capacity = (
                Cursor(*start[entity]),
                Cursor(*end[entity]),
                0,
            )
            groups, _ = self._backoff.run(partial(self._list, entity), OSError)
            for group in (
                group for group in groups if start_cursor < min(group.bound, end_cursor)
            ):
                if remaining_capacity <= 0:
                    input_partitions.append(
                        _Slice(entity, [], start_cursor, end_cursor)
                    )
                    remaining_capacity = self._rows_per_task
                input_partitions[-1].groups.append(group)
                remaining_capacity -= group.rows
        return input_partitions

    def read(self, partition: _Slice) -> Iterator[pa.RecordBatch]:
        files = _resolve_file_system(self._uri)[0]
        schema = to_arrow_schema(EDIT_SCHEMA)
        for ids, micros in (
            batch for group in partition.groups for batch in group.read(files)
        ):
            in_range = pc.and_not(
                _is_after_cursor(partition.after, ids, micros),
                _is_after_cursor(partition.through, ids, micros),
            )
            timestamps = pc.if_else(
                pc.equal(micros, NULL_TIMESTAMP_MICROS), None, micros
            ).cast(schema.field("updated_at").type)
            yield pa.record_batch(
                [pa.repeat(partition.entity, len(ids)), ids, timestamps], schema
            ).filter(in_range)

    def _advance(self, entity: str) -> None:
        """Advance the table's latest cursor, scanning only row groups whose upper bound exceeds it."""
        for group in sorted(
            self._list(entity), key=lambda group: group.bound, reverse=True
        ):
            if group.bound > self._latest[entity]:
                self._latest[entity] = max(
                    self._latest[entity], group.last(_resolve_file_system(self._uri)[0])
                )

    def _list(self, entity: str) -> list[_RowGroup]:
        files, path = _resolve_file_system(f"{self._uri}/{entity}.parquet")
        root = files.get_file_info(path)
        file_infos = (
            [root]
            if root.is_file
            else files.get_file_info(fs.FileSelector(path, recursive=True))
        )
        relative_paths = {
            _File.of(info): info.path.removeprefix(root.path)
            for info in file_infos
            if info.is_file
        }
        data_files = [
            file
            for file, name in relative_paths.items()
            if "/_" not in name and "/." not in name
        ]
        footer_cache = self._footers
        new_files = [file for file in data_files if file not in footer_cache[entity]]
        with ThreadPoolExecutor(_FOOTER_READER_THREADS) as pool:
            footer_cache[entity].update(
                zip(
                    new_files,
                    pool.map(partial(_list_row_groups, files), new_files),
                    strict=True,
                )
            )
        footer_cache[entity] = {file: footer_cache[entity][file] for file in data_files}
        return [group for groups in footer_cache[entity].values() for group in groups]


class _EditSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "catalogue_edits"

    def schema(self) -> StructType:
        return EDIT_SCHEMA

    def streamReader(self, schema: StructType) -> EditReader:
        start = {
            entity: Cursor(*fields)
            for entity, fields in json.loads(self.options["start"]).items()
        }
        return EditReader(self.options["folder"], start)


def read_edit_stream(spark: SparkSession, source_dir: str, start: Cursors) -> DataFrame:
    """Stream (entity, id, updated_at) for each row after ``start``. An existing checkpoint overrides ``start``."""
    spark.dataSource.register(_EditSource)
    reader = spark.readStream.format(_EditSource.name())
    return reader.load(folder=Folder(spark, source_dir).uri, start=json.dumps(start))
