"""Merge-on-read upserts and deletes on plain Parquet.

Rewriting a large table for every small change is too expensive, so a table consists of a snapshot folder plus
a few small change folders, which are applied at read time with an anti join. A versioned manifest lists the current
folders. It is committed after the data is written, so a failed write leaves the previous version readable.

Only one writer at a time is supported. A writer deletes only its own folders, and retains them for a day after they
are superseded because readers may still be using an older version.
"""

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from reelindex.folders import Folder
from reelindex.operators.key_filter import bloom_anti_join
from reelindex.operators.ordering import latest_per_key, union_all
from reelindex.runtime import COMPRESSION, create_local_df
from reelindex.schemas import DOCUMENT_SCHEMA, LONG, build_schema, enforce_schema

RUN, DELETED = "_run", "_deleted"

# Changes are compacted into one folder above this folder count, and into the snapshot above this fraction of its rows.
MAX_CHANGE_FOLDERS = 16
MAX_CHANGED_SHARE = 0.2
# Spark automatically broadcasts up to this many changed keys, so a Bloom filter would only add jobs.
MANY_KEYS = 5_000
RETENTION_SECONDS = 24 * 3600


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    last_run: int = -1
    last_label: str | None = None
    last_folder: str | None = None
    snapshot: str | None = None
    snapshot_rows: int = 0
    changes: list[str] = field(default_factory=list)
    changed_rows: int = 0

    @property
    def folders(self) -> set[str | None]:
        return {self.last_folder, self.snapshot, *self.changes}


def _manifest_name(number: int) -> str:
    return f"manifest-{number:012d}.json"


class KeyedTable:
    """A schema-enforced table with one row per non-null key.

    Every write has a run number, which auto-increments by default. For idempotent merges, such as when a stream
    replays a batch, pass an explicit run number or a label; a run that is already committed is skipped.

    ``fold`` is an aggregate expression returning a struct of all non-key columns. If set, merged rows are aggregated
    with existing rows on read or compaction instead of replacing them, so a writer never has to read the table.
    ``partition_by`` and ``sort_by`` control the file layout, enabling partition pruning and data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold: Column | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._fold = fold
        self._partition_by = list(partition_by)
        self._order = [*partition_by, *sort_by]
        self._folder = Folder(spark, path)
        self._stored_schema = build_schema(
            schema, **{RUN: LONG, DELETED: BooleanType()}
        )
        self._known_manifest = 0
        self._own_folders_last_used: dict[str, float] = {}

    def exists(self) -> bool:
        return self._manifest().snapshot is not None

    @property
    def last_run(self) -> int:
        """The latest committed run number, or -1 if there is none."""
        return self._manifest().last_run

    def read(self, with_run: bool = False) -> DataFrame:
        """Return the current rows. ``with_run`` adds the ``RUN`` column, the run that last wrote each row."""
        return self._current(self._manifest()).select(
            *self.schema.names, *([RUN] if with_run else [])
        )

    def last_written(self) -> DataFrame:
        """Return the rows upserted by the latest run, scanning only that run's folder."""
        return (
            self._scan([self._manifest().last_folder])
            .filter(~F.col(DELETED))
            .select(*self.schema.names)
        )

    def replace(
        self, df: DataFrame, run: int | None = None, label: str | None = None
    ) -> None:
        """Overwrite the table with ``df``."""
        manifest = self._manifest()
        run = manifest.last_run + 1 if run is None else run
        folder, row_count = self._write(self._stamp(df, run).filter(~F.col(DELETED)))
        run_metadata = {"last_run": run, "last_label": label, "last_folder": folder}
        self._publish(
            manifest,
            **run_metadata,
            snapshot=folder,
            snapshot_rows=row_count,
            changes=[],
            changed_rows=0,
        )

    def merge(
        self,
        df: DataFrame,
        run: int | None = None,
        label: str | None = None,
        compact: bool = True,
    ) -> None:
        """Upsert whole rows from ``df``, which must have unique keys.

        A row with the optional ``DELETED`` column set to true is a tombstone and deletes its key. To defer
        compaction, pass ``compact=False`` and call ``compact()`` later.
        """
        manifest = self._manifest()
        run = manifest.last_run + 1 if run is None else run
        if run <= manifest.last_run or (
            label is not None and label == manifest.last_label
        ):
            return
        if manifest.snapshot is None:
            self.replace(df, run, label)
            return
        folder, row_count = self._write(self._stamp(df, run))
        run_metadata = {"last_run": run, "last_label": label, "last_folder": folder}
        change_folders = [*manifest.changes, folder] if row_count else manifest.changes
        self._publish(
            manifest,
            **run_metadata,
            changes=change_folders,
            changed_rows=manifest.changed_rows + row_count,
        )
        if compact:
            self.compact()

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted data folders, safe to delete once no write or older read is running."""
        unused = set(self._folder.matches("data-*")) - self._manifest().folders
        return [f"{self._folder.path}/{name}" for name in sorted(unused)]

    def compact(self) -> None:
        """Compact changes into one folder or into the snapshot if a threshold is exceeded. The data is unchanged."""
        manifest = self._manifest()
        if manifest.changed_rows > MAX_CHANGED_SHARE * manifest.snapshot_rows:
            folder, row_count = self._write(
                self._current(manifest, sifted=manifest.changed_rows > MANY_KEYS)
            )
            self._publish(
                manifest,
                snapshot=folder,
                snapshot_rows=row_count,
                changes=[],
                changed_rows=0,
            )
        elif len(manifest.changes) > MAX_CHANGE_FOLDERS:
            folder, row_count = self._write(
                self._one_per_key(self._scan(manifest.changes))
            )
            self._publish(manifest, changes=[folder], changed_rows=row_count)

    def _current(self, manifest: _Manifest, sifted: bool = False) -> DataFrame:
        """Apply the manifest's changes to its snapshot.

        ``sifted`` uses a Bloom filter to avoid shuffling the snapshot, but scans all snapshot keys regardless of
        downstream filters.
        """
        snapshot = self._scan([manifest.snapshot])
        if not manifest.changes:
            return snapshot
        changes = self._scan(manifest.changes)
        keys = changes.select(*self.key)
        if self._fold is not None:
            changes = self._one_per_key(
                changes.unionByName(snapshot.join(keys, self.key, "left_semi"))
            )
        elif len(manifest.changes) > 1 and sifted:
            older = self._scan(manifest.changes[:-1])
            latest = self._scan(manifest.changes[-1:])
            changes = self._one_per_key(
                bloom_anti_join(older, latest.select(*self.key), self.key)
            ).unionByName(latest)
        elif len(manifest.changes) > 1:
            changes = self._one_per_key(changes)
        unchanged = (
            bloom_anti_join(snapshot, keys, self.key)
            if sifted
            else snapshot.join(keys, self.key, "left_anti")
        )
        return unchanged.unionByName(changes.filter(~F.col(DELETED)))

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        if self._fold is None:
            return latest_per_key(df, self.key, [RUN])
        aggregated = df.groupBy(*self.key).agg(
            self._fold.alias("folded"), F.max(RUN).alias(RUN)
        )
        return aggregated.select(
            *self.key, "folded.*", RUN, F.lit(False).alias(DELETED)
        )

    def _stamp(self, df: DataFrame, run: int) -> DataFrame:
        enforce_schema(df.drop(DELETED), self.schema, self._folder.path)
        is_deleted = (
            F.col(DELETED).eqNullSafe(True) if DELETED in df.columns else F.lit(False)
        )
        return df.select(
            *self.schema.names,
            F.lit(run).cast("long").alias(RUN),
            is_deleted.alias(DELETED),
        )

    def _scan(self, folders: Sequence[str | None]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema)
        scans = [
            reader.parquet(f"{self._folder.path}/{name}") for name in folders if name
        ]
        return (
            union_all(scans)
            if scans
            else create_local_df(self.spark, [], self._stored_schema)
        )

    def _write(self, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new data folder and return the folder name and row count."""
        name = f"data-{uuid.uuid4().hex}"
        observation = Observation()
        if self._order:
            df = df.repartitionByRange(*self._order).sortWithinPartitions(*self._order)
        writer = df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
            self._partition_by
        )
        writer.parquet(f"{self._folder.path}/{name}", compression=COMPRESSION)
        self._own_folders_last_used[name] = time.monotonic()
        return name, observation.get["rows"]

    def _manifest(self) -> _Manifest:
        """Load the latest manifest.

        Versions are contiguous, so an exponential search from the last known version avoids a directory listing.
        """
        step = 1
        while step:
            if self._folder.exists(_manifest_name(self._known_manifest + step)):
                self._known_manifest, step = self._known_manifest + step, 2 * step
            else:
                step //= 2
        if not self._known_manifest:
            return _Manifest()
        return _Manifest(
            **json.loads(self._folder.read_text(_manifest_name(self._known_manifest)))
        )

    def _publish(self, previous: _Manifest, **updates) -> _Manifest:
        manifest = replace(previous, number=previous.number + 1, **updates)
        now = time.monotonic()
        self._folder.publish_text(
            _manifest_name(manifest.number), json.dumps(asdict(manifest))
        )
        referenced_folders = previous.folders | manifest.folders
        for name, last_used in list(self._own_folders_last_used.items()):
            if name in referenced_folders:
                self._own_folders_last_used[name] = now
            elif now - last_used > RETENTION_SECONDS:
                self._folder.remove(name)
                del self._own_folders_last_used[name]
        return manifest


def document_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the index table of search documents, keyed by film id."""
    return KeyedTable(spark, path, DOCUMENT_SCHEMA, ["id"])
