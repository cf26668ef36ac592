"""Hash-partitioned catalogue files that support lookups by id without a full scan.

A keyed table uses the same path as a plain table, ``<name>.parquet``, so any job can read it. It is partitioned by
its first lookup column. Link tables have a second copy, ``<name>.by_<column>.parquet``, partitioned by the other key.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.folders import Folder
from reelindex.runtime import (
    COMPRESSION,
    default_settings,
    run_concurrently,
    create_local_df,
)
from reelindex.schemas import INT, TABLE_SCHEMAS, build_schema, enforce_schema

# Lookup keys for each table.
LOOKUP_COLUMNS = {
    "film_work": ("id",),
    "person": ("id",),
    "genre": ("id",),
    "person_film_work": ("film_work_id", "person_id"),
    "genre_film_work": ("film_work_id", "genre_id"),
}
PARTITION_BYTES = 32 * 2**20
MAX_PARTITIONS = 2**16
_PARTITION = "key_partition"
_MARKER = "_partitions"
# Unlike the default INT96, this type has statistics, which let incremental reads skip row groups.
_TIMESTAMP_STATS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class KeyedFiles:
    """A source table hash-partitioned by one of its ``LOOKUP_COLUMNS`` (the first by default)."""

    def __init__(
        self, spark: SparkSession, source_dir: str, name: str, column: str | None = None
    ):
        self.spark = spark
        self.name = name
        self.column = column or LOOKUP_COLUMNS[name][0]
        suffix = "" if self.column == LOOKUP_COLUMNS[name][0] else f".by_{self.column}"
        self.folder = Folder(spark, f"{source_dir.rstrip('/')}/{name}{suffix}.parquet")

    @property
    def partitions(self) -> int | None:
        """The partition count, or None if the table is missing, incomplete or not keyed."""
        return (
            int(self.folder.read_text(_MARKER)) if self.folder.exists(_MARKER) else None
        )

    def create(self, df: DataFrame, num_partitions: int) -> None:
        self._write(df, num_partitions, "errorifexists")
        self.folder.publish_text(_MARKER, str(num_partitions))

    def append(self, df: DataFrame) -> None:
        if not (num_partitions := self.partitions):
            raise FileNotFoundError(f"{self.folder.path} is not a keyed table")
        self._write(df, num_partitions, "append")

    def near(self, keys_df: DataFrame) -> DataFrame | None:
        """Read the partitions that the single-column ``keys_df`` hashes to, or return None if pruning isn't possible.

        Only partition ids are collected, so this works for any number of keys. Spark's dynamic partition pruning
        applies only when it knows up front that the keys are small enough to broadcast, and only after listing the
        files in every partition. This method never lists the files of pruned partitions.
        """
        if (num_partitions := self.partitions or 1) == 1:
            return None
        partition_ids = keys_df.select(
            F.collect_set(_hash_partition_id(keys_df.columns[0], num_partitions))
        ).first()[0]
        partition_ids_csv = ",".join(sorted(map(str, partition_ids)))
        if not (
            partition_dirs := self.folder.matches(
                f"{_PARTITION}={{{partition_ids_csv}}}"
            )
        ):
            return create_local_df(self.spark, [], TABLE_SCHEMAS[self.name])
        return (
            self._read(*partition_dirs)
            .filter(f"{_PARTITION} IN ({partition_ids_csv})")
            .drop(_PARTITION)
        )

    def partition_sizes(self) -> DataFrame:
        """Return the row ``count`` of each non-empty partition."""
        return self._read().groupBy(_PARTITION).count()

    def _read(self, *subfolders: str) -> DataFrame:
        paths = [f"{self.folder.path}/{name}" for name in subfolders] or [
            self.folder.path
        ]
        reader = self.spark.read.schema(
            build_schema(TABLE_SCHEMAS[self.name], **{_PARTITION: INT})
        )
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def _write(self, df: DataFrame, num_partitions: int, mode: str) -> None:
        df = enforce_schema(df, TABLE_SCHEMAS[self.name], f"table {self.name}")
        # Rebalance so that a partition skewed by a hot key is split across several tasks.
        partitioned_df = df.withColumn(
            _PARTITION, _hash_partition_id(self.column, num_partitions)
        ).hint("rebalance", _PARTITION)
        partitioned_df.write.partitionBy(_PARTITION).mode(mode).parquet(
            self.folder.path, compression=COMPRESSION
        )


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")


def get_keyed_copies(
    spark: SparkSession, source_dir: str, name: str
) -> list[KeyedFiles]:
    return [
        KeyedFiles(spark, source_dir, name, column) for column in LOOKUP_COLUMNS[name]
    ]


def compute_num_partitions(
    size_bytes: int, partition_bytes: int = PARTITION_BYTES
) -> int:
    return min(max(1, math.ceil(size_bytes / partition_bytes)), MAX_PARTITIONS)


def write_keyed_tables(
    target_dir: str,
    tables: dict[str, DataFrame],
    partition_counts: dict[str, int] | None = None,
) -> None:
    """Create keyed tables if ``partition_counts`` is given, otherwise append to them. Never overwrites a table."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        (
            partial(files.create, df, partition_counts[name])
            if partition_counts
            else partial(files.append, df)
        )
        for name, df in tables.items()
        for files in get_keyed_copies(spark, target_dir, name)
    ]
    with default_settings(spark, _TIMESTAMP_STATS_SETTINGS):
        run_concurrently(spark, *writes)
