"""Spark session setup, the shared scratch directory, and query execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.folders import Folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MIN_TASK_BYTES = 32 * 2**10
# Stored tables consist largely of ids, which the default Snappy codec fails to compress.
COMPRESSION = "zstd"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small cached results, regardless of the shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. These affect performance and cleanup, not results."""
    builder = SparkSession.builder.appName("reelindex").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelindex-"))
    return sc.getCheckpointDir()


def resolve_job_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet so downstream joins are planned from the actual data size.

    A checkpoint inherits its plan's size estimate, which grows without bound across iterative joins. The staged
    files are deleted when the application exits.
    """
    shared_dir = Folder(rows.sparkSession, get_shared_dir(rows.sparkSession))
    name = f"stage-{uuid.uuid4().hex}"
    rows.write.partitionBy(list(partition_by)).parquet(f"{shared_dir.path}/{name}")
    shared_dir.remove_at_exit(name)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        f"{shared_dir.path}/{name}"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly so the planner knows its size and can join a small result to a large table
    without shuffling that table.
    """
    try:
        rows.persist().write.format("noop").mode("overwrite").save()
        yield rows
    finally:
        rows.unpersist()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the scan is too small to use all cores.

    An input with at least one full split per core is returned unchanged, so large tables are never shuffled.
    Streams are always repartitioned, since a micro-batch is often a single file.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming:
        return rows.repartition(num_cores)
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_tasks = min(num_cores, estimated_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and estimated_bytes < num_cores * split_bytes
        else rows
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows as a local relation, so the planner knows its size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
