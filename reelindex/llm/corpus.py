"""Spark helpers shared by the operators: document join keys and materialization of intermediate tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.runtime import stage_as_parquet

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "parquet.block.size": str(16 * 2**20),
}


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types every operator expects, plus any ``extra_columns``."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def document_key() -> Column:
    """Build the ``key`` column used to join results back to their source rows.

    The key combines the id with a hash of the text, so rows with a null or duplicate id still get their own results.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("key")


def join_results(
    documents: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-document results on ``key``. Document columns are nested in ``row`` to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row")).join(
        results, "key", how
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``excluded`` on ``key``, preserving all document columns."""
    return join_results(documents, excluded.select("key"), "left_anti").select("row.*")


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, used to choose the number of buckets or files."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark configuration for materializing an intermediate table.

    Materializing truncates the lineage, so upstream shuffle files are removed immediately instead of waiting for
    garbage collection. Small Arrow batches and row groups bound task memory for wide rows. Skew join optimization is
    forced regardless of session settings, even if a subsequent aggregation on the same key needs an extra shuffle.
    """
    previous_conf = {name: spark.conf.get(name, None) for name in _MATERIALIZE_CONF}
    for name, value in _MATERIALIZE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, where it survives executor loss, and read it back."""
    with storing(df.sparkSession):
        return stage_as_parquet(df, partition_by)
