"""Bulk-load jobs: export, load, restore and response log analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.operators import responses
from reelindex.operators.documents import build_documents
from reelindex.operators.rebuild import build_documents_for_ids
from reelindex.retry import Backoff
from reelindex.runtime import (
    cached,
    resolve_job_dir,
    run_concurrently,
    ensure_parallelism,
)
from reelindex.schemas import DOCUMENT_COLUMNS
from reelindex.sinks.bulk_endpoint import BulkLoader, DryRunTransport
from reelindex.sinks.bulk_files import write_bulk_files
from reelindex.sinks.tables import write_table
from reelindex.sources.bulk_files import parse_line_pairs, read_line_pairs, with_targets
from reelindex.sources.catalogue import Catalogue
from reelindex.sources.tables import read_table


def bulk_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all film documents as bulk-load files in ``bulk``, and return the written lines."""
    path = f"{resolve_job_dir(spark, output_dir)}/bulk"
    write_bulk_files(build_documents(Catalogue.from_parquet(spark, source_dir)), path)
    return with_targets(read_line_pairs(spark, path)).drop("index_name")


def bulk_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    loader: BulkLoader | None = None,
) -> DataFrame:
    """Load all film documents with ``loader`` (a dry run by default), and return the result for each document."""
    loader = loader or BulkLoader(
        DryRunTransport(), Backoff(sleep=lambda seconds: None)
    )
    documents = build_documents(Catalogue.from_parquet(spark, source_dir))
    return loader.load(documents, resolve_job_dir(spark, output_dir)).drop(
        "sends", "reason"
    )


def restore_documents(
    spark: SparkSession, bulk_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read bulk-load files into the ``restored`` table; write unpaired and malformed lines to ``quarantine``."""
    job_dir = resolve_job_dir(spark, output_dir)
    has_error = F.col("fault").isNotNull()
    with cached(parse_line_pairs(read_line_pairs(spark, bulk_dir))) as parsed:
        documents = parsed.filter(~has_error).select("index_name", *DOCUMENT_COLUMNS)
        rejected = parsed.filter(has_error).select(
            "fault", "action_line", "source_line"
        )
        restored, _ = run_concurrently(
            spark,
            lambda: write_table(documents, f"{job_dir}/restored"),
            lambda: write_table(rejected, f"{job_dir}/quarantine"),
        )
    return restored


def bulk_restore(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the index as bulk-load files in ``backup``, then restore the documents using only those files."""
    job_dir = resolve_job_dir(spark, output_dir)
    write_bulk_files(
        ensure_parallelism(read_table(spark, source_dir, "movie_index")),
        f"{job_dir}/backup",
    )
    return restore_documents(spark, f"{job_dir}/backup", job_dir)


def load_errors(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write failed requests and rejected items from the response log to the ``errors`` table."""
    errors = responses.extract_errors(read_table(spark, source_dir, "bulk_responses"))
    return write_table(errors, f"{resolve_job_dir(spark, output_dir)}/errors")


def load_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find outage windows in which the index accepted no loads, and count the requests that never succeeded."""
    return responses.find_outages(read_table(spark, source_dir, "bulk_responses"))


def retry_failed_loads(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the films whose latest load failed with a transient error, and export them to ``bulk``."""
    job_dir = resolve_job_dir(spark, output_dir)
    catalogue = Catalogue.from_parquet(spark, source_dir)
    with cached(
        responses.find_retryable_ids(read_table(spark, source_dir, "bulk_responses"))
    ) as retryable_ids:
        retries = write_table(
            build_documents_for_ids(catalogue, retryable_ids).join(retryable_ids, "id"),
            f"{job_dir}/retries",
        )
    write_bulk_files(retries.select(*DOCUMENT_COLUMNS), f"{job_dir}/bulk")
    return retries
