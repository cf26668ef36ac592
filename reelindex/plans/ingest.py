"""Ingestion jobs for raw JSON documents submitted to the index by external producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelindex.operators import history, validation
from reelindex.plans.sync import get_or_copy_index
from reelindex.runtime import cached, resolve_job_dir, run_concurrently
from reelindex.schemas import DOCUMENT_COLUMNS
from reelindex.sinks.strict_index import StrictIndex
from reelindex.sinks.tables import write_table
from reelindex.sources.tables import read_table

ADDED_FIELDS = "type string, year int, created_at timestamp_ltz"


def _validate_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.with_verdicts(read_table(spark, source_dir, "raw_documents"))


def _write_accepted_and_quarantine(
    spark: SparkSession, source_dir: str, out: str
) -> list[DataFrame]:
    """Write and return the ``accepted`` and ``quarantine`` tables, parsing each submission only once."""
    with cached(_validate_submissions(spark, source_dir)) as validated:
        return run_concurrently(
            spark,
            lambda: write_table(
                validation.select_accepted(validated), f"{out}/accepted"
            ),
            lambda: write_table(
                validation.select_rejected(validated), f"{out}/quarantine"
            ),
        )


def validate_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route submissions to ``accepted`` or ``quarantine`` by strict schema validation, and return each ``verdict``."""
    accepted, quarantine = _write_accepted_and_quarantine(
        spark, source_dir, resolve_job_dir(spark, output_dir)
    )
    valid = accepted.select(
        "submission_id",
        F.col("id").alias("doc_id"),
        F.lit(validation.VALID).alias("verdict"),
    )
    return valid.unionByName(quarantine.select(*valid.columns))


def reject_unknown_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the submissions rejected for an undeclared top-level key."""
    return validation.select_rejected(_validate_submissions(spark, source_dir)).filter(
        F.col("verdict") == "unknown_field"
    )


def reject_unknown_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the submissions rejected for an undeclared key in a nested director, actor or writer object."""
    return validation.select_rejected(_validate_submissions(spark, source_dir)).filter(
        F.col("verdict") == "unknown_nested"
    )


def conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coerce the valid submissions to typed documents."""
    return validation.select_accepted(_validate_submissions(spark, source_dir)).drop(
        "received_at"
    )


def unmapped_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the undeclared keys that producers send, with counts and first/last seen timestamps."""
    return validation.report_unknown_keys(
        read_table(spark, source_dir, "raw_documents")
    )


def upsert_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid submission for each id into a copy of the index; quarantine invalid submissions."""
    out = resolve_job_dir(spark, output_dir)
    index, (accepted, _) = run_concurrently(
        spark,
        lambda: get_or_copy_index(spark, source_dir, out),
        lambda: _write_accepted_and_quarantine(spark, source_dir, out),
    )
    # Deduplicate on a narrow three-column projection to avoid sorting superseded document bodies.
    version_keys = accepted.select("id", *history.ARRIVAL_ORDER)
    latest_versions = write_table(
        history.get_latest_versions(version_keys).drop("received_at"), f"{out}/winners"
    )
    index.merge(
        accepted.join(latest_versions, "submission_id", "left_semi").select(
            *DOCUMENT_COLUMNS
        )
    )
    return index.read().join(latest_versions, "id", "left")


def migrate_index_schema(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    added_fields: str = ADDED_FIELDS,
) -> DataFrame:
    """Add fields to the strict index, replay quarantined submissions that are now valid, and return the index.

    If the output directory has no ``strict_index``, it is first initialized from ``movie_index`` and the submissions.
    New fields are backfilled from ``film_work`` when it has a column with the same name and type.
    """
    index = StrictIndex(spark, f"{resolve_job_dir(spark, output_dir)}/strict_index")
    added_schema = StructType.fromDDL(added_fields)
    if not index.exists():
        index.create(
            read_table(spark, source_dir, "movie_index"),
            read_table(spark, source_dir, "raw_documents"),
        )
    films = read_table(spark, source_dir, "film_work")
    backfill_columns = [
        field.name for field in added_schema if field in films.drop("id").schema
    ]
    index.migrate(
        added_schema,
        films.select("id", *backfill_columns) if backfill_columns else None,
    )
    return index.live().documents.read().drop("received_at")


def document_versions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's versions to ``history``, with version numbers, validity periods and no-op flags."""
    versions = history.build_version_history(
        validation.select_accepted(_validate_submissions(spark, source_dir))
    )
    return write_table(versions, f"{resolve_job_dir(spark, output_dir)}/history")
