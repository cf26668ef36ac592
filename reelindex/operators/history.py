"""Document version history derived from successive submissions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelindex.functions.json_values import to_json_with_nulls
from reelindex.operators.ordering import latest_per_key, range_partition_and_sort
from reelindex.runtime import materialize
from reelindex.schemas import CONTENT_COLUMNS

ARRIVAL_ORDER = ("received_at", "submission_id")


def get_latest_versions(accepted: DataFrame) -> DataFrame:
    """Return the most recently received submission for each id."""
    return latest_per_key(accepted, ["id"], ARRIVAL_ORDER)


def _content_digest() -> Column:
    # Adding zero normalizes -0.0 to 0.0, so equal ratings hash identically.
    content = F.struct(*CONTENT_COLUMNS).withField(
        "imdb_rating", F.col("imdb_rating") + 0.0
    )
    return F.sha2(to_json_with_nulls(content), 256)


def build_version_history(accepted: DataFrame) -> DataFrame:
    """Assign each submission a per-document version number, a validity period and a content-change flag.

    Only a digest of the content is shuffled. Windows run within range partitions, so a document with many
    versions is split across tasks; the boundary values needed from other partitions are joined in.
    """
    digests = accepted.select(
        F.col("id").alias("doc_id"), *ARRIVAL_ORDER, _content_digest().alias("digest")
    )
    sorted_df = range_partition_and_sort(
        materialize(digests), ["doc_id", *ARRIVAL_ORDER]
    )

    block_stats = sorted_df.groupBy("doc_id", "block").agg(
        F.count("*").alias("size"),
        F.min("received_at").alias("first_time"),
        F.max_by("digest", "serial").alias("last_digest"),
    )
    doc_window = Window.partitionBy("doc_id").orderBy("block")
    boundaries = block_stats.select(
        "doc_id",
        "block",
        F.sum("size")
        .over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("versions_before"),
        F.lag("last_digest").over(doc_window).alias("digest_before"),
        F.lead("first_time").over(doc_window).alias("time_after"),
    ).dropna(how="all", subset=["versions_before", "time_after"])

    block_window = Window.partitionBy("doc_id", "block").orderBy("serial")
    previous_digest = F.coalesce(F.lag("digest").over(block_window), "digest_before")
    return sorted_df.join(boundaries, ["doc_id", "block"], "left").select(
        "submission_id",
        "doc_id",
        (
            F.row_number().over(block_window) + F.coalesce("versions_before", F.lit(0))
        ).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(block_window), "time_after").alias(
            "valid_to"
        ),
        (~F.col("digest").eqNullSafe(previous_digest)).alias("changed"),
    )
