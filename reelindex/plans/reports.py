"""Reports for tuning the service: polling interval, lookback window, stop words and genre sizes."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.operators import feed, sketches
from reelindex.runtime import resolve_job_dir
from reelindex.sinks.tables import write_table
from reelindex.sources.catalogue import Catalogue
from reelindex.sources.tables import read_analyzer, read_table


def late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find late-arriving changes that a 30-second poll would miss, and their lateness, to size the lookback window."""
    return feed.find_late_notices(read_table(spark, source_dir, "change_feed"))


def approx_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency between an update and its change feed event."""
    return sketches.estimate_delay_percentiles(
        read_table(spark, source_dir, "change_feed")
    )


def approx_frequent_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find high-frequency tokens in titles and descriptions as stop word candidates."""
    return sketches.find_frequent_tokens(
        read_table(spark, source_dir, "film_work"), read_analyzer(spark, source_dir)
    )


def approx_people_per_genre(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct person counts per genre and role from mergeable sketches written to ``sketches``."""
    people_sketches = sketches.build_people_sketches(
        Catalogue.from_parquet(spark, source_dir)
    )
    return sketches.estimate_distinct_people(
        write_table(people_sketches, f"{resolve_job_dir(spark, output_dir)}/sketches")
    )
