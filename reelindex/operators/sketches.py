"""Approximate aggregations using fixed-size sketches, built per task and merged to avoid shuffling rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelindex.functions.analyzer import Analyzer
from reelindex.functions.columns import utc_date
from reelindex.operators.corpus import (
    FULL_TEXT_FIELDS,
    build_token_table,
    remove_stop_words,
)
from reelindex.operators.feed import filter_valid_notices, delay_micros
from reelindex.runtime import materialize, stage_as_parquet
from reelindex.sources.catalogue import Catalogue

# 2**14 registers give a standard error of 0.8% in about 16 KB.
HLL_LOG_REGISTERS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (50, 95, 99)


def build_people_sketches(catalogue: Catalogue) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the people credited in each genre and role."""
    # Hash the ids first, because the sketch ignores empty strings.
    credits = catalogue.listed_credits.dropna().withColumn(
        "person_id", F.xxhash64("person_id")
    )
    genre_credits = credits.join(catalogue.tags.dropna().distinct(), "film_id")
    return genre_credits.groupBy("genre_id", "role").agg(
        F.hll_sketch_agg("person_id", HLL_LOG_REGISTERS).alias("sketch")
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``people`` per genre and role, plus an 'all' role rollup, from any union of sketch tables."""
    grouped = sketches.withColumn(
        "role", F.explode(F.array("role", F.lit("all")))
    ).groupBy("genre_id", "role")
    return grouped.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))


def _resolve_observed_delays(
    notices: DataFrame, estimates: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Map each group's percentile estimates back to observed ``delay`` values.

    The sketch stores doubles, which lose precision for delays over 285 years. Among the few distinct delays that
    round to an estimate, the smallest that reaches the target rank is selected.
    """
    key_cols = [*group_cols, "notices", "percent"]
    rounded = F.col("delay").cast("double")
    # Count all delays below the estimate in a single null bucket.
    candidate = F.when(rounded == F.col("estimate"), F.col("delay")).alias("delay")
    counts = (
        notices.join(estimates, group_cols)
        .filter(rounded <= F.col("estimate"))
        .groupBy(*key_cols, candidate)
        .count()
    )
    ranked = counts.withColumn(
        "rank", F.sum("count").over(Window.partitionBy(*key_cols).orderBy("delay"))
    )
    qualifying_delay = F.when(
        100 * F.col("rank") >= F.col("percent") * F.col("notices"), F.col("delay")
    )
    return ranked.groupBy(*key_cols).agg(
        F.coalesce(F.min(qualifying_delay), F.max("delay")).alias("delay")
    )


def estimate_delay_percentiles(feed: DataFrame) -> DataFrame:
    """Estimate notice delay percentiles per source table and UTC arrival date. Each result is an observed delay."""
    group_cols = ["entity", "received_day"]
    day = utc_date("received_at").alias("received_day")
    notices = (
        filter_valid_notices(feed)
        .select("change_id", "entity", day, delay_micros().alias("delay"))
        .distinct()
    )
    delay_stats = notices.groupBy(*group_cols).agg(
        F.count("*").alias("notices"),
        F.percentile_approx(
            "delay", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(PERCENTILES)), F.col("estimates").cast("array<double>")
    )
    estimates = stage_as_parquet(
        delay_stats.select(
            *group_cols,
            "notices",
            F.explode(percentile_map).alias("percent", "estimate"),
        )
    )
    percentile_cols = [
        F.max(F.when(F.col("percent") == p, F.col("delay"))).alias(f"p{p}_micros")
        for p in PERCENTILES
    ]
    return (
        _resolve_observed_delays(notices, estimates, group_cols)
        .groupBy(*group_cols, "notices")
        .agg(*percentile_cols)
    )


def find_frequent_tokens(
    films: DataFrame, analyzer: Analyzer, one_in: int = 1000
) -> DataFrame:
    """Return tokens with a relative frequency of at least 1 / ``one_in`` in titles and descriptions.

    Stop words are excluded. Partial aggregation means only each task's vocabulary is shuffled, and counts stay exact.
    """
    tokens = remove_stop_words(build_token_table(films, FULL_TEXT_FIELDS), analyzer)
    counts = materialize(tokens.groupBy("token").agg(F.count("*").alias("occurrences")))
    with_total = counts.withColumn(
        "total_tokens", counts.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(F.col("occurrences") * one_in >= F.col("total_tokens"))
