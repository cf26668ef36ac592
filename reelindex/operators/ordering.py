"""Ranking and row numbering that avoid moving a whole table or skewed group into a single task."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelindex.runtime import materialize, create_local_df
from reelindex.schemas import LONG, build_schema

SortOrder = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*key_cols).agg(latest.alias("latest")).select(*key_cols, "latest.*")
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``rank``.

    Spark applies the window group limit before and after the shuffle, so each task shuffles only its local top rows.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= limit)


def collect_top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: SortOrder,
    limit: int,
    entry: Column,
    output_col: str,
) -> DataFrame:
    """Collect ``entry`` from each group's top ``limit`` rows into the ordered array ``output_col``."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("rank", entry.alias("entry")))
    )
    return (
        top_per_group(df, group_col, order_by, limit)
        .groupBy(group_col)
        .agg(sorted_entries["entry"].alias(output_col))
    )


def range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows into range partitions of similar size, adding ``block`` and ``serial`` columns.

    ``block`` is the partition id, and ``serial`` is consecutive within a block. Range boundaries are sampled,
    so the result is materialized to give all consumers the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"block": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ``position``, globally or within each of a few large groups.

    Partitions are numbered in parallel, then offset by the preceding row counts. Only these counts are
    collected to the driver: one row per partition, plus one per group.
    """
    sorted_df = range_partition_and_sort(df, [*within, *order_by]).withColumn(
        "piece", F.struct("block", *within)
    )
    segment_stats = (
        sorted_df.groupBy("piece").agg(F.min("serial"), F.count("*")).collect()
    )
    offsets, running_counts = [], Counter()
    for segment, first_serial, row_count in sorted(
        segment_stats, key=lambda row: row.piece.block
    ):
        group_key = segment[1:]
        offsets.append((segment.asDict(), running_counts[group_key] + 1 - first_serial))
        running_counts[group_key] += row_count
    schema = build_schema(piece=sorted_df.schema["piece"].dataType, shift=LONG)
    with_offsets = sorted_df.join(
        F.broadcast(create_local_df(df.sparkSession, offsets, schema)), "piece"
    )
    return with_offsets.select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("position")
    )
