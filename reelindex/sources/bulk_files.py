"""Read and parse bulk-load text files into documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelindex.functions import json_values as J
from reelindex.functions.columns import evaluate_once
from reelindex.schemas import CONTENT_COLUMNS, DOCUMENT_SCHEMA, STRING, build_schema

_ACTION_PATTERN = r'^\s*+\{\s*+"index"\s*+:'
_STRICT_JSON_OPTIONS = {**J.STANDARD_JSON, "columnNameOfCorruptRecord": "unreadable"}


def _pair_lines(
    lines: DataFrame, prev_is_action: Column, next_line: Column, is_resolvable: Column
) -> DataFrame:
    """Emit a pair for each action line and each orphan source line where ``is_resolvable`` is true.

    An action is paired with the source line directly after it, if there is one.
    """
    is_action = F.col("line.is_action")
    text = F.col("line.text")
    annotated = lines.withColumns(
        {
            "after_action": prev_is_action,
            "following": next_line,
            "is_decided": is_resolvable,
        }
    )
    pair_starts = annotated.filter(
        F.col("is_decided") & (is_action | ~F.col("after_action").eqNullSafe(True))
    )
    source = F.when(~is_action, text).when(
        ~F.col("following.is_action"), F.col("following.text")
    )
    return pair_starts.select(
        F.when(is_action, text).alias("action_line"), source.alias("source_line")
    )


def read_line_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as (action_line, source_line) pairs. An unmatched line is paired with null.

    A file split can start at any line, regardless of line spacing, and lines are first paired within each split. Only
    an action at the end of a split or a source at its start depends on another split. These are resolved in a second
    pass over just the first and last lines of each file's splits, so no task holds more than one split.
    """
    lines = spark.read.text(path, lineSep="\n").filter(F.col("value") != "")
    lines = lines.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.struct(
            F.col("value").alias("text"),
            F.col("value").rlike(_ACTION_PATTERN).alias("is_action"),
        ).alias("line"),
    )
    split_window = Window.partitionBy("file", "split").orderBy("serial")
    file_window = Window.partitionBy("file").orderBy("split", "serial")
    prev_is_action = F.lag("line.is_action")
    next_line = F.lead("line")
    is_first = F.lag("serial").over(split_window).isNull()
    is_last = F.lead("serial").over(split_window).isNull()
    crosses_split = F.when(F.col("line.is_action"), is_last).otherwise(is_first)

    split_pairs = _pair_lines(
        lines,
        prev_is_action.over(split_window),
        next_line.over(split_window),
        ~crosses_split,
    )
    boundary_lines = lines.withColumns(
        {"is_end": is_first | is_last, "looks_outside": crosses_split}
    ).filter("is_end")
    return split_pairs.union(
        _pair_lines(
            boundary_lines,
            prev_is_action.over(file_window),
            next_line.over(file_window),
            F.col("looks_outside"),
        )
    )


def with_targets(pairs: DataFrame) -> DataFrame:
    """Add ``index_name`` and ``id`` columns parsed from each action line."""
    action = F.col("action")
    return pairs.withColumn(
        "action", evaluate_once(J.parse_strict_json(F.col("action_line")))
    ).select(
        J.string_at(action, "$.index._index").alias("index_name"),
        J.string_at(action, "$.index._id").alias("id"),
        *pairs.columns,
    )


def parse_line_pairs(pairs: DataFrame) -> DataFrame:
    """Parse line pairs into typed documents.

    Valid pairs have a null ``fault``. Malformed pairs keep their raw lines and have an error code in ``fault``.
    """
    source = F.from_json(
        "source_line",
        build_schema(DOCUMENT_SCHEMA, unreadable=STRING),
        _STRICT_JSON_OPTIONS,
    )
    is_object = J.parse_strict_json(
        F.col("source_line"), "struct<id:variant>"
    ).isNotNull()
    error = (
        F.when(F.col("action_line").isNull(), "no_action")
        .when(F.col("source_line").isNull(), "no_source")
        .when(F.col("id").isNull(), "unreadable_action")
        .when(~is_object | F.col("source.unreadable").isNotNull(), "unreadable_source")
    )
    parsed = (
        with_targets(pairs)
        .withColumn("source", evaluate_once(source))
        .withColumn("fault", evaluate_once(error))
    )
    malformed_lines = [
        F.when(F.col("fault").isNotNull(), F.col(name)).alias(name)
        for name in pairs.columns
    ]
    return parsed.select(
        "fault",
        *malformed_lines,
        "index_name",
        "id",
        *[f"source.{c}" for c in CONTENT_COLUMNS],
    )
