"""Remove boilerplate lines that occur on many different sites, using only built-in DataFrame functions.

A line repeated within one site is not boilerplate, however frequent; a line shared by ten sites is usually a licence,
cookie notice or menu. Distinct sites per line are estimated with a HyperLogLog sketch, which has a fixed size and can
be merged across tasks and crawls. Exact counts are computed only for lines whose estimate is close to the threshold.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.corpus import document_key, select_id_and_text, store
from reelindex.runtime import ensure_parallelism

SKETCH_BITS = 12
# Six times the relative standard error of the sketch.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**SKETCH_BITS)
_WHITE_SPACE = " \t\x0b\x0c\r"


def _hash_lines(documents: DataFrame, site_column: str) -> DataFrame:
    """Return (key, site, number, line_hash) for each non-blank line, ignoring leading and trailing whitespace."""
    docs_with_site = ensure_parallelism(
        select_id_and_text(documents, F.col(site_column).cast("string").alias("site"))
    )
    lines = docs_with_site.withColumn("key", document_key()).select(
        "key", "site", F.posexplode(F.split("text", "\n"))
    )
    trimmed_line = F.btrim(F.col("col"), F.lit(_WHITE_SPACE))
    # The sketch ignores empty strings, so hash the site to make an empty name count as a site too.
    site_hash = F.when(F.isnotnull("site"), F.xxhash64("site")).alias("site")
    hashed_lines = lines.select(
        "key",
        site_hash,
        F.col("pos").alias("number"),
        F.xxhash64(trimmed_line).alias("line_hash"),
    )
    return hashed_lines.filter(F.col("line_hash") != F.xxhash64(F.lit("")))


def _aggregate_sketches(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", SKETCH_BITS).alias("sites")
    )


def build_site_sketches(documents: DataFrame, site_column: str = "source") -> DataFrame:
    """Return (line_hash, sites) with one site sketch per distinct line. Sketches can be saved and merged later."""
    return _aggregate_sketches(_hash_lines(documents, site_column))


def merge_sketches(*sketch_dfs: DataFrame) -> DataFrame:
    """Merge the sketches of several parts of a corpus. A site that occurs in multiple parts is counted once."""
    return (
        reduce(DataFrame.unionByName, sketch_dfs)
        .groupBy("line_hash")
        .agg(F.hll_union_agg("sites").alias("sites"))
    )


def _find_boilerplate_hashes(
    lines: DataFrame, sketches: DataFrame, min_sites: int
) -> DataFrame:
    """Return the hashes of lines that occur on at least ``min_sites`` distinct sites."""
    margin = math.ceil(min_sites * _SKETCH_ERROR_MARGIN)
    estimates = sketches.select(
        "line_hash", F.hll_sketch_estimate("sites").alias("estimate")
    )
    candidates = store(estimates.filter(F.col("estimate") >= min_sites - margin))
    is_above_margin = F.col("estimate") > min_sites + margin

    borderline_lines = lines.join(
        candidates.filter(~is_above_margin), "line_hash", "left_semi"
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(F.col("sites") >= min_sites)
    return store(
        candidates.filter(is_above_margin)
        .select("line_hash")
        .union(confirmed.select("line_hash"))
    )


def remove_boilerplate(
    documents: DataFrame,
    site_column: str = "source",
    min_sites: int = 10,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id, n_lines, n_removed, removed_lines (zero-based) and the cleaned ``text`` for each input row.

    Lines are split on line feeds. A line is removed from every document if it occurs on at least ``min_sites``
    distinct sites (inclusive). Pass ``sketches`` to reuse merged sketches built from these same documents.

    Blank lines are always kept. Null text stays null and has no lines; empty text is one blank line. Long texts are
    not truncated. Null sites are not counted, but their documents are still cleaned. Duplicate rows do not increase
    site counts. Duplicate rows and rows with a null id each produce an output row. Empty input gives empty output.
    Other columns are ignored, regardless of their names.
    """
    lines = store(_hash_lines(documents, site_column))
    boilerplate = _find_boilerplate_hashes(
        lines, _aggregate_sketches(lines) if sketches is None else sketches, min_sites
    )
    removals = lines.join(boilerplate, "line_hash", "left_semi")
    removals = removals.groupBy("key").agg(F.collect_set("number").alias("gone"))

    annotated = select_id_and_text(documents, document_key()).join(
        removals, "key", "left"
    )
    annotated = annotated.select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("gone", F.array()).alias("gone"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "gone"
    )
    return annotated.select(
        "doc_id",
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
        F.sort_array("gone").alias("removed_lines"),
        F.array_join(
            F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
        ).alias("text"),
    )
