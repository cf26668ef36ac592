"""Helpers for removing spans from texts, the last step of the passage deduplication operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.llm.arrays import (
    to_list_array,
    span_coverage_mask,
    group_sums,
    merge_spans,
    counts_to_group_ids,
)
from reelindex.llm.corpus import store
from reelindex.runtime import ensure_parallelism

SPANS = "array<struct<start: long, stop: long>>"


def with_spans(
    documents: DataFrame, spans: DataFrame, **span_filters: Column
) -> DataFrame:
    """Join ``spans`` (doc_id, start, stop) to each document as an array, whose size is bounded by document length.

    If ``span_filters`` are given, add one column per keyword instead, holding the spans that match its condition.
    """
    span = F.struct("start", "stop")
    conditions = span_filters or {"spans": F.lit(True)}
    aggregations = [
        F.collect_set(F.when(condition, span)).alias(name)
        for name, condition in conditions.items()
    ]
    return ensure_parallelism(documents).join(
        store(spans.dropna().groupBy("doc_id").agg(*aggregations)), "doc_id", "left"
    )


class MergedSpans:
    """The spans of a batch of texts, merged into maximal runs. Units are bytes or words, matching ``offsets``.

    removed: boolean mask of the units in the batch that are covered by a span
    counts: number of units removed from each text
    spans: merged spans of each text, as an Arrow column
    """

    def __init__(self, span_lists: pa.Array, offsets: np.ndarray):
        text_idx, flat_spans = (
            counts_to_group_ids(
                pc.list_value_length(span_lists).fill_null(0).to_numpy()
            ),
            span_lists.flatten(),
        )
        # Pad each text by one unit so that spans cannot merge across texts.
        padded_offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)[text_idx]
        bounds = [
            padded_offsets[text_idx]
            + np.minimum(flat_spans.field(name).to_numpy(), lengths)
            for name in ("start", "stop")
        ]
        starts, stops = merge_spans(*bounds)

        run_offsets = np.searchsorted(starts, padded_offsets)
        text_idx = counts_to_group_ids(np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [starts - padded_offsets[text_idx], stops - padded_offsets[text_idx]],
            ["start", "stop"],
        )
        self.removed = span_coverage_mask(
            starts - text_idx, stops - text_idx, offsets[-1]
        )
        self.counts = group_sums(stops - starts, run_offsets)
        self.spans = to_list_array(runs, run_offsets)
