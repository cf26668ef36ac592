"""Exact substring deduplication: use suffix arrays to remove long byte strings that repeat in a corpus.

This implements the exact-substring rule of Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022). The index in ``suffix_index`` finds suffixes with the same fixed-length prefix (``head``). This module extends
those candidate matches byte by byte in both directions to find the windows that are true duplicates.

One index supports two window lengths. *Short* windows have the index's minimum match length and are duplicates if
they occur in another document. *Long* windows are duplicates if they start at any other position, and are found
through the short windows they begin with.

The unit of work is a *piece*: the ``context`` bytes at offset ``start`` in a document. Its first ``n_short`` and
``n_long`` positions start the windows that selected the same suffix, which begins ``lead`` bytes into the context.
Equal windows have their suffix at the same offset, so pieces are aligned on their suffixes for comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.llm.arrays import (
    to_binary_array,
    is_member,
    is_duplicated,
    counts_to_offsets,
    counts_to_group_ids,
)
from reelindex.llm.corpus import select_id_and_text, store, total_text_bytes
from reelindex.llm.spans import SPANS, MergedSpans, with_spans
from reelindex.llm.suffix_index import Sampling, SuffixIndex, sampled_suffixes
from reelindex.llm.tasks import (
    BATCH_BYTES,
    Columns,
    bucket_count,
    map_buckets,
    map_texts,
    slices_by_size,
    text_batches,
    to_batch,
)
from reelindex.llm.texts import Texts
from reelindex.operators.ordering import union_all
from reelindex.runtime import default_settings, resolve_job_dir, ensure_parallelism

MIN_REMOVED = 400
# A group with more pieces than this is considered skewed and is split before it is sent to a task.
MAX_GROUP = 512
TEXT_BYTES_PER_SHARD = 256 * 2**20
_SPLIT_FACTOR = 8
_REPRESENTATIVE_ID = -1
_PIECE_SCHEMA = (
    "doc_id long, start int, lead int, n_short int, n_long int, context binary"
)
_SPAN_SCHEMA = "doc_id long, start int, stop int, is_long boolean"
# Heads and contexts have high cardinality, so Parquet would build each dictionary only to fall back to plain encoding.
# Concurrent writers, one per batch, avoid sorting the suffixes by batch first.
_WRITE_SETTINGS = {
    "parquet.enable.dictionary": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def _extract_pieces(
    documents: DataFrame, matches: DataFrame, sampling: Sampling, min_removed: int
) -> DataFrame:
    """Extract the piece around each matched suffix."""
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = Texts.of(batch["text"])
            text_idx = counts_to_group_ids(
                pc.list_value_length(batch["places"]).to_numpy()
            )
            anchor, first, last = (
                field.to_numpy() for field in batch["places"].flatten().flatten()
            )
            doc_ids, starts = (
                batch["doc_id"].to_numpy()[text_idx],
                texts.offsets[text_idx] + first,
            )
            n_short, remaining_bytes = (
                last - first + 1,
                texts.offsets[text_idx + 1] - starts,
            )
            n_long = np.clip(remaining_bytes - min_removed + 1, 0, n_short)
            sizes = np.maximum(
                n_short - 1 + sampling.min_match,
                (n_long - 1 + min_removed) * (n_long > 0),
            )
            # If different texts share an id, a match location may be out of bounds for some of them.
            in_bounds = np.flatnonzero(sizes <= remaining_bytes)
            for chunk in (
                in_bounds[chunk_slice]
                for chunk_slice in slices_by_size(sizes[in_bounds], BATCH_BYTES)
            ):
                columns = [
                    column[chunk]
                    for column in (doc_ids, first, anchor - first, n_short, n_long)
                ]
                yield to_batch(
                    [
                        *columns,
                        texts.slices(starts[chunk], starts[chunk] + sizes[chunk]),
                    ],
                    schema,
                )

    locations = F.sort_array(
        F.collect_set(F.struct("anchor", "first_window", "last_window"))
    ).alias("places")
    return store(
        documents.join(matches.groupBy("doc_id").agg(locations), "doc_id").mapInArrow(
            extract_pieces, _PIECE_SCHEMA
        )
    )


def _window_length(sampling: Sampling, min_removed: int) -> Column:
    """Return a piece's window length, using the short length if it has both kinds of window."""
    return F.when(F.col("n_short") > 0, sampling.min_match).otherwise(min_removed)


def _group_key(cell_width: int, sampling: Sampling, min_removed: int) -> Column:
    """Build a grouping key by hashing the bytes common to every window in a piece's cell.

    Pieces with an equal window get the same key. A cell is a range of ``cell_width`` lead offsets, and each piece
    lies within one cell. Narrower cells hash more bytes, from just the head up to the whole window.
    """
    min_lead = F.col("lead") - F.col("lead") % cell_width
    window_length = _window_length(sampling, min_removed)
    max_lead = F.least(min_lead + cell_width - 1, F.lit(sampling.max_lead))
    return F.xxhash64(
        min_lead,
        F.substring(
            "context", F.col("lead") - min_lead + 1, window_length - max_lead + min_lead
        ),
    )


def _split_pieces(
    pieces: DataFrame, cell_width: int, sampling: Sampling, min_removed: int
) -> DataFrame:
    """Split pieces so that each has a single window length and lies within one cell of ``cell_width`` lead offsets."""
    by_length = pieces.select(
        "*", F.posexplode(F.array("n_short", "n_long")).alias("kind", "windows")
    )
    is_long = F.col("kind") == 1
    last_lead = F.col("lead") - F.col("windows") + 1
    cell = F.explode(
        F.sequence(last_lead - last_lead % cell_width, "lead", F.lit(cell_width))
    )
    by_cell = by_length.where(F.col("windows") > 0).withColumn("cell", cell)
    lead = F.least("lead", F.col("cell") + cell_width - 1)
    offset = F.col("lead") - lead
    n_windows = lead - F.greatest(last_lead, "cell") + 1
    window_length = F.when(is_long, min_removed).otherwise(sampling.min_match)
    window_counts = [
        F.when(is_kind, n_windows).otherwise(0) for is_kind in (~is_long, is_long)
    ]
    context = F.substring("context", offset + 1, n_windows - 1 + window_length)
    return by_cell.select(
        "doc_id", F.col("start") + offset, lead, *window_counts, context
    ).toDF(*pieces.columns)


def _are_duplicates() -> Column:
    """Build an aggregate that checks whether a group's shared windows are duplicates. Assumes one window length."""
    has_representative = F.count("doc_id") < F.count("*")
    return (F.count("*") > 1) & (
        (F.max("n_long") > 0)
        | has_representative
        | (F.min("doc_id") != F.max("doc_id"))
    )


def _resolve_duplicate_pieces(skewed_pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical pieces, returning the spans of the duplicates and the remaining pieces.

    The remaining pieces are the unique ones plus one representative with a null id for each set of duplicates.
    The join key includes ``doc_id`` to avoid skew, since any number of documents may contain the same bytes.
    """
    dedup_columns = ["lead", "n_short", "n_long", "context"]
    content_hash = F.xxhash64(*dedup_columns).alias("content")
    stop = (F.col("start") + F.length("context")).alias("stop")
    distinct_pieces = store(
        skewed_pieces.groupBy(content_hash, *dedup_columns).agg(
            F.when(~_are_duplicates(), F.min("doc_id")).alias("doc_id")
        )
    )
    locations = store(
        skewed_pieces.select(
            "doc_id",
            "start",
            stop,
            (F.col("n_long") > 0).alias("is_long"),
            content_hash,
        )
    )
    unique_pieces = distinct_pieces.dropna(subset="doc_id")
    representatives = distinct_pieces.where(F.isnull("doc_id"))
    spans = locations.join(
        unique_pieces.select("doc_id", "content"), ["doc_id", "content"], "left_anti"
    ).drop("content")
    remaining = [
        locations.join(unique_pieces, ["doc_id", "content"]),
        representatives.withColumn("start", F.lit(0)),
    ]
    return spans, union_all(
        pieces.select(*skewed_pieces.columns) for pieces in remaining
    )


def _reduce_skewed_groups(
    pieces: DataFrame, sampling: Sampling, min_removed: int, max_group: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign pieces to a ``group`` of bounded size, and return them with the spans resolved in the process.

    Within a skewed group, identical pieces are marked as full duplicates and replaced by one representative. The
    remaining pieces are split into narrower cells, whose keys hash more bytes and are more selective. At one window
    per cell, all pieces in a skewed group are identical.
    """
    grouped_pieces, resolved_spans = [], []
    cell_width = _SPLIT_FACTOR ** math.ceil(
        math.log(sampling.max_lead + 1.5, _SPLIT_FACTOR)
    )
    while cell_width:
        keyed_pieces = pieces.withColumn(
            "group", _group_key(cell_width, sampling, min_removed)
        )
        group_stats = keyed_pieces.groupBy("group").agg(
            F.count("*").alias("size"), _are_duplicates().alias("may_count")
        )
        skewed_groups = store(group_stats.where(F.col("size") > max_group))
        grouped_pieces.append(keyed_pieces.join(skewed_groups, "group", "left_anti"))
        if skewed_groups.where("may_count").isEmpty():
            break
        skewed_pieces = keyed_pieces.join(
            skewed_groups.where("may_count"), "group", "left_semi"
        ).drop("group")
        spans, remaining = _resolve_duplicate_pieces(
            _split_pieces(store(skewed_pieces), cell_width, sampling, min_removed)
        )
        resolved_spans.append(spans)
        cell_width //= _SPLIT_FACTOR
        pieces = _split_pieces(
            store(remaining), max(cell_width, 1), sampling, min_removed
        )
    return union_all(grouped_pieces), resolved_spans


class _SortedStrings:
    """Lexicographic ranks and the longest common prefix (LCP) array of equal-length byte strings."""

    def __init__(self, strings: np.ndarray):
        order = np.argsort(
            np.ascontiguousarray(strings).view(f"V{strings.shape[1]}").ravel()
        )
        sorted_strings = strings[order]
        mismatches = sorted_strings[1:] != sorted_strings[:-1]
        self._common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
        )
        self._rank = np.argsort(order)

    def classes(self, indices: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return equivalence class ids for the strings at ``indices``, based on their first ``prefix_length`` bytes."""
        return counts_to_offsets(self._common < prefix_length)[self._rank[indices]]

    def reach(self) -> np.ndarray:
        """Return the length of the longest prefix that each string shares with any other."""
        padded_lcp = np.pad(self._common, 1)
        return np.maximum(padded_lcp[:-1], padded_lcp[1:])[self._rank]


def _occurs_in_multiple_documents(
    class_ids: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the elements whose class occurs in more than one document."""
    order = np.argsort(class_ids)
    sorted_classes = class_ids[order]
    sorted_docs = doc_ids[order]
    return is_member(
        class_ids,
        sorted_classes[1:][
            (sorted_classes[1:] == sorted_classes[:-1])
            & (sorted_docs[1:] != sorted_docs[:-1])
        ],
    )


def _extend_matches(bucket: pa.Table, sampling: Sampling, min_removed: int) -> Columns:
    """Return the spans covered by each piece's duplicate windows. Windows of one length overlap into a single span.

    Identical pieces are marked as full duplicates and replaced by one representative. The remaining pieces are only
    compared window by window if they share enough bytes with other pieces before and after their suffix.
    """
    context_column = bucket["context"].combine_chunks()
    lead = bucket["lead"].to_numpy()
    contexts = Texts.of(context_column)
    context_codes = (
        context_column.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    doc_ids = bucket["doc_id"].combine_chunks()
    anchor = bucket["start"].to_numpy() + lead
    doc_codes = (
        doc_ids.dictionary_encode().indices.fill_null(_REPRESENTATIVE_ID).to_numpy()
    )
    # These strings extend past the piece in both directions. None of its windows cover those bytes, so this is safe.
    strings = sliding_window_view(np.pad(contexts.data, min_removed), min_removed)
    suffix_starts = contexts.offsets[:-1] + lead

    def sort_contexts(pieces: np.ndarray) -> tuple[_SortedStrings, _SortedStrings]:
        reversed_left = strings[suffix_starts[pieces], : -sampling.max_lead - 2 : -1]
        return _SortedStrings(reversed_left), _SortedStrings(
            strings[suffix_starts[pieces] + min_removed]
        )

    def find_spans(
        window_length: int, window_counts: np.ndarray, is_long: bool
    ) -> np.ndarray:
        def flag_duplicates(class_ids: np.ndarray, pieces: np.ndarray) -> np.ndarray:
            return (
                is_duplicated(class_ids)
                if is_long
                else _occurs_in_multiple_documents(class_ids, piece_docs[pieces])
            )

        max_match_lead = np.full(len(lead), -1)
        min_match_lead = np.full(len(lead), sampling.max_lead)
        pieces, piece_docs, last_lead = (
            np.flatnonzero(window_counts),
            doc_codes.copy(),
            lead - window_counts + 1,
        )
        dedup_keys = (context_codes * (sampling.max_lead + 1) + lead) * (
            sampling.max_lead + 1
        ) + last_lead
        duplicate_mask = flag_duplicates(dedup_keys[pieces], pieces)
        duplicates = pieces[duplicate_mask]
        (
            max_match_lead[duplicates],
            min_match_lead[duplicates],
            piece_docs[duplicates],
        ) = (lead[duplicates], last_lead[duplicates], _REPRESENTATIVE_ID)

        pieces = np.concatenate(
            [
                pieces[~duplicate_mask],
                duplicates[np.unique(dedup_keys[duplicates], return_index=True)[1]],
            ]
        )
        pieces = pieces[
            sum(side.reach() for side in sort_contexts(pieces)) >= window_length
        ]
        (left, right), min_leads, max_leads = (
            sort_contexts(pieces),
            last_lead[pieces],
            lead[pieces],
        )
        for depth in range(sampling.max_lead + 1):
            active = np.flatnonzero((min_leads <= depth) & (depth <= max_leads))
            window_keys = left.classes(active, depth) * len(pieces) + right.classes(
                active, window_length - depth
            )
            matched = pieces[active[flag_duplicates(window_keys, pieces[active])]]
            max_match_lead[matched], min_match_lead[matched] = max_match_lead[
                matched
            ].clip(min=depth), min_match_lead[matched].clip(max=depth)
        columns = [
            np.arange(len(lead)),
            anchor - max_match_lead,
            anchor - min_match_lead + window_length,
            np.full(len(lead), is_long),
        ]
        return np.stack(columns)[:, max_match_lead >= 0]

    short_spans = find_spans(
        sampling.min_match, bucket["n_short"].to_numpy(), is_long=False
    )
    long_spans = find_spans(min_removed, bucket["n_long"].to_numpy(), is_long=True)
    piece_idx, starts, stops, is_long = np.ascontiguousarray(
        np.hstack([short_spans, long_spans])
    )
    return [doc_ids.take(piece_idx), starts, stops, is_long > 0]


def remove_matches(
    documents: DataFrame,
    matches: DataFrame,
    sampling: Sampling,
    min_removed: int = MIN_REMOVED,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """Remove duplicate substrings like ``remove_repeats``, using precomputed matches.

    ``matches`` must contain everything that ``SuffixIndex.add`` returned for the batches of ``documents``.
    """
    if min_removed < sampling.min_match:
        raise ValueError(f"the index finds no match under {sampling.min_match} bytes")

    def extend_matches(bucket: pa.Table) -> Columns:
        return _extend_matches(bucket, sampling, min_removed)

    def remove_spans(texts: Texts, batch: pa.RecordBatch) -> Columns:
        repeats = MergedSpans(batch["repeats"], texts.offsets)
        sizes = np.diff(texts.offsets)
        deduplicated = to_binary_array(
            texts.data[: texts.offsets[-1]][~repeats.removed],
            counts_to_offsets(sizes - repeats.counts),
        )
        return [
            sizes,
            repeats.counts,
            repeats.spans,
            deduplicated,
            MergedSpans(batch["shared"], texts.offsets).counts,
        ]

    documents = select_id_and_text(documents)
    is_long = F.col("is_long")
    context_bytes = F.sum(F.col("last_window") - F.col("first_window") + min_removed)
    n_buckets = bucket_count(
        documents.sparkSession, matches.agg(context_bytes).first()[0] or 0
    )
    grouped_pieces, resolved_spans = _reduce_skewed_groups(
        _extract_pieces(documents, matches, sampling, min_removed),
        sampling,
        min_removed,
        max_group,
    )
    bucketed_pieces = grouped_pieces.withColumn(
        "bucket", F.pmod("group", F.lit(n_buckets)).cast("int")
    ).drop("group")
    spans = union_all(
        [
            store(
                map_buckets(bucketed_pieces, n_buckets, extend_matches, _SPAN_SCHEMA)
            ),
            *resolved_spans,
        ]
    )
    output_ddl = (
        f"n_bytes long, n_removed long, spans {SPANS}, kept binary, n_shared_bytes long"
    )
    documents_with_spans = with_spans(
        documents, spans, repeats=is_long, shared=~is_long
    )
    return map_texts(documents_with_spans, remove_spans, output_ddl, keep=["doc_id"])


def remove_repeats(
    documents: DataFrame,
    sampling: Sampling | None = None,
    min_removed: int = MIN_REMOVED,
    batches: int = 4,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """Remove every occurrence of long duplicate substrings from the documents.

    Returns one row per input row: doc_id, n_bytes, n_removed, the removed ``spans`` (start, stop), ``kept`` and
    n_shared_bytes.

    Texts are processed as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_removed`` bytes that also
    starts at another position in any document, including its own. All occurrences are removed, so no tie-breaking is
    needed. A span boundary can split a character, which is why ``kept`` is binary. ``n_shared_bytes`` counts the
    bytes, removed or not, in substrings of ``sampling.min_match`` bytes that also occur in a document with a
    different id. The documents are added to a new index in ``batches`` batches; this number doesn't affect the result.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows count as ordinary duplicates. If
    different texts share an id, spans found in any of them are removed from all of them. Rows with a null id are
    neither indexed nor changed. Empty input gives an empty result. Other columns are ignored, whatever their names.
    """
    spark = documents.sparkSession
    documents = select_id_and_text(documents)
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_text_bytes(documents) / TEXT_BYTES_PER_SHARD),
    )
    n_shards = min(
        n_shards, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    index = SuffixIndex(spark, resolve_job_dir(spark, None), n_shards, sampling)
    batch_column = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    with default_settings(spark, _WRITE_SETTINGS):
        suffixes = store(
            sampled_suffixes(ensure_parallelism(documents), index.sampling).withColumn(
                "batch", batch_column
            ),
            ["batch"],
        )
        matches = [
            index.add_suffixes(suffixes.where(F.col("batch") == batch_id))
            for batch_id in range(batches)
        ]
        return remove_matches(
            documents, union_all(matches), index.sampling, min_removed, max_group
        )
