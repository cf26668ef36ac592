"""Remove word sequences that already occur in an earlier document, using super-k-mer partitioning.

A *window* is k consecutive words. Its *minimiser* is the smallest hash of the shorter word sequences in it, so equal
windows have equal minimisers, and adjacent windows usually share one. A run of windows with the same minimiser, a
super-k-mer, is shuffled to that minimiser's bucket as one string. This shuffles about three times the text size,
versus k times for individual windows. Each bucket sorts its windows and compares their bytes. The approach comes from
k-mer counting; see Deorowicz et al., "KMC 2: Fast and Resource-Frugal k-mer Counting" (2015).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.arrays import (
    to_binary_array,
    to_list_array,
    is_member,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    run_offsets,
    window_hashes,
    window_minima,
)
from reelindex.llm.corpus import select_id_and_text, total_text_bytes
from reelindex.llm.spans import SPANS, MergedSpans, with_spans
from reelindex.llm.tasks import (
    Columns,
    bucket_count,
    map_buckets,
    map_texts,
    unpack_bucket_column,
)
from reelindex.llm.texts import Spans, Texts
from reelindex.runtime import ensure_parallelism

MINIMISER_WORDS = 4
# A minimiser with about this many super-k-mers is a hot key: its windows are partitioned individually to avoid skew.
HOT_SUPER_KMERS = 1024
# Caps the broadcast at 8 MB. Any minimiser beyond the cap accounts for under a millionth of the load.
MAX_HOT_MINIMISERS = 2**20
_PROBES_PER_HOT_MINIMISER = 8
_BATCH_BYTES = 3 * 2**20
_PAYLOAD_SCHEMA = (
    "bucket int, doc_ids array<long>, starts array<int>, windows array<int>, settled array<boolean>, "
    "size long, words binary"
)


@dataclass(frozen=True)
class _Words:
    """Single-spaced texts with their word spans and hashes. A window is identified by the index of its first word."""

    texts: Texts
    spans: Spans
    hashes: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: Texts, width: int) -> "_Words":
        spans = texts.words()
        return cls(texts, spans, texts.hashes(spans), width)

    def minimisers(self) -> np.ndarray:
        size = min(MINIMISER_WORDS, self.width)
        return window_minima(window_hashes(self.hashes, size), self.width - size + 1)

    def strings(
        self, window_starts: np.ndarray, window_counts: np.ndarray | int = 1
    ) -> pa.Array:
        """Return the bytes of each run of windows, including the trailing space."""
        return self.texts.slices(
            self.spans.starts[window_starts],
            self.spans.stops[window_starts + window_counts + self.width - 2] + 1,
        )

    def are_later_copies(
        self, window_starts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the given windows that duplicate another given window with a smaller document id."""
        hashes = window_hashes(self.hashes, self.width)[window_starts]
        is_duplicate = np.zeros(len(window_starts), bool)
        pending = np.argsort(hashes)
        # Handle hash collisions: windows whose bytes differ from the earliest in their hash group get another pass.
        while len(pending):
            sizes = np.diff(run_offsets(hashes[pending]))
            pending = pending[np.repeat(sizes > 1, sizes)]
            sizes = sizes[sizes > 1]
            group_ids = counts_to_group_ids(sizes)
            pending_doc_ids = doc_ids[pending]
            earliest = np.empty(len(sizes), np.int64)
            has_min_id = (
                pending_doc_ids
                == np.minimum.reduceat(pending_doc_ids, counts_to_offsets(sizes)[:-1])[
                    group_ids
                ]
            )
            earliest[group_ids[has_min_id]] = np.flatnonzero(has_min_id)
            strings = self.strings(window_starts[pending])
            is_match = pc.equal(strings, strings.take(earliest[group_ids])).to_numpy(
                zero_copy_only=False
            )
            is_duplicate[pending[is_match & ~has_min_id]] = True
            pending = pending[~is_match]
        return is_duplicate


def _find_hot_minimisers(
    documents: DataFrame, width: int, hot_key_threshold: int
) -> np.ndarray:
    """Return the minimisers that would overload a bucket, sorted. They affect only partitioning, never the result."""
    sample_interval = max(1, hot_key_threshold // _PROBES_PER_HOT_MINIMISER)

    def sample_minimisers(texts: Texts, _: pa.RecordBatch) -> Columns:
        minimisers = _Words.of(texts, width).minimisers()
        run_starts = run_offsets(minimisers)[:-1]
        sampled = minimisers[run_starts][
            mix64(minimisers[run_starts] + run_starts.view(np.uint64)) % sample_interval
            == 0
        ]
        return np.unique(sampled.view(np.int64), return_counts=True)

    grouped_samples = map_texts(
        documents, sample_minimisers, "minimiser long, probes long"
    ).groupBy("minimiser")
    hot_keys_df = grouped_samples.agg(
        (F.sum("probes") * sample_interval).alias("load")
    ).filter(F.col("load") >= hot_key_threshold)
    top_keys = (
        hot_keys_df.orderBy(F.desc("load"))
        .limit(MAX_HOT_MINIMISERS)
        .select("minimiser")
        .toArrow()
    )
    return np.sort(top_keys["minimiser"].to_numpy().view(np.uint64))


def _pack_super_kmers(
    words: _Words, doc_ids: np.ndarray, hot_minimisers: np.ndarray, n_buckets: int
) -> Columns:
    """Pack a batch's super-k-mers into one row per bucket, with their words concatenated and compressed.

    Windows with a hot minimiser are deduplicated map-side, so only the batch's earliest copy needs its text shuffled.
    Later copies are marked ``settled`` and sent to an arbitrary bucket without their words.
    """
    text_idx, window_starts = words.spans.windows(words.width)
    partition_keys = words.minimisers()[window_starts]
    hot_idx = np.flatnonzero(is_member(partition_keys, hot_minimisers))
    is_local_dup = np.zeros(len(window_starts), bool)
    is_local_dup[hot_idx] = words.are_later_copies(
        window_starts[hot_idx], doc_ids[text_idx[hot_idx]]
    )
    partition_keys[hot_idx] = window_hashes(words.hashes, words.width)[
        window_starts[hot_idx]
    ]
    partition_keys[is_local_dup] = doc_ids[text_idx[is_local_dup]].view(np.uint64)

    runs = run_offsets(text_idx, partition_keys, is_local_dup)
    bucket_ids = mix64(partition_keys[runs[:-1]]) % n_buckets
    order = np.argsort(bucket_ids, kind="stable")
    run_starts = runs[:-1][order]
    window_counts = np.diff(runs)[order]
    offsets = run_offsets(bucket_ids[order])
    text_idx = text_idx[run_starts]
    window_starts = window_starts[run_starts]
    is_local_dup = is_local_dup[run_starts]

    packed = Texts.of(
        words.strings(window_starts[~is_local_dup], window_counts[~is_local_dup])
    )
    byte_offsets = packed.offsets[counts_to_offsets(~is_local_dup)[offsets]]
    codec = pa.Codec("zstd")
    compressed = [
        codec.compress(packed.data[start:stop], asbytes=True)
        for start, stop in pairwise(byte_offsets)
    ]
    columns = (
        doc_ids[text_idx],
        window_starts - words.spans.offsets[text_idx],
        window_counts,
        is_local_dup,
    )
    list_columns = [to_list_array(column, offsets) for column in columns]
    return [
        bucket_ids[order[offsets[:-1]]],
        *list_columns,
        np.diff(byte_offsets),
        compressed,
    ]


def _find_duplicate_spans(bucket: pa.Table, width: int) -> Columns:
    """Return word spans (doc_id, start, stop) for runs of a bucket's windows that also occur in an earlier document."""
    codec = pa.Codec("zstd")
    chunks = zip(bucket["words"].to_pylist(), bucket["size"].to_pylist(), strict=True)
    data = np.frombuffer(
        b"".join(codec.decompress(chunk, size) for chunk, size in chunks), np.uint8
    )
    words = _Words.of(Texts.from_bytes(data, np.array([0, len(data)])), width)
    doc_ids, starts, window_counts, is_local_dup = (
        unpack_bucket_column(bucket, name)
        for name in ("doc_ids", "starts", "windows", "settled")
    )

    candidate_counts = np.where(is_local_dup, 0, window_counts)
    word_offsets = counts_to_offsets(
        np.where(is_local_dup, 0, window_counts + width - 1)
    )[:-1]
    super_kmer_idx = counts_to_group_ids(candidate_counts)
    window_starts = ranges(word_offsets, candidate_counts)
    is_duplicate = words.are_later_copies(window_starts, doc_ids[super_kmer_idx])
    runs = run_offsets(super_kmer_idx, is_duplicate)
    run_starts = runs[:-1][is_duplicate[runs[:-1]]]
    run_lengths = np.diff(runs)[is_duplicate[runs[:-1]]]
    super_kmer_idx = super_kmer_idx[run_starts]

    span_starts = np.concatenate(
        [
            starts[super_kmer_idx]
            + window_starts[run_starts]
            - word_offsets[super_kmer_idx],
            starts[is_local_dup],
        ]
    )
    span_stops = (
        span_starts
        + np.concatenate([run_lengths, window_counts[is_local_dup]])
        + width
        - 1
    )
    return [
        np.concatenate([doc_ids[super_kmer_idx], doc_ids[is_local_dup]]),
        span_starts,
        span_stops,
    ]


def _cut_words(texts: Texts, batch: pa.RecordBatch) -> Columns:
    texts = texts.single_spaced()
    words = texts.words()
    merged = MergedSpans(batch["spans"], words.offsets)
    word_sizes = words.stops - words.starts + 1
    retained_bytes = texts.data[: texts.offsets[-1]][
        np.repeat(~merged.removed, word_sizes)
    ]
    retained_texts = to_binary_array(
        retained_bytes, counts_to_offsets(word_sizes * ~merged.removed)[words.offsets]
    )
    return [
        words.counts,
        merged.counts,
        merged.spans,
        pc.ascii_rtrim(retained_texts.cast(pa.string()), " "),
    ]


def remove_duplicate_passages(
    documents: DataFrame, width: int = 13, hot_key_threshold: int = HOT_SUPER_KMERS
) -> DataFrame:
    """Deduplicate passages across documents, keeping the copy in the document with the smallest id.

    Returns, per input row: doc_id, n_words, n_removed, the removed word ``spans`` (start, stop) and the remaining
    ``text``. Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window of
    ``width`` words that also occurs in a document with a smaller id. Remaining words are joined by single spaces.

    Null or blank text has no words and becomes an empty string. Long texts are not truncated. Repeats within one id,
    including duplicate rows, are ties and are kept. If different texts share an id, spans found in any of them are
    removed from all of them. Rows with a null id are excluded from matching. Empty input produces an empty result.
    Other columns are ignored, regardless of name.
    """
    if width < 1:
        raise ValueError("width must be positive")
    spark = documents.sparkSession
    documents = select_id_and_text(documents)
    valid_df = ensure_parallelism(documents.dropna(subset="doc_id"))
    windows_per_run = (width - min(MINIMISER_WORDS, width) + 2) / 2
    n_buckets = bucket_count(
        spark, total_text_bytes(documents) * (1 + (width - 1) / windows_per_run)
    )
    hot_minimisers = spark.sparkContext.broadcast(
        _find_hot_minimisers(valid_df, width, hot_key_threshold)
    )

    def pack_super_kmers(texts: Texts, batch: pa.RecordBatch) -> Columns:
        return _pack_super_kmers(
            _Words.of(texts.single_spaced(), width),
            batch["doc_id"].to_numpy(),
            hot_minimisers.value,
            n_buckets,
        )

    def find_duplicate_spans(bucket: pa.Table) -> Columns:
        return _find_duplicate_spans(bucket, width)

    payloads_df = map_texts(
        valid_df, pack_super_kmers, _PAYLOAD_SCHEMA, batch_bytes=_BATCH_BYTES
    )
    spans = map_buckets(
        payloads_df, n_buckets, find_duplicate_spans, "doc_id long, start int, stop int"
    )
    output_schema = f"n_words long, n_removed long, spans {SPANS}, text string"
    return map_texts(
        with_spans(documents, spans), _cut_words, output_schema, keep=["doc_id"]
    )
