"""Detect and mask personal data (PII) with validated regex patterns and a trained span tagger.

The patterns have high precision but limited recall. The tagger adds email addresses written with "[at]", phone numbers
without a country code, card numbers with a wrong digit, IPv6 addresses and access keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm import surrogates
from reelindex.llm.arrays import (
    to_binary_array,
    to_list_array,
    span_coverage_mask,
    group_sums,
    counts_to_offsets,
    counts_to_group_ids,
)
from reelindex.llm.corpus import select_id_and_text
from reelindex.llm.span_tagger import DEFAULT_TRAINING, SpanTagger, to_single_byte_texts
from reelindex.llm.tasks import Columns, map_texts
from reelindex.llm.texts import Texts
from reelindex.llm.training import TrainingConfig, sample_documents
from reelindex.runtime import ensure_parallelism

SPANS = "array<struct<kind: string, start: long, stop: long, by_pattern: boolean>>"
_BATCH_BYTES = 600_000
# Sentinel byte that never occurs in the output of ``to_single_byte_texts``.
_MARKER_BYTE = b"\x80"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Luhn checksum lookup table, applied to every second digit from the right.
_LUHN_DOUBLES = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


def _extract_digits(matches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the digits in all matches, and each match's offset into it."""
    texts = Texts.of(matches)
    positions = np.flatnonzero((texts.data >= ord("0")) & (texts.data <= ord("9")))
    return texts.data[positions] - ord("0"), np.searchsorted(positions, texts.offsets)


def _is_ipv4_address(matches: pa.Array) -> np.ndarray:
    return np.array(
        pc.match_substring_regex(matches, rf"^({_OCTET}\.){{3}}{_OCTET}$"), bool
    )


def _is_card_number(matches: pa.Array) -> np.ndarray:
    digits, offsets = _extract_digits(matches)
    counts = np.diff(offsets)
    is_doubled = (
        offsets[1:][counts_to_group_ids(counts)] - np.arange(len(digits))
    ) % 2 == 0
    checksums = group_sums(np.where(is_doubled, _LUHN_DOUBLES[digits], digits), offsets)
    return (counts >= 13) & (counts <= 19) & (checksums % 10 == 0)


def _is_phone_number(matches: pa.Array) -> np.ndarray:
    counts = np.diff(_extract_digits(matches)[1])
    return (counts >= 9) & (counts <= 15)


@dataclass(frozen=True)
class Pattern:
    """A regex matcher for leftmost, non-overlapping matches. Matches that fail validation are dropped, not retried.

    Every match contains a character in the range ``needs[0]`` to ``needs[-1]``, which serves as a cheap prefilter.
    """

    expression: str
    needs: str
    is_valid: Callable[[pa.Array], np.ndarray] | None = None

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of matches in a batch from ``to_single_byte_texts``.

        The regex engine does not backtrack, so pathological input cannot slow it down.
        """
        required_positions = np.flatnonzero(
            (texts.data >= ord(self.needs[0])) & (texts.data <= ord(self.needs[-1]))
        )
        candidate_ids = np.flatnonzero(
            np.diff(np.searchsorted(required_positions, texts.offsets))
        )
        candidates = to_binary_array(texts.data, texts.offsets).take(candidate_ids)
        delimited = Texts.of(
            pc.replace_substring_regex(
                candidates, self.expression, _MARKER_BYTE + rb"\0" + _MARKER_BYTE
            )
        )
        markers = np.flatnonzero(delimited.data == ord(_MARKER_BYTE))
        skipped_bytes = (
            texts.offsets[candidate_ids]
            - counts_to_offsets(np.diff(texts.offsets)[candidate_ids])[:-1]
        )
        bounds = (
            markers
            - np.arange(len(markers))
            + skipped_bytes[
                np.searchsorted(delimited.offsets, markers, side="right") - 1
            ]
        )
        starts, stops = bounds.reshape(-1, 2).T.copy()
        valid = (
            self.is_valid(texts.slices(starts, stops))
            if self.is_valid and len(starts)
            else slice(None)
        )
        return starts[valid], stops[valid]


PATTERNS = {
    "email": Pattern(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@"),
    "ip": Pattern(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "0-9", _is_ipv4_address),
    "card": Pattern(r"[0-9]([\x20-]?[0-9])+", "0-9", _is_card_number),
    "phone": Pattern(r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number),
}
KINDS = (*PATTERNS, "key")


@dataclass(frozen=True)
class _Found:
    """Detected spans, sorted by text, kind and start. Offsets are in characters from the start of the batch."""

    names: tuple[str, ...]
    text: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    by_pattern: np.ndarray

    @classmethod
    def of(cls, texts: Texts, tagger: SpanTagger | None) -> "_Found":
        matches = [pattern.find(texts) for pattern in PATTERNS.values()]
        names = tuple(dict.fromkeys([*PATTERNS, *(tagger.kinds if tagger else ())]))
        kinds, (starts, stops) = counts_to_group_ids(
            [len(starts) for starts, _ in matches]
        ), np.hstack(matches)
        n_regex_matches = len(kinds)
        if tagger:
            pred_kinds, pred_starts, pred_stops = tagger.find(texts)
            n_started = np.sort(starts).searchsorted(pred_stops)
            n_ended = np.sort(stops).searchsorted(pred_starts, "right")
            predictions = np.stack(
                [
                    np.array(list(map(names.index, tagger.kinds)))[pred_kinds],
                    pred_starts,
                    pred_stops,
                ]
            )
            kinds, starts, stops = np.hstack(
                [np.stack([kinds, starts, stops]), predictions[:, n_started == n_ended]]
            )
        text_ids = np.searchsorted(texts.offsets, starts, side="right") - 1
        order = np.lexsort([starts, kinds, text_ids])
        return cls(
            names,
            text_ids[order],
            kinds[order],
            starts[order],
            stops[order],
            order < n_regex_matches,
        )

    def column(self, texts: Texts) -> pa.Array:
        bounds = [
            positions - texts.offsets[self.text]
            for positions in (self.starts, self.stops)
        ]
        fields = [pa.array(self.names).take(self.kinds), *bounds, self.by_pattern]
        spans = pa.StructArray.from_arrays(
            fields, ["kind", "start", "stop", "by_pattern"]
        )
        return to_list_array(
            spans, np.searchsorted(self.text, np.arange(len(texts) + 1))
        )

    def masked(self, original: Texts) -> pa.Array:
        """Replace each span in the UTF-8 texts with ``<KIND>``. Overlapping spans merge and use the first span's kind."""
        data = original.data[: original.offsets[-1]]
        order = np.lexsort([self.kinds, self.starts])
        byte_offsets = np.flatnonzero(original.data & 0xC0 != 0x80)
        starts = byte_offsets[self.starts[order]]
        max_stops = np.maximum.accumulate(byte_offsets[self.stops[order]])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] >= max_stops[:-1]
        first_spans = order[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]]
        stops = max_stops[is_boundary[1:]]

        masks = Texts.of(
            pa.array([f"<{name.upper()}>" for name in self.names]).take(
                self.kinds[first_spans]
            )
        )
        sizes = np.diff(masks.offsets)
        unmasked = data[~span_coverage_mask(starts, stops, len(data))]
        insert_positions = starts - counts_to_offsets(stops - starts)[:-1]
        offset_shifts = counts_to_offsets(sizes - (stops - starts))[
            np.searchsorted(starts, original.offsets)
        ]
        return to_binary_array(
            np.insert(
                unmasked, np.repeat(insert_positions, sizes), masks.data[: sizes.sum()]
            ),
            original.offsets + offset_shifts,
        )


def pattern_labels(documents: DataFrame) -> DataFrame:
    """Return each ``text`` with its regex-matched ``spans``, as labels for ``SpanTagger.train``."""

    def label_batch(texts: Texts, _: pa.RecordBatch) -> Columns:
        texts = to_single_byte_texts(texts)
        return [_Found.of(texts, None).column(texts)]

    return map_texts(
        documents.select(F.col("text").cast("string")),
        label_batch,
        f"spans {SPANS}",
        keep=["text"],
    )


def bootstrap_tagger(
    documents: DataFrame, config: TrainingConfig = DEFAULT_TRAINING
) -> SpanTagger:
    """Train a tagger on an unlabelled corpus using weak supervision.

    Training uses at most ``config.max_documents`` texts labelled by the regex patterns, plus synthetic values
    in the same contexts.
    """
    texts = documents.select(F.col("text").cast("string")).dropna()
    labelled = pattern_labels(sample_documents(texts, F.lit(0), config))
    return SpanTagger.train(labelled, KINDS, config, surrogates.invent)


def find_personal_data(
    documents: DataFrame, tagger: SpanTagger | None, mask: bool = False
) -> DataFrame:
    """Return doc_id and ``spans`` per input row and, if ``mask`` is set, ``text`` with spans replaced by ``<KIND>``.

    Each span has a kind, a start and an exclusive stop in code points, and a ``by_pattern`` flag for regex matches.
    All ``PATTERNS`` matches are included, even when different kinds overlap. Tagger spans are included only if they
    overlap no regex match. Spans are sorted by kind, in ``KINDS`` order, then by start.

    Null text has no spans and stays null; empty text stays empty. Long texts are not truncated. Rows are processed
    independently, including duplicates and rows with a null id. Tagging ties are resolved in favour of the outside
    (non-span) label. Empty input gives empty output. Other columns are ignored, regardless of their names.
    """

    def tag_batch(original: Texts, batch: pa.RecordBatch) -> Columns:
        texts = to_single_byte_texts(original)
        detections = _Found.of(texts, tagger)
        masked = (
            [pc.if_else(batch["text"].is_valid(), detections.masked(original), None)]
            if mask
            else []
        )
        return [detections.column(texts), *masked]

    output_schema = f"spans {SPANS}, text binary" if mask else f"spans {SPANS}"
    tagged = map_texts(
        ensure_parallelism(select_id_and_text(documents)),
        tag_batch,
        output_schema,
        keep=["doc_id"],
        batch_bytes=_BATCH_BYTES,
    )
    return tagged.withColumn("text", F.col("text").cast("string")) if mask else tagged
