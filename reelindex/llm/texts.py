"""Text batches stored as one contiguous UTF-8 buffer, for vectorized word splitting and hashing with NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelindex.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    group_sums,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
)

WORD = r"[^\x20\x09-\x0D]+"
SPACE = 0x20
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``offsets[i] : offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first span index of every sliding window of ``width`` spans within one text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_group_ids(window_counts), ranges(
            self.offsets[:-1], window_counts
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i] : offsets[i + 1]]``.

    The buffer is padded with spaces, so it is safe to read a few bytes past the last text.
    """

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, data: np.ndarray, offsets: np.ndarray) -> "Texts":
        return cls(
            np.concatenate([data, np.full(_LANE_BYTES, SPACE, np.uint8)]), offsets
        )

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls.from_bytes(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lanes(self) -> np.ndarray:
        """A strided view of the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        mask = mask[: self.offsets[-1]]
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, stops, np.searchsorted(starts, self.offsets))

    def word_bytes(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a word, meaning anything but ASCII whitespace."""
        return (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))

    def letter_bytes(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a letter from a to z or to a non-ASCII character."""
        return ((self.data >= ord("a")) & (self.data <= ord("z"))) | (self.data >= 0x80)

    def words(self) -> Spans:
        """Return the spans that match ``WORD``."""
        return self.runs(self.word_bytes())

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, regardless of its length."""
        sizes = spans.stops - spans.starts
        hashes = mix64(
            self.lanes[spans.starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
        ) + sizes.view(np.uint64)
        long_spans = np.flatnonzero(sizes > _LANE_BYTES)
        n_extra_lanes = (sizes[long_spans] - 1) // _LANE_BYTES
        span_idx = np.repeat(long_spans, n_extra_lanes)
        lane_offsets = _LANE_BYTES * ranges(1, n_extra_lanes)
        lanes = (
            self.lanes[spans.starts[span_idx] + lane_offsets]
            & _LANE_MASKS[np.minimum(sizes[span_idx] - lane_offsets, _LANE_BYTES)]
        )
        hashes[long_spans] += group_sums(
            mix64(lanes + lane_offsets.view(np.uint64) * GOLDEN_GAMMA),
            counts_to_offsets(n_extra_lanes),
        )
        return mix64(hashes)

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract byte ranges as an Arrow binary column. The ranges may overlap and be in any order."""
        views = pa.LargeListViewArray.from_arrays(starts, stops - starts, self.data)
        return to_binary_array(
            views.flatten().to_numpy(), counts_to_offsets(stops - starts)
        )

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(
            self.data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A")),
            self.offsets,
        )

    def single_spaced(self) -> "Texts":
        """Normalize whitespace so that each text contains only its words, each followed by exactly one space."""
        ends = self.offsets[1:]
        delimited = Texts(
            np.insert(self.data, ends, SPACE), self.offsets + np.arange(len(self) + 1)
        )
        word_mask = delimited.word_bytes()
        words = delimited.runs(word_mask)
        delimited.data[words.stops] = SPACE
        word_mask[words.stops] = True
        return Texts.from_bytes(
            delimited.data[word_mask],
            counts_to_offsets(words.stops - words.starts + 1)[words.offsets],
        )
