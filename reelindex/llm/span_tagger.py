"""Tag spans in texts of any length with a character-level LSTM-CRF.

Texts are split into overlapping windows, which the network scores in parallel. Scores are linearly interpolated
across each overlap to down-weight predictions near a window's edge. Viterbi decoding then finds one best path through
the blended scores of the whole text, so spans never conflict and may be longer than a window.

Positions are in code points. Each character is encoded as its first UTF-8 byte, which preserves ASCII characters and
indicates the script of all others.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.folders import Folder
from reelindex.llm import crf
from reelindex.llm.arrays import (
    to_binary_array,
    span_coverage_mask,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
)
from reelindex.llm.char_lstm import CharLstm
from reelindex.llm.tasks import Columns, map_texts
from reelindex.llm.texts import SPACE, Texts
from reelindex.llm.training import (
    TrainingConfig,
    sample_documents,
    example_sampling_keys,
    fit,
)
from reelindex.runtime import ensure_parallelism

# Window size is stride plus overlap. Training uses a shorter stride to fit more windows in a batch.
STRIDE, TRAINING_STRIDE, OVERLAP = 352, 96, 32
_EXAMPLE_SIZE = TRAINING_STRIDE + OVERLAP
# Padding symbol for positions past the end of a text.
PAD = ord("\n")
DEFAULT_TRAINING = TrainingConfig(
    max_documents=512, hidden=12, warm_up_steps=400, batch_size=16, learning_rate=0.03
)
_MODEL_FILE = "tagger.json"

# Generates a synthetic training value as (kind, ASCII text). The kind is None for a negative example.
SurrogateGenerator = Callable[[np.random.Generator], tuple[str | None, str]]


def to_single_byte_texts(texts: Texts) -> Texts:
    """Drop UTF-8 continuation bytes (0x80 to 0xBF), leaving one byte per code point."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    return Texts(
        np.delete(texts.data, continuations),
        texts.offsets - np.searchsorted(continuations, texts.offsets),
    )


class _PackedTexts:
    """The layout of a batch of concatenated texts, each padded to the next stride boundary."""

    def __init__(self, texts: Texts, stride: int):
        lengths = np.diff(texts.offsets)
        self.stride = stride
        self.window_counts = lengths // stride + 1
        self.starts = stride * counts_to_offsets(self.window_counts)
        self.is_text = span_coverage_mask(
            self.starts[:-1], self.starts[:-1] + lengths, self.starts[-1]
        )
        self.overlaps_next = self.is_text[stride - 1 :: stride]

    def windows(self, values: np.ndarray, pad_value: int) -> np.ndarray:
        """Split per-character values into padded windows: one row per stride, including its overlap with the next."""
        strides = np.full(
            (len(self.overlaps_next) + 1, self.stride), pad_value, np.uint8
        )
        strides[:-1].reshape(-1)[self.is_text] = values[
            : np.count_nonzero(self.is_text)
        ]
        return np.hstack(
            [
                strides[:-1],
                np.where(self.overlaps_next[:, None], strides[1:, :OVERLAP], pad_value),
            ]
        )


def _build_examples(labelled_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Build one training example (draw, symbols, tags) per window of each text."""

    def split_into_windows(texts: Texts, batch: pa.RecordBatch) -> Columns:
        texts = to_single_byte_texts(texts)
        packed = _PackedTexts(texts, TRAINING_STRIDE)
        tags = np.full(texts.offsets[-1], crf.OUTSIDE, np.uint8)
        spans = pc.list_flatten(batch["spans"]).to_pylist()
        for text_idx, span in zip(
            pc.list_parent_indices(batch["spans"]).to_numpy(), spans, strict=True
        ):
            span_tags = tags[texts.offsets[text_idx] : texts.offsets[text_idx + 1]][
                span["start"] : span["stop"]
            ]
            span_tags[:] = crf.begin_tag(kinds.index(span["kind"])) + (
                np.arange(len(span_tags)) > 0
            )
        counts = packed.window_counts
        offsets = _EXAMPLE_SIZE * np.arange(len(packed.overlaps_next) + 1)
        sampling_keys = example_sampling_keys(
            batch["hash"].to_numpy()[counts_to_group_ids(counts)], ranges(0, counts)
        )
        windows = [packed.windows(texts.data, PAD), packed.windows(tags, crf.OUTSIDE)]
        return [
            sampling_keys,
            *(to_binary_array(values.ravel(), offsets) for values in windows),
        ]

    valid_spans = F.filter(
        "spans",
        lambda span: span.kind.isin(*kinds)
        & (span.start >= 0)
        & (span.stop > span.start),
    )
    input_df = ensure_parallelism(labelled_df).select(
        "text",
        F.coalesce(valid_spans, F.array()).alias("spans"),
        F.xxhash64("*").alias("hash"),
    )
    return map_texts(
        input_df, split_into_windows, "draw long, symbols binary, tags binary"
    )


def _insert_surrogate(
    window: np.ndarray,
    kinds: Sequence[str],
    generate_surrogate: SurrogateGenerator,
    rng: np.random.Generator,
) -> np.ndarray:
    """Insert a synthetic value between two words of a (symbols, tags) window, then randomly crop it back to size."""
    kind, text = generate_surrogate(rng)
    prefix = rng.choice([" "] * 5 + ["\n", " (", ' "', ": "])
    suffix = rng.choice([""] * 4 + [*'.,)"!', "%%%"])
    symbols = np.frombuffer(f"{prefix}{text}{suffix}".encode(), np.uint8)
    tags = np.full(len(symbols), crf.OUTSIDE, np.uint8)
    if kind:
        tags[len(prefix) : len(prefix) + len(text)] = crf.begin_tag(
            kinds.index(kind)
        ) + (np.arange(len(text)) > 0)
    candidate_positions = np.flatnonzero(
        np.isin(window[0], [SPACE, PAD]) & (window[1] == crf.OUTSIDE)
    )
    if not len(candidate_positions):
        return window
    position = rng.choice(candidate_positions)
    augmented = np.hstack(
        [window[:, :position], np.stack([symbols, tags]), window[:, position:]]
    )
    return augmented[:, rng.integers(len(symbols) + 1) :][:, :_EXAMPLE_SIZE]


@dataclass(frozen=True)
class SpanTagger:
    """A tagging network and the span kinds that its tags encode."""

    kinds: tuple[str, ...]
    network: CharLstm

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        kinds: Sequence[str],
        config: TrainingConfig = DEFAULT_TRAINING,
        generate_surrogate: SurrogateGenerator | None = None,
    ) -> "SpanTagger":
        """Train a tagger on ``text`` and its ``spans`` (kind, start, stop), which should not overlap.

        Rows with null text are skipped, as are spans that are empty, have a null field or are not in ``kinds``.
        With ``generate_surrogate``, batches are augmented with a copy of each window containing a synthetic value,
        which helps when spans are rare.
        """
        kinds = tuple(kinds)
        if not 0 < len(kinds) < 128:
            raise ValueError("a tagger has 1 to 127 kinds")

        def collate_batch(rows: pa.Table, rng: np.random.Generator) -> tuple:
            columns = [
                np.frombuffer(b"".join(rows[name].to_pylist()), np.uint8)
                for name in ("symbols", "tags")
            ]
            windows = list(
                np.stack([column.reshape(len(rows), -1) for column in columns], axis=1)
            )
            windows += [
                _insert_surrogate(window, kinds, generate_surrogate, rng)
                for window in windows
                if generate_surrogate
            ]
            return tuple(np.stack(windows, axis=2))

        valid_df = labelled_df.select(F.col("text").cast("string"), "spans").dropna(
            subset="text"
        )
        examples = _build_examples(sample_documents(valid_df, F.lit(0), config), kinds)
        network = CharLstm.random(
            config.hidden, crf.begin_tag(len(kinds)), np.random.default_rng(config.seed)
        )
        return cls(kinds, fit(network, examples, collate_batch, config))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger to a directory on any Spark-supported file system. Never overwrites an existing model."""
        weights = [array.tolist() for array in self.network.weights()]
        Folder(spark, path).publish_text(
            _MODEL_FILE, json.dumps({"kinds": self.kinds, "weights": weights})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanTagger":
        """Load a tagger written by ``save``, so that every batch of a corpus is masked by the same model."""
        model_data = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        return cls(
            tuple(model_data["kinds"]),
            CharLstm(*(np.array(array, np.float32) for array in model_data["weights"])),
        )

    def _reconciled_scores(self, texts: Texts, packed: _PackedTexts) -> np.ndarray:
        """Return tag scores for each packed position, blended across overlaps, with shape (step, tag, stride)."""
        scores = self.network.scores(
            np.ascontiguousarray(packed.windows(texts.data, PAD).T)
        )
        for step in range(OVERLAP):
            blend_weight = (
                np.float32(1 - (step + 1) / (OVERLAP + 1)) * packed.overlaps_next[:-1]
            )
            scores[step, :, 1:] += blend_weight * (
                scores[STRIDE + step, :, :-1] - scores[step, :, 1:]
            )
        return scores[:STRIDE]

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predict spans in a ``to_single_byte_texts`` batch as ``kinds`` indices and batch-level starts and stops."""
        packed = _PackedTexts(texts, STRIDE)
        tags = crf.viterbi_decode(
            self._reconciled_scores(texts, packed),
            self.network.transitions,
            ~packed.is_text,
        )
        kind_indices, starts, stops = crf.tags_to_spans(tags)
        padding = (packed.starts - texts.offsets)[
            np.searchsorted(packed.starts, starts, side="right") - 1
        ]
        return kind_indices, starts - padding, stops - padding
