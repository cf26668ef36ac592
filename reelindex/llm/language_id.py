"""Identify the language of documents with a byte-level recurrent network.

The network classifies every byte, and a document's probabilities are the mean over all its bytes. Texts are split
into fixed-length chunks that are processed in batches, so time and memory are linear in the text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.arrays import (
    to_list_array,
    group_sums,
    counts_to_group_ids,
    ranges,
    run_offsets,
)
from reelindex.llm.byte_gru import PAD, ByteGru
from reelindex.llm.corpus import select_id_and_text
from reelindex.llm.tasks import Columns, map_texts
from reelindex.llm.texts import Spans, Texts
from reelindex.llm.training import (
    TrainingConfig,
    sample_documents,
    example_sampling_keys,
    fit,
)
from reelindex.runtime import ensure_parallelism

UNDETERMINED = "und"
CHUNK_BYTES = 64
_LETTER = r"\p{L}"
_CHUNKS_PER_PASS = 1024


class _TextChunks:
    """A batch of texts split into chunks. ``text`` is each chunk's text index, ``number`` its index in that text."""

    def __init__(self, texts: Texts):
        chunk_counts = -(-np.diff(texts.offsets) // CHUNK_BYTES)
        self._texts = texts
        self.text = counts_to_group_ids(chunk_counts)
        self.number = ranges(0, chunk_counts)
        self._starts = texts.offsets[self.text] + CHUNK_BYTES * self.number

    def column(self) -> pa.Array:
        stops = np.minimum(
            self._starts + CHUNK_BYTES, self._texts.offsets[self.text + 1]
        )
        return self._texts.slices(self._starts, stops)

    def symbols(self, chunk_slice: slice = slice(None)) -> np.ndarray:
        """Return the selected chunks as a padded input batch for the network."""
        positions = self._starts[chunk_slice] + np.arange(CHUNK_BYTES)[:, None]
        in_bounds = positions < self._texts.offsets[self.text[chunk_slice] + 1]
        return np.where(
            in_bounds, self._texts.data.take(positions, mode="clip"), np.intp(PAD)
        )


def _build_examples(sample: DataFrame, languages: pa.Array) -> DataFrame:
    """Return one (draw, stretch, label) row per chunk, where ``label`` is the index of ``lang`` in ``languages``."""

    def split_into_chunks(texts: Texts, batch: pa.RecordBatch) -> Columns:
        chunks = _TextChunks(texts)
        sampling_keys = example_sampling_keys(
            batch["hash"].to_numpy()[chunks.text], chunks.number
        )
        return [
            sampling_keys,
            chunks.column(),
            pc.index_in(batch["lang"], languages).take(chunks.text),
        ]

    hashed = ensure_parallelism(sample).withColumn("hash", F.xxhash64("lang", "text"))
    return map_texts(hashed, split_into_chunks, "draw long, stretch binary, label int")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a network and the language for each of its output classes."""

    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def train(
        cls, labelled_docs: DataFrame, config: TrainingConfig | None = None
    ) -> "LanguageModel":
        """Train on the ``lang`` and full ``text`` of at most ``config.max_documents`` rows.

        Rows with a null in either column or with no letters are skipped. Sampling and loss are balanced across
        languages. Eight hidden units per direction are enough for a few languages; increase this for larger sets.
        """
        config = config or TrainingConfig()
        non_null_docs = labelled_docs.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        ).dropna()
        sample = sample_documents(
            non_null_docs.filter(F.col("text").rlike(_LETTER)), F.col("lang"), config
        )
        bytes_by_lang = dict(
            sorted(sample.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect())
        )
        network = ByteGru.random(
            config.hidden, len(bytes_by_lang), np.random.default_rng(config.seed)
        )
        class_weights = np.array(
            [
                sum(bytes_by_lang.values()) / (len(bytes_by_lang) * size)
                for size in bytes_by_lang.values()
            ]
        )

        def collate_batch(examples: pa.Table, _: np.random.Generator) -> tuple:
            labels = examples["label"].to_numpy()
            return (
                _TextChunks(Texts.of(examples["stretch"].combine_chunks())).symbols(),
                labels,
                class_weights[labels],
            )

        if len(bytes_by_lang) > 1:
            network = fit(
                network,
                _build_examples(sample, pa.array(list(bytes_by_lang))),
                collate_batch,
                config,
            )
        return cls(tuple(bytes_by_lang), network)

    @classmethod
    def load(cls, path: str) -> "LanguageModel":
        with np.load(path) as archive:
            languages, *weights = archive.values()
        return cls(tuple(languages.tolist()), ByteGru(*weights))

    def save(self, path: str) -> None:
        """Write the model to a new local file."""
        with open(path, "xb") as file:
            np.savez(file, np.array(self.languages, str), *self.network.weights())

    def _read(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text indices, symbols, probabilities) for all chunks in order, in batches of bounded size."""
        chunks = _TextChunks(texts)
        for start in range(
            0, len(chunks.text) if self.languages else 0, _CHUNKS_PER_PASS
        ):
            chunk_slice = slice(start, start + _CHUNKS_PER_PASS)
            symbols = chunks.symbols(chunk_slice)
            yield chunks.text[chunk_slice], symbols, self.network.probabilities(symbols)

    def pooled(self, texts: Texts) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_ids, _, probabilities in self._read(texts):
            np.add.at(sums, text_ids, probabilities.sum(axis=0).T.astype(np.float64))
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1)

    def _summed(self, texts: Texts, spans: Spans) -> np.ndarray:
        """Return each span's language probabilities, summed over its bytes."""
        boundaries = np.column_stack([spans.starts, spans.stops]).ravel()
        prefix_sums = np.zeros((len(boundaries), len(self.languages)))
        offset = 0
        total = 0
        for _, symbols, probabilities in self._read(texts):
            running_sums = total + probabilities.transpose(2, 0, 1)[
                symbols.T != PAD
            ].cumsum(axis=0, dtype=np.float64)
            boundary_slice = slice(
                *np.searchsorted(
                    boundaries, [offset, offset + len(running_sums)], side="right"
                )
            )
            prefix_sums[boundary_slice] = running_sums[
                boundaries[boundary_slice] - offset - 1
            ]
            offset = offset + len(running_sums)
            total = running_sums[-1]
        return prefix_sums[1::2] - prefix_sums[::2]

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred, its probability as ``score``, and all language ``probabilities`` per input row.

        Predictions use only the text, without truncation. If the text is null or has no letters, or the model had no
        training data, the result is ``und`` with a score of 0. Ties are broken alphabetically. Duplicate rows and rows
        with a null id are classified normally, and empty input gives an empty result.
        Other columns are ignored, regardless of name.
        """
        class_names = np.array([UNDETERMINED, *self.languages], object)

        def predict_batch(texts: Texts, _: pa.RecordBatch) -> Columns:
            probabilities = self.pooled(texts)
            scores = np.pad(probabilities, ((0, 0), (1, 0)))
            probability_lists = to_list_array(
                probabilities.ravel(), len(self.languages) * np.arange(len(texts) + 1)
            )
            return [
                class_names[scores.argmax(axis=1)],
                scores.max(axis=1),
                probability_lists,
            ]

        text = F.col("text")
        inputs = ensure_parallelism(select_id_and_text(documents)).withColumn(
            "text", F.when(text.rlike(_LETTER), text)
        )
        output_schema = "lang_pred string, score double, probabilities array<double>"
        return map_texts(inputs, predict_batch, output_schema, keep=["doc_id"])

    def passages(self, documents: DataFrame) -> DataFrame:
        """Segment texts by language, returning doc_id, start and stop (UTF-8 byte offsets), lang_pred and score.

        Byte-level predictions are pooled per line, and adjacent lines in the same language are merged into a passage.
        Lines with no letters are ``und``. Empty lines are skipped, so null or empty texts have no passages. Ties,
        duplicate rows, null ids, empty input and other columns are handled as in ``predict``.
        """
        class_names = np.array([UNDETERMINED, *self.languages], object)

        def predict_passages(texts: Texts, batch: pa.RecordBatch) -> Columns:
            lines = texts.runs(texts.data != ord("\n"))
            has_letter = pc.match_substring_regex(
                texts.slices(lines.starts, lines.stops).cast(pa.string()), _LETTER
            )
            sums = np.pad(
                self._summed(texts, lines) * np.array(has_letter)[:, None],
                ((0, 0), (1, 0)),
            )
            text_ids = counts_to_group_ids(lines.counts)
            labels = sums.argmax(axis=1)
            runs = run_offsets(text_ids, labels)
            first = runs[:-1]
            last = runs[1:] - 1
            text_ids = text_ids[runs[:-1]]
            scores = group_sums(sums.max(axis=1), runs) / group_sums(
                lines.stops - lines.starts, runs
            )
            bounds = [
                lines.starts[first] - texts.offsets[text_ids],
                lines.stops[last] - texts.offsets[text_ids],
            ]
            return [
                batch["doc_id"].take(text_ids),
                *bounds,
                class_names[labels[first]],
                scores.clip(0, 1),
            ]

        output_schema = (
            "doc_id long, start long, stop long, lang_pred string, score double"
        )
        return map_texts(
            ensure_parallelism(select_id_and_text(documents)),
            predict_passages,
            output_schema,
        )
