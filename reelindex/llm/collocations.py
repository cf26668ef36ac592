"""Collocation mining: use exact n-gram counts to find phrases whose words occur together far more often than apart.

Each corpus shard is converted to a count transducer over (language, word, word, ...). The transducers are partitioned
by prefix range and unioned within each range, which sums their counts. Every subphrase is a prefix of one of the
phrase's rotations, so the rotations of all frequent phrases are shuffled to the same ranges as automata and composed
with the counts there to get subphrase frequencies. A common subphrase is looked up in every range that it spans.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
)
from reelindex.llm.corpus import store, total_text_bytes
from reelindex.llm.prefix_ranges import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    SAMPLES_PER_RANGE,
    PrefixRanges,
    union_transducers,
)
from reelindex.llm.tasks import Columns, bucket_count, map_buckets, map_texts, to_batch
from reelindex.llm.texts import Texts
from reelindex.llm.transducer import NO_LABEL, CountTransducer, dictionary_encode
from reelindex.runtime import ensure_parallelism

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
# Bytes of input text per shard transducer, and approximately per prefix range.
SHARD_BYTES = 4 * 2**20
# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_IS_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS.encode()))
_EXCERPT_BYTES = 96
_RANKING_FAN_IN = 8


def _count_shard(texts: Texts, languages: pa.Array, max_words: int) -> CountTransducer:
    """Count the n-gram starting at each word, ending after ``max_words`` words or at a phrase delimiter."""
    texts = texts.lower()
    is_delimiter = _IS_DELIMITER[texts.data]
    in_word = texts.word_bytes() & ~is_delimiter
    words = texts.runs(in_word)
    text_ids = counts_to_group_ids(words.counts)
    tokens = to_binary_array(
        texts.data[in_word], counts_to_offsets(words.stops - words.starts)
    )
    segment_ids = text_ids + np.searchsorted(np.flatnonzero(is_delimiter), words.starts)
    symbols, (language_labels, labels) = dictionary_encode(languages, tokens)
    ngrams = np.full((1 + max_words, len(labels)), NO_LABEL, np.int32)
    ngrams[0], ngrams[1] = language_labels[text_ids], labels
    for offset in range(1, max_words):
        ngrams[1 + offset, :-offset] = np.where(
            segment_ids[offset:] == segment_ids[:-offset], labels[offset:], NO_LABEL
        )
    return CountTransducer.count(symbols, ngrams)


def _build_rotations(counts: CountTransducer, max_words: int) -> CountTransducer:
    """Build an automaton of (language, rotated words, empty-symbol padding, shift) for all phrases in ``counts``."""
    special_symbols = pa.array(["", *map(str, range(max_words))])
    symbols, (label_map, (padding, *shifts)) = dictionary_encode(
        counts.symbols, special_symbols
    )
    ngrams = []
    for size in range(2, max_words + 1):
        language, *words = label_map[counts.paths(1 + size)[0]]
        for shift in range(size):
            suffix = [
                np.full_like(language, label)
                for label in [*[padding] * (max_words - size), shifts[shift]]
            ]
            ngrams.append(np.stack([language, *words[shift:], *words[:shift], *suffix]))
    return CountTransducer.count(symbols, np.hstack(ngrams))


def _sample_ngrams(corpus: DataFrame, max_words: int, range_bytes: int) -> DataFrame:
    """Sample n-grams at evenly spaced byte offsets. They only determine range boundaries, so they can be approximate."""
    total_bytes = total_text_bytes(corpus)
    step = max(
        1,
        total_bytes
        // (
            SAMPLES_PER_RANGE
            * bucket_count(corpus.sparkSession, total_bytes, range_bytes)
        ),
    )
    data = F.col("text").cast("binary")
    first_offset = F.pmod(F.xxhash64("text"), F.lit(step)).cast("int") + 1
    offsets = F.when(
        first_offset <= F.length(data),
        F.sequence(first_offset, F.length(data), F.lit(step)),
    )
    excerpts = F.explode(
        F.transform(
            offsets,
            lambda offset: F.substring(data, offset, _EXCERPT_BYTES).cast("string"),
        )
    )
    lowercased = F.translate("excerpt", string.ascii_uppercase, string.ascii_lowercase)
    words = F.split(
        F.regexp_replace(
            lowercased, rf"\A[^ \t{PHRASE_DELIMITERS}]*[ \t{PHRASE_DELIMITERS}]+", ""
        ),
        rf"[ \t{PHRASE_DELIMITERS}]+",
    )
    padded = F.concat(
        F.array(F.left("lang", F.lit(_EXCERPT_BYTES))),
        words,
        F.array_repeat(F.lit(""), max_words),
    )
    ngram = F.slice(padded, 1, 1 + max_words).cast("array<binary>")
    valid_excerpts = corpus.select("lang", excerpts.alias("excerpt")).withColumn(
        "excerpt", F.make_valid_utf8("excerpt")
    )
    return valid_excerpts.select(ngram.alias("gram"))


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent n-grams of a corpus. ``table`` holds one serialized ``counts`` transducer per range (``bucket``)."""

    ranges: PrefixRanges
    table: DataFrame
    max_words: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        max_words: int = 3,
        min_count: int = 10,
        shard_bytes: int = SHARD_BYTES,
        fan_out: int = FAN_OUT,
    ) -> "PhraseCounts":
        """Count phrases of up to ``max_words`` words in ``text`` by ``lang``, including overlapping occurrences.

        Text is tokenized on spaces, tabs and ``PHRASE_DELIMITERS``. Words are ASCII-lowercased and compared bytewise.
        The ``min_count`` filter is applied only after counts are aggregated over the whole corpus.

        A null language defaults to ``und``, and null or empty texts are skipped. Long texts and words are not
        truncated. Duplicate rows are counted separately. Empty input yields no phrases. Other columns are ignored,
        regardless of their names.
        """
        if max_words < 2 or min_count < 1:
            raise ValueError("max_words must be at least 2, and min_count positive")
        language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
        corpus = documents.select(language.alias("lang"), F.col("text").cast("string"))
        ranges = PrefixRanges.of(
            _sample_ngrams(corpus, max_words, shard_bytes), 1 + max_words, fan_out
        )
        split_by_range = ranges.cutter()

        def count_shard(texts: Texts, batch: pa.RecordBatch) -> Columns:
            return split_by_range(
                _count_shard(texts, batch["lang"], max_words),
                TaskContext.get().partitionId(),
            )

        def sum_range(bucket: pa.Table) -> Columns:
            return [
                [bucket["bucket"][0].as_py()],
                [union_transducers(bucket["parcel"]).at_least(min_count).to_bytes()],
            ]

        payloads = ranges.deliver(
            map_texts(
                ensure_parallelism(corpus),
                count_shard,
                PAYLOAD_SCHEMA,
                batch_bytes=shard_bytes,
            )
        )
        return cls(
            ranges,
            store(
                map_buckets(
                    payloads, ranges.count, sum_range, "bucket int, counts binary"
                )
            ),
            max_words,
        )

    def candidates(self) -> DataFrame:
        """Return frequent multi-word phrases: lang, phrase, the phrase count ``a`` and the language's word count ``n``.

        ``cuts`` holds the left and right subphrase counts, ``l`` and ``r``, for each split point between words.
        """
        words = F.col("words")
        shift = F.col("shift")
        counts = F.col("counts")
        size = F.size(words)
        phrase = F.array_join(
            F.slice(F.concat(words, words), size - shift + 1, size), " "
        )

        def get_split_counts(k: int) -> Column:
            left = F.when(shift == 0, F.get(counts, k))
            right = F.when(shift == k, F.get(counts, size - k))
            return F.when(
                F.max(right) > 0,
                F.struct(F.max(left).alias("l"), F.max(right).alias("r")),
            )

        return (
            self._rotation_counts()
            .groupBy("lang", phrase.alias("phrase"))
            .agg(
                F.max(F.when(shift == 0, F.get(counts, size))).alias("a"),
                F.max(F.get(counts, 0)).alias("n"),
                F.array_compact(
                    F.array(*map(get_split_counts, range(1, self.max_words)))
                ).alias("cuts"),
            )
        )

    def _rotation_counts(self) -> DataFrame:
        """Return (lang, words, shift, counts): each phrase rotated left by ``shift``, with its prefix counts."""
        split_by_range = self.ranges.cutter()
        max_words = self.max_words
        schema = to_arrow_schema(StructType.fromDDL(PAYLOAD_SCHEMA))

        def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                rotations = _build_rotations(
                    CountTransducer.from_bytes(row["counts"]), max_words
                )
                yield to_batch(split_by_range(rotations, row["bucket"]), schema)

        def compose(bucket: pa.Table) -> Columns:
            rotations = union_transducers(bucket["parcel"])
            counts = union_transducers(bucket["counts"])
            if not rotations or not counts:
                return [[], []]
            composed = rotations.compose(counts)
            labels, weights = composed.paths(max_words + 2)
            offsets = len(labels) * np.arange(labels.shape[1] + 1)
            return [
                to_list_array(composed.symbols.take(labels.T.ravel()), offsets),
                to_list_array(weights.T.ravel(), offsets),
            ]

        rotations_and_counts = self.ranges.deliver(
            self.table.mapInArrow(rotate, PAYLOAD_SCHEMA)
        ).unionByName(self.table, True)
        path_counts = map_buckets(
            rotations_and_counts,
            self.ranges.count,
            compose,
            "path array<binary>, counts array<long>",
        )
        path = F.col("path").cast("array<string>")
        words = F.array_remove(F.slice(path, 2, max_words), "")
        shift = F.element_at(path, -1).cast("int")
        return path_counts.select(
            path[0].alias("lang"), words.alias("words"), shift.alias("shift"), "counts"
        )


def with_min_split_score(candidates: DataFrame) -> DataFrame:
    """Replace ``cuts`` with the ``l``, ``r`` and ``score`` of the lowest-scoring split, taking the first on ties.

    The score is floor(1,000,000 * a^2 / (l * r)). Products use decimals, which are exact for counts up to 10^16.
    """

    def score_split(split: Column, index: Column) -> Column:
        a, left, right = (
            count.cast("decimal(19, 0)") for count in (F.col("a"), split.l, split.r)
        )
        score = F.call_function("div", a * a * SCORE_SCALE, left * right)
        return F.struct(
            score.alias("score"),
            index.alias("place"),
            split.l.alias("l"),
            split.r.alias("r"),
        )

    min_splits = candidates.withColumn(
        "cuts", F.array_min(F.transform("cuts", score_split))
    )
    return min_splits.select(
        "lang", "phrase", "a", "cuts.l", "cuts.r", "n", "cuts.score"
    )


def drop_subsumed_phrases(
    candidates: DataFrame, max_words: int, percent: int
) -> DataFrame:
    """Drop phrases contained in a longer candidate that has at least ``percent`` percent of their count."""
    words = F.split("phrase", " ")
    word_slices = [
        F.when(
            (size < F.size(words)) & (start + size <= F.size(words)),
            F.slice(words, start + 1, size),
        )
        for size in range(2, max_words + 1)
        for start in range(max_words - size + 1)
    ]
    subphrases = candidates.select(
        "lang", "a", F.explode(F.array_compact(F.array(*word_slices))).alias("part")
    )
    superphrase_counts = subphrases.groupBy(
        "lang", F.array_join("part", " ").alias("phrase")
    ).agg(F.max("a").alias("longer"))
    joined = candidates.join(superphrase_counts, ["lang", "phrase"], "left")
    return joined.where(
        F.isnull("longer") | (100 * F.col("longer") < percent * F.col("a"))
    ).drop("longer")


def _top_phrases_per_language(phrases: DataFrame, limit: int) -> DataFrame:
    """Return each language's top phrases with ``rank``, using salted stages to keep window partitions small."""
    phrases = store(phrases)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    num_salts = math.ceil(phrases.count() / limit)
    while True:
        num_salts = max(1, math.ceil(num_salts / _RANKING_FAN_IN))
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_salts))
        ).orderBy(*order)
        phrases = phrases.withColumn(
            "rank", F.row_number().over(window).cast("long")
        ).where(F.col("rank") <= limit)
        if num_salts == 1:
            return phrases


def top_collocations(
    counts: PhraseCounts, limit: int = 2000, subsumption_percent: int = 50
) -> DataFrame:
    """Return the ``limit`` highest-scoring phrases per language as (lang, rank, phrase, a, l, r, n, score).

    A phrase's cohesion score is the minimum over its splits. Phrases subsumed by longer ones are dropped. Ties are
    broken by descending frequency, then by UTF-8 byte order.
    """
    scored = store(with_min_split_score(counts.candidates()))
    top_phrases = _top_phrases_per_language(
        drop_subsumed_phrases(scored, counts.max_words, subsumption_percent), limit
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
