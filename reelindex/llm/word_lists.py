"""Learn the word list for the ``flagged_words`` quality rule from labels, and count its words in texts.

A hand-written list only covers its author's languages, while a learned list covers every language in the corpus.
A word is defined here as a lowercased run of Unicode letters and marks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import evaluate_once
from reelindex.llm.arrays import group_sums, is_member
from reelindex.llm.corpus import select_id_and_text, store
from reelindex.llm.texts import Texts
from reelindex.runtime import ensure_parallelism

MAX_EXAMPLES = 10_000
# To be selected, a word must occur in at least this many flagged texts, with at least this lift over unflagged texts.
MIN_FLAGGED_TEXTS, MIN_LIFT = 3, 40
_SHINGLE_WORDS = 5


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep examples whose shingles mostly occur in no earlier example, leaving about one per near-duplicate group."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - _SHINGLE_WORDS + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, _SHINGLE_WORDS))
    )
    shingled = examples.select(
        "example", evaluate_once(F.array_distinct(shingles)).alias("shingles")
    )
    exploded = shingled.select(
        F.struct("example", F.size("shingles").alias("size")).alias("holder"),
        F.explode("shingles"),
    )
    first_seen_counts = (
        exploded.groupBy("col")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
    )
    retained_ids = first_seen_counts.filter(
        2 * F.col("count") > F.col("holder.size")
    ).select("holder.example")
    return examples.join(retained_ids, "example", "left_semi")


def learn_word_list(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> tuple[str, ...]:
    """Return all words indicative of documents whose ``label_col`` is 1 or true, in descending order of lift.

    ``labels`` must contain that column and ``doc_id``. The list is fitted on the full texts of at most
    ``max_examples`` labelled ids, sampled by hash. Rows with a null id, label or text are skipped. An id with
    conflicting labels counts as flagged. Exact duplicate texts count once, as do near-duplicates of a flagged text,
    which would otherwise inflate the lift of its rare words. Ties are broken lexicographically. The list is empty
    unless there are both flagged and unflagged examples. Extra columns are ignored regardless of their names.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("boolean").alias("flagged")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.bool_or("flagged").alias("flagged"))
        .orderBy(F.xxhash64("doc_id"))
    )
    texts = ensure_parallelism(select_id_and_text(documents).dropna()).join(
        F.broadcast(doc_labels.limit(max_examples)), "doc_id"
    )
    examples = store(texts.select("flagged", F.lower("text").alias("text")).distinct())
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), 0)
    examples = examples.select(
        "flagged",
        F.xxhash64("text").alias("example"),
        evaluate_once(words).alias("words"),
    )
    examples = store(
        _drop_near_duplicate_examples(examples.filter("flagged"))
    ).unionByName(examples.filter("NOT flagged"))

    counts = [
        F.count_if("flagged").alias("in_flagged"),
        F.count_if(~F.col("flagged")).alias("in_others"),
    ]
    n_flagged, n_unflagged = examples.agg(*counts).first()
    if not n_flagged or not n_unflagged:
        return ()
    doc_words = examples.select(
        "flagged", F.explode(F.array_distinct("words")).alias("word")
    )
    lift = (F.col("in_flagged") / n_flagged) / (
        (F.col("in_others") + 0.5) / n_unflagged
    )
    selected = (
        doc_words.groupBy("word")
        .agg(*counts)
        .filter((F.col("in_flagged") >= MIN_FLAGGED_TEXTS) & (lift >= MIN_LIFT))
    )
    return tuple(word for _, word in sorted(selected.select(-lift, "word").collect()))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in a string column, and the start offset of each row's hashes."""
    texts = Texts.of(
        pc.replace_substring_regex(pc.utf8_lower(column), r"[^\x00-\x7F\pL\pM]+", " ")
    )
    words = texts.runs(texts.letter_bytes())
    return texts.hashes(words), words.offsets


def count_listed_words(column: pa.Array, listed_hashes: np.ndarray) -> np.ndarray:
    """Count the words in each string whose hash is in ``listed_hashes``, which must be sorted in ascending order."""
    if not len(listed_hashes):
        return np.zeros(len(column), np.int64)
    hashes, offsets = word_hashes(column)
    return group_sums(is_member(hashes, listed_hashes), offsets)
