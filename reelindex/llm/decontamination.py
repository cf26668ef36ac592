"""Detect benchmark contamination in training documents with spaced seeds, using only DataFrame functions.

A seed is the hash of the tokens selected by a mask at a given position. Positions ignored by the mask may differ, so
seeds still match when word substitutions break every contiguous n-gram. Matching seeds align a benchmark item with
a document, and the tokens around each hit are then compared individually. See Kucherov, Noé and Roytberg,
"Multiseed Lossless Filtration" (2005).

Verifying a hit only requires its *context*: the tokens of all windows containing its position. Hits with identical
contexts are deduplicated on both sides before the join, so the cost of repetitive texts stays linear in their length.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions.columns import evaluate_once
from reelindex.llm.corpus import (
    document_key,
    select_id_and_text,
    store,
    exclude_documents,
)
from reelindex.runtime import ensure_parallelism

# Scripts without spaces between words: Thai, Lao, Tibetan and Myanmar; Khmer; kana; and three ranges of Han.
_UNSPACED_SCRIPTS = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+|[\p{{L}}\p{{M}}\p{{N}}]"
# About 50 MB as a hash table. Larger benchmarks fall back to a shuffle join.
MAX_BROADCAST_SEEDS = 1_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap: at most ``substitutions`` mismatches in ``window`` consecutive aligned tokens.

    Positions past the end of either text count as mismatches. An item with fewer tokens than the required number of
    matches must appear in full, with no minimum length.

    The masks are validated to ensure they detect every such overlap, wherever the substitutions occur.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("1110111", "110010000111")

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has up to 32 tokens, and more than there are substitutions"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatch_positions}"
                )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_RULE = OverlapRule()


def _token_hashes() -> Column:
    tokens = F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(TOKEN), 0
    )
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _with_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Add position, mask and seed columns, with one row per mask and position in ``tokens`` where the mask fits."""
    position = F.col("position")
    num_tokens = F.array_size("tokens")

    def compute_seed(mask_index: int, mask: str) -> Column:
        selected_tokens = [
            F.get("tokens", position + offset) for offset in _mask_offsets(mask)
        ]
        return F.when(
            position + len(mask) <= num_tokens,
            F.xxhash64(F.lit(mask_index), *selected_tokens),
        )

    positions = df.withColumn("position", F.explode(F.sequence(F.lit(0), num_tokens)))
    seeds = F.array(
        *(compute_seed(mask_index, mask) for mask_index, mask in enumerate(masks))
    )
    return positions.select("*", F.posexplode(seeds).alias("mask", "seed")).dropna(
        subset="seed"
    )


def _context_tokens(rule: OverlapRule) -> Column:
    """Return the ``tokens`` less than one window away from ``position``, padded with nulls outside the text."""
    return F.array(
        *(
            F.get("tokens", F.col("position") + offset)
            for offset in range(1 - rule.window, rule.window)
        )
    )


def _build_seed_masks(items: DataFrame, rule: OverlapRule) -> list[str]:
    """Return the rule's masks, plus a contiguous mask for each item length that is too short for all of them."""
    short_lengths = (
        items.select("item_tokens")
        .filter(F.col("item_tokens") < min(map(len, rule.masks)))
        .distinct()
    )
    return [
        *rule.masks,
        *("1" * length for [length] in sorted(short_lengths.collect())),
    ]


def _build_item_seeds(
    items: DataFrame, masks: Sequence[str], rule: OverlapRule
) -> DataFrame:
    """Return each item's distinct (seed, ``expected`` context) pairs and the ``positions`` where they occur."""
    covers_item = F.get(F.lit(list(map(len, masks))), "mask") == F.col("item_tokens")
    seeds = _with_seeds(items, masks).filter(
        (F.col("mask") < len(rule.masks)) | covers_item
    )
    return seeds.groupBy(
        "item",
        "item_id",
        "item_tokens",
        "seed",
        _context_tokens(rule).alias("expected"),
    ).agg(F.collect_list("position").alias("positions"))


def _find_seed_hits(
    documents: DataFrame,
    known_seeds: DataFrame,
    masks: Sequence[str],
    rule: OverlapRule,
) -> DataFrame:
    """Return each document's distinct (known seed, context) pairs with their ``first`` and ``last`` positions."""
    tokenized = ensure_parallelism(documents).select(
        "key", _token_hashes().alias("tokens")
    )
    matched_seeds = (
        _with_seeds(tokenized, masks)
        .drop("tokens")
        .join(known_seeds, "seed", "left_semi")
    )
    doc_hits = store(
        matched_seeds.groupBy("key").agg(
            F.collect_set(F.struct("position", "seed")).alias("hits")
        )
    )
    candidates = documents.join(doc_hits, "key").select(
        "key", "hits", evaluate_once(_token_hashes()).alias("tokens")
    )
    hits = candidates.select("key", "tokens", F.inline("hits")).groupBy(
        "key", "seed", _context_tokens(rule).alias("context")
    )
    return hits.agg(F.min("position").alias("first"), F.max("position").alias("last"))


def _verify_hits(
    hits: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join hits to items on seed and keep the overlaps. ``agreeing`` is a bitmask of the matching context tokens."""
    context = F.col("context")
    expected = F.col("expected")
    bits = [
        F.when(context[i] == expected[i], 1 << i).otherwise(0).cast("long")
        for i in range(2 * rule.window - 1)
    ]
    windows = [
        F.shiftright("agreeing", start).bitwiseAND(2**rule.window - 1)
        for start in range(rule.window)
    ]
    min_matches = F.least("item_tokens", F.lit(rule.window - rule.substitutions))
    candidates = hits.join(item_seeds, "seed").withColumn(
        "agreeing", evaluate_once(reduce(operator.add, bits))
    )
    return candidates.filter(
        F.array_max(F.array(*map(F.bit_count, windows))) >= min_matches
    )


def _aggregate_overlaps(verified_hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Aggregate verified hits into one row per document key, with one ``overlaps`` entry per matching item."""
    match_bits = F.col("agreeing")
    position = F.col("position")
    pair_keys = ["key", "item", "item_id", "item_tokens"]
    min_offset, max_offset = (
        F.length(F.bin(bits)) - rule.window
        for bits in (match_bits.bitwiseAND(-match_bits), match_bits)
    )
    # Track an item's matching tokens in a bitmap of 64-bit words. A context can span two words.
    low_word = F.call_function("shiftleft", match_bits, position % 64)
    high_word = F.call_function(
        "shiftright", F.shiftright(match_bits, 1), 63 - position % 64
    )
    exploded = verified_hits.withColumn("position", F.explode("positions")).select(
        "*", F.posexplode(F.array(low_word, high_word))
    )
    bitmap_words = exploded.groupBy(
        *pair_keys, F.shiftright(position, 6) + F.col("pos")
    ).agg(
        F.min(F.col("first") + min_offset).alias("first"),
        F.max(F.col("last") + max_offset).alias("last"),
        F.bit_count(F.bit_or("col")).alias("matched"),
    )
    overlap = F.struct(
        "item_id",
        F.min("first").alias("first_token"),
        F.max("last").alias("last_token"),
        F.sum("matched").cast("int").alias("matched_tokens"),
        "item_tokens",
    )
    item_overlaps = bitmap_words.groupBy(*pair_keys).agg(overlap.alias("overlap"))
    return item_overlaps.groupBy("key").agg(
        F.sort_array(F.collect_set("overlap")).alias("overlaps")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return doc_id, contaminated, key and the ``overlaps`` with benchmark items (item_id, text) for each input row.

    Each overlap contains item_id, the first and last matching positions in the document (first_token, last_token),
    and the item's matched and total token counts (matched_tokens, item_tokens). Tokens are lowercased runs of letters
    and digits, so matching ignores case, spacing and punctuation. In scripts without spaces, such as Chinese, each
    character is a token.

    Null or empty texts on either side never match. Long texts are not truncated. Each row is checked using its own
    text, including duplicates and rows with a null id. Duplicate items are reported once, and null item ids are
    preserved. An empty benchmark marks all documents as clean, and empty input gives an empty result. Items that
    match equally well are all listed. Other columns are ignored, regardless of name.
    """
    documents = select_id_and_text(documents, document_key())
    items = (
        benchmark.select("item_id", _token_hashes().alias("tokens"))
        .filter(F.size("tokens") > 0)
        .distinct()
    )
    items = store(
        items.withColumns(
            {"item": F.monotonically_increasing_id(), "item_tokens": F.size("tokens")}
        )
    )
    masks = _build_seed_masks(items, rule)
    item_seeds = store(_build_item_seeds(items, masks, rule))
    known_seeds = item_seeds.select("seed").distinct()
    if item_seeds.count() <= max_broadcast_seeds:
        known_seeds = F.broadcast(known_seeds)
    overlaps = store(
        _aggregate_overlaps(
            _verify_hits(
                _find_seed_hits(documents, known_seeds, masks, rule), item_seeds, rule
            ),
            rule,
        )
    )
    return documents.join(overlaps, "key", "left").select(
        "doc_id",
        F.isnotnull("overlaps").alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
        "key",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_documents(
        documents, find_contamination(documents, benchmark, rule).filter("contaminated")
    )
