"""Rule-based quality filtering. Texts are scanned once, and policies are applied to stored failure bitmasks.

Most rules follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.llm.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    is_duplicated,
    merge_spans,
    counts_to_group_ids,
    window_hashes,
)
from reelindex.llm.corpus import (
    document_key,
    select_id_and_text,
    store,
    exclude_documents,
)
from reelindex.llm.tasks import Columns, map_texts
from reelindex.llm.texts import Spans, Texts
from reelindex.llm.word_lists import count_listed_words, word_hashes
from reelindex.runtime import ensure_parallelism

REPEAT_WINDOW = 8

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
    "n_lines",
    "dup_line_bytes",
    "n_upper",
    "n_lower",
    "n_letter_words",
    "n_echo_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_blocked_runs",
    "n_flagged_words",
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the metrics. Its bit position is its index in the rule list, so that list is append-only."""

    name: str
    fails_when: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: frozenset[str]

    def next_version(self, *added_rules: str) -> "Policy":
        return Policy(self.version + 1, self.rules | set(added_rules))


RULES = (
    Rule("too_short", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "100 * n_symbols > 25 * n_words"),
    Rule(
        "repeated_lines",
        "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines AND 5 * dup_line_bytes > n_bytes",
    ),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("few_letters", "100 * n_letter_words < 60 * n_words"),
    Rule("shouting", "n_upper > n_lower AND 3 * n_upper > word_chars"),
    Rule("bullet_list", "n_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule("teasers", "n_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    Rule("stuttering", "100 * n_echo_words > 30 * n_words"),
    Rule("too_long", "n_words > 100000"),
    Rule("blocked_words", "n_blocked_runs > 0"),
    Rule("flagged_words", "n_flagged_words > 1 AND 100 * n_flagged_words > n_words"),
)

BASE_POLICY = Policy(1, frozenset({"too_short", "repeated_passages"}))
STANDARD_POLICY = BASE_POLICY.next_version(
    "symbols",
    "repeated_lines",
    "word_length",
    "few_letters",
    "shouting",
    "bullet_list",
    "teasers",
    "stuttering",
)
STRICT_POLICY = STANDARD_POLICY.next_version("too_long", "blocked_words")
# Training data: well-formed text, with no maximum length and a low density of insults. One match alone never rejects it.
TRAINING_POLICY = Policy(6, STANDARD_POLICY.rules | {"flagged_words"})


def _character_counts(texts: Texts) -> dict[str, np.ndarray]:
    bin_indices = (
        np.repeat(256 * np.arange(len(texts)), np.diff(texts.offsets))
        + texts.data[: texts.offsets[-1]]
    )
    histogram = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)

    def count_chars(characters: str) -> np.ndarray:
        return histogram[:, list(characters.encode())].sum(axis=1)

    n_bytes = np.diff(texts.offsets)
    continuation_bytes = histogram[:, 0x80:0xC0].sum(axis=1)
    return {
        "n_bytes": n_bytes,
        "word_chars": n_bytes - continuation_bytes - count_chars(string.whitespace),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_upper": count_chars(string.ascii_uppercase),
        "n_lower": count_chars(string.ascii_lowercase),
    }


def _word_counts(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    hashes, (text_ids, window_starts) = texts.hashes(words), words.windows(
        REPEAT_WINDOW
    )
    # Salt the hashes with the text index so identical n-grams in different texts don't count as duplicates.
    ngram_hashes = (
        window_hashes(hashes, REPEAT_WINDOW)[window_starts]
        + text_ids.view(np.uint64) * GOLDEN_GAMMA
    )
    # Leave a one-position gap between texts so spans don't merge across text boundaries.
    duplicate_starts = (window_starts + text_ids)[is_duplicated(ngram_hashes)]
    starts, stops = merge_spans(duplicate_starts, duplicate_starts + REPEAT_WINDOW)
    span_offsets = np.searchsorted(starts, words.offsets + np.arange(len(texts) + 1))

    text_ids, window_starts = words.windows(2)
    is_letter = texts.lower().letter_bytes()
    return {
        "n_words": words.counts,
        "n_repeat_words": group_sums(stops - starts, span_offsets),
        "n_echo_words": np.bincount(
            text_ids[hashes[window_starts] == hashes[window_starts + 1]],
            minlength=len(texts),
        ),
        "n_letter_words": group_sums(
            np.logical_or.reduceat(is_letter, words.starts), words.offsets
        ),
    }


def _line_counts(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.stops) > np.searchsorted(
        words.starts, lines.starts
    )
    _, first_occurrences = np.unique(
        texts.hashes(lines)
        + counts_to_group_ids(lines.counts).view(np.uint64) * GOLDEN_GAMMA,
        return_index=True,
    )
    is_duplicate = has_word.copy()
    is_duplicate[first_occurrences] = False
    return {
        "n_lines": group_sums(has_word, lines.offsets),
        "n_dup_lines": group_sums(is_duplicate, lines.offsets),
        "dup_line_bytes": group_sums(
            (lines.stops - lines.starts) * is_duplicate, lines.offsets
        ),
    }


def compute_quality_metrics(
    documents: DataFrame,
    blocked_words: Sequence[str] = (),
    flagged_words: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``key`` and the ``MEASUREMENTS`` columns, computed over the full text of each row.

    word_chars: code points in words
    n_symbols: characters in ``#*$%&|<>``
    n_lines, n_dup_lines: lines containing a word, and how many of those duplicate an earlier line
    n_repeat_words: words covered by an 8-gram that is repeated within the text, including its first occurrence
    n_upper, n_lower: uppercase and lowercase ASCII letters
    n_letter_words: words containing an ASCII letter or a non-ASCII character
    n_echo_words: words identical to the preceding word
    n_blocked_runs: runs of consecutive ``blocked_words`` (whole words, case-insensitive)
    n_flagged_words: runs of letters that match ``flagged_words`` (case-insensitive)
    """
    flagged_hashes = np.unique(word_hashes(pa.array(flagged_words, pa.string()))[0])
    blocked_regex = "|".join(map(re.escape, blocked_words))
    patterns = {
        "n_bullet_lines": r"\n[ \t]*[-*•‣◦][ \t]",
        "n_ellipsis_lines": r"(\.\.\.|…)[ \t\r]*\n",
        "n_blocked_runs": (
            rf"(?i)\PL(({blocked_regex})\PL)+" if blocked_words else r"\b\B"
        ),
    }

    def compute_batch_metrics(texts: Texts, batch: pa.RecordBatch) -> Columns:
        words = texts.words()
        padded_texts = pc.binary_join_element_wise(
            "", batch["text"].fill_null(""), "", "\n"
        )
        match_counts = {
            name: pc.count_substring_regex(padded_texts, pattern)
            for name, pattern in patterns.items()
        }
        metrics = (
            _character_counts(texts)
            | _word_counts(texts, words)
            | _line_counts(texts, words)
            | match_counts
        )
        metrics["n_flagged_words"] = count_listed_words(batch["text"], flagged_hashes)
        return [metrics[name] for name in MEASUREMENTS]

    output_schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    return map_texts(
        ensure_parallelism(select_id_and_text(documents, document_key())),
        compute_batch_metrics,
        output_schema,
        keep=["doc_id", "key"],
    )


@dataclass(frozen=True)
class QualityLedger:
    """Quality results with one entry per input row: its metrics and a ``failures`` bitmask of failed rules.

    Null or empty text scores 0 on every metric and fails only ``too_short``. Long texts are not truncated. Rows are
    evaluated independently, so duplicate rows and rows with a null id each get an entry. A value exactly on a
    threshold passes. Empty input gives an empty ledger.
    Other columns are ignored, regardless of their names.
    """

    entries: DataFrame
    rules: Sequence[Rule] = RULES

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        rules: Sequence[Rule] = RULES,
        blocked_words: Sequence[str] = (),
        flagged_words: Sequence[str] = (),
    ) -> "QualityLedger":
        """Evaluate every rule once and store the results. This is the only step that scans the texts.

        A single match in ``blocked_words`` fails that rule. ``flagged_words`` (e.g. from ``learn_word_list``) are a
        weaker signal, so their rule fails only above a density threshold.
        """
        if not 0 < len(rules) < 64:
            raise ValueError("a ledger holds 1 to 63 rules")
        failure_bits = [
            F.when(F.expr(rule.fails_when), 1 << bit).otherwise(0).cast("long")
            for bit, rule in enumerate(rules)
        ]
        metrics = compute_quality_metrics(documents, blocked_words, flagged_words)
        return cls(
            store(metrics.withColumn("failures", reduce(operator.add, failure_bits))),
            rules,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityLedger":
        """Load a ledger written by ``save``, restoring the rules it was built with."""
        entries = spark.read.parquet(path)
        metadata = entries.schema["failures"].metadata
        return cls(entries, tuple(map(Rule, metadata["names"], metadata["tests"])))

    def save(self, path: str) -> None:
        """Write the ledger as Parquet to a new directory, storing the rule definitions in the column metadata."""
        metadata = {
            "names": [rule.name for rule in self.rules],
            "tests": [rule.fails_when for rule in self.rules],
        }
        self.entries.withMetadata("failures", metadata).write.parquet(path)

    def mask(self, policy: Policy) -> int:
        """Return the bitmask of the rules that the policy enforces."""
        rule_bits = {rule.name: 1 << bit for bit, rule in enumerate(self.rules)}
        if unknown_rules := policy.rules - rule_bits.keys():
            raise ValueError(
                f"policy {policy.version} names rules that the ledger lacks: {sorted(unknown_rules)}"
            )
        return sum(rule_bits[name] for name in policy.rules)

    def passes(self, policy: Policy) -> Column:
        """Return a boolean column that is true when an entry passes all of the policy's rules."""
        return F.col("failures").bitwiseAND(self.mask(policy)) == 0

    def failed_rules(self) -> Column:
        """Return an array column with the names of all rules that an entry fails."""
        failed_names = [
            F.when(F.getbit("failures", F.lit(bit)) == 1, rule.name)
            for bit, rule in enumerate(self.rules)
        ]
        return F.array_compact(F.array(*failed_names))

    def filter(
        self, documents: DataFrame, policy: Policy = STANDARD_POLICY
    ) -> DataFrame:
        """Filter out the documents that the policy rejects, preserving all columns."""
        return exclude_documents(documents, self.entries.filter(~self.passes(policy)))

    def ablations(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Report the effect of toggling each rule: disabling it if the policy enforces it, otherwise enabling it.

        rule, enforced: the rule name and whether the policy enforces it
        n_failed: number of documents that fail the rule
        n_changed, words_changed: number of documents whose pass/fail result would change, and their total word count
        implies: bitmask of other rules that all its failing documents also fail; if one is enforced, it is redundant

        Entries are pre-aggregated by failure bitmask. An empty ledger gives no rows.
        """
        mask = self.mask(policy)
        failure_counts = self.entries.groupBy("failures").agg(
            F.count("*").alias("n"), F.sum("n_words").alias("words")
        )
        rule_structs = [
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(1 << bit).cast("long").alias("bit"),
            )
            for bit, rule in enumerate(self.rules)
        ]
        other_failures = F.col("failures").bitwiseAND(F.bitwise_not("bit"))
        fails_rule = other_failures != F.col("failures")
        changes_result = fails_rule & (other_failures.bitwiseAND(mask) == 0)
        per_rule = failure_counts.select("*", F.inline(F.array(*rule_structs)))
        return per_rule.groupBy(
            "rule", (F.col("bit").bitwiseAND(mask) != 0).alias("enforced")
        ).agg(
            F.sum(F.when(fails_rule, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(changes_result, F.col("n")).otherwise(0)).alias("n_changed"),
            F.sum(F.when(changes_result, F.col("words")).otherwise(0)).alias(
                "words_changed"
            ),
            F.bit_and(F.when(fails_rule, other_failures)).alias("implies"),
        )
