"""English and Russian text analysis: tokenize text and convert tokens to index terms."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelindex.functions.stemming import drop_possessive, porter_stem, russian_stem

# Letters, marks, numbers and underscores; a single apostrophe or full stop between two runs joins them into one token.
_WORD = r"[\p{L}\p{M}\p{N}_]++"
TOKEN_PATTERN = rf"{_WORD}(?:['’.]{_WORD})*+"

# Two orderings of the same filters. "pilot's" becomes "pilot'" if the stemmer runs first, and "pilot" otherwise.
STEMMER_FIRST = (
    "english_stop",
    "english_stem",
    "possessive",
    "russian_stop",
    "russian_stem",
)
POSSESSIVE_FIRST = (
    "english_stop",
    "possessive",
    "english_stem",
    "russian_stop",
    "russian_stem",
)


def lower_case(text: Column) -> Column:
    """Lowercase with the default Unicode case mapping. Plain ``lower`` would depend on the executor's JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, preserving order. Return null for null input."""
    return F.regexp_extract_all(lower_case(text), F.lit(TOKEN_PATTERN), 0)


@dataclass(frozen=True)
class Analyzer:
    """Stop word lists and an ordered token filter chain. Documents and queries must use the same analyzer."""

    english_stop_words: frozenset[str] = frozenset()
    russian_stop_words: frozenset[str] = frozenset()
    filters: tuple[str, ...] = STEMMER_FIRST

    def __post_init__(self):
        unknown = set(self.filters) - set(STEMMER_FIRST)
        if unknown:
            raise ValueError(
                f"unknown filters {sorted(unknown)}; choose from {STEMMER_FIRST}"
            )

    def filter_tokens(self, words: Column) -> Column:
        """Map each token to its index term. Stop words become null to preserve token positions."""
        token_filters = {
            "english_stop": lambda word: F.when(
                ~is_in_words(word, self.english_stop_words), word
            ),
            "english_stem": porter_stem,
            "possessive": drop_possessive,
            "russian_stop": lambda word: F.when(
                ~is_in_words(word, self.russian_stop_words), word
            ),
            "russian_stem": russian_stem,
        }
        for name in self.filters:
            words = F.transform(words, token_filters[name])
        return words

    def positioned_terms(self, text: Column) -> Column:
        """Return the terms indexed by token position, with null in place of stop words."""
        return self.filter_tokens(tokens(text))

    def terms(self, text: Column) -> Column:
        """Return the terms in order, including duplicates."""
        return F.array_compact(self.positioned_terms(text))

    def distinct_terms(self, text: Column) -> Column:
        """Return the distinct terms. Tokens are deduplicated first, so each is stemmed only once."""
        return F.array_distinct(
            F.array_compact(self.filter_tokens(F.array_distinct(tokens(text))))
        )


def is_in_words(token: Column, words: frozenset[str]) -> Column:
    return token.isin(sorted(words))
