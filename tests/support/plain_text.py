"""Reference analyzer that follows the published algorithms step by step, used to verify the column expressions."""

import math
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

import regex

from reelindex.functions import stemming as rules
from reelindex.operators.corpus import TEXT_FIELDS
from tests.support.tables import load


def tokens(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*", (text or "").lower()
    )


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _porter_measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _longest_suffix(word: str, suffixes) -> str:
    return max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )


def _porter_step_1(word: str) -> str:
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif word.endswith("s") and not word.endswith("ss"):
        word = word[:-1]
    suffix = _longest_suffix(word, ["eed", "ed", "ing"])
    if suffix == "eed":
        word = word[:-1] if _porter_measure(word[:-3]) else word
    elif suffix and "v" in _consonant_vowel_pattern(word.removesuffix(suffix)):
        word = word.removesuffix(suffix)
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word[-2:] == word[-1] * 2 and _consonant_vowel_pattern(word).endswith("c"):
            word = word if word[-1] in "lsz" else word[:-1]
        elif _porter_measure(word) == 1 and _ends_with_cvc(word):
            word += "e"
    return (
        word[:-1] + "i"
        if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1])
        else word
    )


@cache
def porter(word: str) -> str:
    if len(word) < 3:
        return word
    word = _porter_step_1(word)
    for replacements in (rules.PORTER_STEP_2, rules.PORTER_STEP_3):
        suffix = _longest_suffix(word, replacements)
        if suffix and _porter_measure(word.removesuffix(suffix)):
            word = word.removesuffix(suffix) + replacements[suffix]
    suffix = (
        "ion"
        if word.endswith(("sion", "tion"))
        else _longest_suffix(word, rules.PORTER_STEP_4.split())
    )
    if _porter_measure(word.removesuffix(suffix)) > 1:
        word = word.removesuffix(suffix)
    if word.endswith("e") and (
        _porter_measure(word) > 1
        or (_porter_measure(word) == 1 and not _ends_with_cvc(word[:-1]))
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _porter_measure(word) > 1 else word


def _strip_suffix(
    region: str, suffixes_after_a: str, unconditional_suffixes: str
) -> str | None:
    """Strip the longest matching suffix of a class from the region, or return None if the class doesn't apply."""
    suffix = _longest_suffix(
        region, f"{suffixes_after_a} {unconditional_suffixes}".split()
    )
    stem = region.removesuffix(suffix)
    return (
        stem
        if suffix
        and (suffix in unconditional_suffixes.split() or stem.endswith(("а", "я")))
        else None
    )


def _strip_inflection(region: str) -> str:
    if (stem := _strip_suffix(region, *rules.GERUND)) is not None:
        return stem
    region = region.removesuffix(_longest_suffix(region, rules.REFLEXIVE.split()))
    if (stem := _strip_suffix(region, "", rules.ADJECTIVE)) is not None:
        candidates = [_strip_suffix(stem, *rules.PARTICIPLE), stem]
    else:
        candidates = [
            _strip_suffix(region, *rules.VERB),
            _strip_suffix(region, "", rules.NOUN),
            region,
        ]
    return next(candidate for candidate in candidates if candidate is not None)


@cache
def russian(word: str) -> str:
    word = word.replace("ё", "е")
    pattern = "".join("v" if letter in rules.RUSSIAN_VOWELS else "c" for letter in word)
    if "v" not in pattern:
        return word
    prefix = word[: pattern.index("v") + 1]
    region = _strip_inflection(word[len(prefix) :]).removesuffix("и")
    stem = region.removesuffix(_longest_suffix(region, rules.DERIVATIONAL.split()))
    if pattern[: len(prefix + stem)].count("vc") >= 2:
        region = stem
    if region.endswith("ь"):
        return prefix + region[:-1]
    region = region.removesuffix(_longest_suffix(region, rules.SUPERLATIVE.split()))
    return prefix + (region[:-1] if region.endswith("нн") else region)


def strip_possessive(word: str) -> str:
    return word[:-2] if word.endswith(("'s", "’s")) else word


class ReferenceAnalyzer:
    def __init__(self, source_dir: str, possessive_first: bool = False):
        self.stop_words = {
            (row["word"], row["lang"]) for row in load(source_dir, "stop_words")
        }
        self.possessive_first = possessive_first

    def is_stop_word(self, token: str) -> bool:
        return (token, "en") in self.stop_words or (token, "ru") in self.stop_words

    def term(self, token: str) -> str | None:
        stem = (
            porter(strip_possessive(token))
            if self.possessive_first
            else strip_possessive(porter(token))
        )
        return (
            None
            if (token, "en") in self.stop_words or (stem, "ru") in self.stop_words
            else russian(stem)
        )

    def positioned(self, text: str | None) -> dict[int, str]:
        return {
            pos: term
            for pos, term in enumerate(map(self.term, tokens(text)))
            if term is not None
        }

    def terms(self, *texts: str | None) -> list[str]:
        return [term for text in texts for term in self.positioned(text).values()]


class ReferenceBM25Ranker:
    """BM25 ranker that exhaustively scores every match in the indexed titles and descriptions."""

    def __init__(self, source_dir: str):
        self.analyzer = ReferenceAnalyzer(source_dir)
        self.weights = defaultdict(Counter)
        for field in ("title", "description"):
            counts_by_film = {
                row["id"]: Counter(self.analyzer.terms(row[field]))
                for row in load(source_dir, "movie_index")
            }
            lengths = [
                term_counts.total()
                for term_counts in counts_by_film.values()
                if term_counts
            ]
            doc_freq = Counter(
                term for term_counts in counts_by_film.values() for term in term_counts
            )
            mean_length = fmean(lengths or [1])
            for film_id, term_counts in counts_by_film.items():
                norm = 1.2 * (0.25 + 0.75 * term_counts.total() / mean_length)
                for term, tf in term_counts.items():
                    idf = math.log(
                        1
                        + (len(lengths) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
                    )
                    self.weights[term][film_id] += idf * 2.2 * tf / (tf + norm)

    def hits(self, query: str | None) -> list[tuple[str, float]]:
        """Return all matching (id, score) pairs in descending score order."""
        scores = sum(
            (self.weights[term] for term in set(self.analyzer.terms(query))), Counter()
        )
        return sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))


def get_field_texts(document: dict, field: str) -> list[str | None]:
    if field in ("title", "description"):
        return [document[field]]
    column, _, subfield = field.partition(".")
    return [
        entry[subfield] if subfield and entry else entry
        for entry in document[column] or []
    ]


def build_token_rows(documents: list[dict]) -> list[tuple]:
    return [
        (document["id"], field, element_index, pos, token)
        for document in documents
        for field in TEXT_FIELDS
        for element_index, text in enumerate(get_field_texts(document, field))
        for pos, token in enumerate(tokens(text))
    ]
