"""English and Russian stemmers implemented as chains of ``regexp_replace``.

Both algorithms rewrite a suffix if the preceding stem meets a condition. The word is therefore
reversed first: each rule becomes a pattern anchored at the start, which fails fast when it doesn't
apply, and its condition becomes a lookahead. Input must be lowercase.

See M. F. Porter, "An algorithm for suffix stripping" (1980) and "Snowball: a language for stemming
algorithms" (2001).
"""

from collections.abc import Iterable, Mapping
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGLISH_VOWELS = "aeiouy"
RUSSIAN_VOWELS = "аеиоуыэюя"

# Porter steps 2 and 3 (suffix: replacement) and step 4 (suffixes to remove).
PORTER_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
PORTER_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
PORTER_STEP_4 = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize"
)

# Snowball's Russian suffix classes. Suffixes in a class's first group match only after а or я.
GERUND = ("в вши вшись", "ив ивши ившись ыв ывши ывшись")
ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE = ("ем нн вш ющ щ", "ивш ывш ующ")
REFLEXIVE = "ся сь"
VERB = (
    "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь "
    "ую ю",
)
NOUN = (
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю "
    "ия ья я"
)
SUPERLATIVE = "ейш ейше"
DERIVATIONAL = "ост ость"

Rewrite = tuple[str, str]


def _suffix_pattern(suffixes: str) -> str:
    """Build a pattern that matches any of the space-separated suffixes in a reversed word, longest first."""
    return f"(?:{'|'.join(suffix[::-1] for suffix in sorted(suffixes.split(), key=len, reverse=True))})"


def _stem_has_vowel(vowels: str) -> str:
    return f"(?=[^{vowels}]*+[{vowels}])"


def _stem_has_min_measure(min_measure: int, vowels: str) -> str:
    """Build a lookahead that requires at least ``min_measure`` vowel-to-consonant transitions in the stem."""
    return f"(?=[{vowels}]*+" + f"[^{vowels}]++[{vowels}]++" * min_measure + ")"


def _combine_removal_steps(*patterns: str) -> Rewrite:
    """Combine consecutive removal-only steps into a single rewrite."""
    return "".join(f"(?:{pattern})?+" for pattern in patterns), ""


def _replaced_suffix_pattern(rules: Mapping[str, str], adding: str) -> str:
    """Build a pattern for the characters removed by the rules that then append ``adding``.

    Only the longest matching suffix across all rules is considered, and its stem must have a measure of at least 1.
    """
    removal_patterns = []
    for suffix in sorted(rules, key=len, reverse=True):
        shared_prefix = commonprefix([suffix, rules[suffix]])
        if rules[suffix] == shared_prefix + adding:
            removal_patterns.append(
                f"{suffix[len(shared_prefix):][::-1]}(?={shared_prefix[::-1]})"
            )
    return f"(?=(?>{_suffix_pattern(' '.join(rules))}){_stem_has_min_measure(1, ENGLISH_VOWELS)})(?:{'|'.join(removal_patterns)})"


def _porter_rewrites() -> list[Rewrite]:
    vowels = ENGLISH_VOWELS
    has_vowel = _stem_has_vowel(vowels)
    min_measure_1 = _stem_has_min_measure(1, vowels)
    min_measure_2 = _stem_has_min_measure(2, vowels)
    short_stem = f"[^{vowels}wxY][{vowels}][^{vowels}]++$"
    ed_or_ing = f"(?!{_suffix_pattern('eed')}){_suffix_pattern('ed ing')}{has_vowel}"
    doubled_consonant = f"([^{vowels}lsz])(?=\\1)|Y(?=y)"
    return [
        (f"{_suffix_pattern('es')}(?=ss|i)|s(?!s)", ""),
        (f"{ed_or_ing}(?={_suffix_pattern('at bl iz')}|{short_stem})", "e"),
        (f"d(?=ee{min_measure_1})|{ed_or_ing}(?:{doubled_consonant})?", ""),
        (f"[yY]{has_vowel}", "i"),
        (_replaced_suffix_pattern(PORTER_STEP_2, adding="le"), "le"),
        (_replaced_suffix_pattern(PORTER_STEP_2, adding="e"), "e"),
        _combine_removal_steps(
            _replaced_suffix_pattern(PORTER_STEP_2, adding=""),
            _replaced_suffix_pattern(PORTER_STEP_3, adding=""),
            f"(?>{_suffix_pattern(PORTER_STEP_4)}|{_suffix_pattern('ion')}(?=[st])){min_measure_2}",
            f"e{min_measure_1}(?!{short_stem})",
            f"l(?=l){min_measure_2}",
        ),
    ]


def _russian_rewrites() -> list[Rewrite]:
    after_vowel = _stem_has_vowel(RUSSIAN_VOWELS)

    def suffix_rule(suffixes: str) -> str:
        return _suffix_pattern(suffixes) + after_vowel

    def grouped_rule(group_1: str, group_2: str) -> str:
        return f"(?:{_suffix_pattern(group_1)}(?=[ая]{after_vowel})|{suffix_rule(group_2)})"

    inflection = f"{suffix_rule(ADJECTIVE)}{grouped_rule(*PARTICIPLE)}?|{grouped_rule(*VERB)}|{suffix_rule(NOUN)}"
    doubled_n = f"н(?=н{after_vowel})"
    return [
        _combine_removal_steps(
            f"{grouped_rule(*GERUND)}|(?:{suffix_rule(REFLEXIVE)})?+(?:{inflection})?+",
            suffix_rule("и"),
            _suffix_pattern(DERIVATIONAL) + _stem_has_min_measure(2, RUSSIAN_VOWELS),
            f"{suffix_rule(SUPERLATIVE)}(?:{doubled_n})?|{doubled_n}|{suffix_rule('ь')}",
        )
    ]


def _apply_suffix_rewrites(word: Column, rewrites: Iterable[Rewrite]) -> Column:
    reversed_word = F.reverse(word)
    for pattern, replacement in rewrites:
        reversed_word = F.regexp_replace(
            reversed_word, f"^(?:{pattern})", replacement[::-1]
        )
    return F.reverse(reversed_word)


def porter_stem(word: Column) -> Column:
    """Return the Porter stem. Words shorter than three characters are unchanged."""
    # Mark a y that acts as a consonant as Y while the rules are applied.
    marked = F.when(
        word.contains("y"), F.regexp_replace(word, f"(^|[{ENGLISH_VOWELS}])y", "$1Y")
    )
    stem = F.replace(
        _apply_suffix_rewrites(marked.otherwise(word), _porter_rewrites()),
        F.lit("Y"),
        F.lit("y"),
    )
    return F.when(
        F.substring(word, -1, 1).between("a", "z") & (F.length(word) >= 3), stem
    ).otherwise(word)


def drop_possessive(word: Column) -> Column:
    """Strip a trailing possessive 's, written with a straight or curly apostrophe."""
    is_possessive = word.endswith("'s") | word.endswith("’s")
    return F.when(is_possessive, F.substring(word, 1, F.length(word) - 2)).otherwise(
        word
    )


def russian_stem(word: Column) -> Column:
    """Return the Snowball Russian stem, normalizing ё to е."""
    normalized = F.replace(word, F.lit("ё"), F.lit("е"))
    ends_in_cyrillic = F.substring(word, -1, 1).between("а", "ё")
    return F.when(
        ends_in_cyrillic, _apply_suffix_rewrites(normalized, _russian_rewrites())
    ).otherwise(normalized)
