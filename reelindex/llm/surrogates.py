"""Generate synthetic PII in common formats, plus non-PII hard negatives, for training a tagger.

Real examples are rare in a corpus, and pattern matching can only label the well-formed ones.
"""

import re
import string

import numpy as np

# In a template, each of these symbols expands to a random character from its alphabet, or n of them if followed by {n}.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_CHOICES = {
    "at": ["@", "@", "@", "[at]", " [at] ", "(at)", " (at) "],
    "top": ["com", "com", "org", "net", "de", "fr", "es", "io", "co.uk"],
    "gap": ["", " ", "-", "."],
}
# <word> expands to random letters, <octet> to a number from 0 to 255, and any other name to one of its ``_CHOICES``.
SURROGATE_TEMPLATES = {
    "email": [
        "<word><at><word>.<top>",
        "<word>.<word><at><word>.<top>",
        "<word>.##<at><word>#.<word>.<top>",
        "<word>_<word>##<at><word>-<word>.<top>",
    ],
    "ip": ["<octet>.<octet>.<octet>.<octet>"] * 2
    + [":".join(["~{4}"] * 8), "~{4}:~{3}::~{4}:~{3}:~{4}"],
    "card": [
        "#{16}",
        "#{16}",
        "#{15}",
        "#{4} #{4} #{4} #{4}",
        "#{4}-#{4}-#{4}-#{4}",
        "#{4} #{6} #{5}",
    ],
    "phone": [
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+##<gap>###<gap>#{7}",
        "+## ## #### ####",
        "0# ## ## ## ##",
    ],
    "key": ["~{32}", "~{40}", "~{40}", "~{64}", "^{24}", "*{40}"],
    None: [
        "#",
        "##",
        "###",
        "####",
        "#{6}",
        "#.#",
        "#.#.##",
        "##.##",
        "$#,###.##",
        "#,###,###",
        "##%",
        "##:##",
        "##:##:##",
        "20##-##-##",
        "##/##/19##",
        "19##-20##",
        "<word>.<top>",
        "@<word>",
        "<word><word><word><word>",
    ],
}
_PLACEHOLDER = re.compile(r"<(\w+)>|([#~^*])(?:\{(\d+)\})?")
_UPPER_CASE_SHARE = 0.1


def _random_choice[Item](items: list[Item] | str, rng: np.random.Generator) -> Item:
    return items[rng.integers(len(items))]


def invent(rng: np.random.Generator) -> tuple[str | None, str]:
    """Return a random PII type (None for a hard negative) and a value generated from its ``SURROGATE_TEMPLATES``."""

    def generate_string(alphabet: str, length: int) -> str:
        return "".join(
            alphabet[index] for index in rng.integers(len(alphabet), size=length)
        )

    def expand_placeholder(placeholder: re.Match) -> str:
        name, symbol, count = placeholder.groups()
        if symbol:
            return generate_string(_PLACEHOLDER_ALPHABETS[symbol], int(count or 1))
        if name == "word":
            return generate_string(string.ascii_lowercase, rng.integers(2, 11))
        return (
            str(rng.integers(256))
            if name == "octet"
            else _random_choice(_CHOICES[name], rng)
        )

    pii_type = _random_choice([*SURROGATE_TEMPLATES, None], rng)
    value = _PLACEHOLDER.sub(
        expand_placeholder, _random_choice(SURROGATE_TEMPLATES[pii_type], rng)
    )
    return pii_type, value.upper() if rng.random() < _UPPER_CASE_SHARE else value
