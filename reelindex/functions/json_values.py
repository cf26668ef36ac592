"""Strict parsing of untrusted JSON using Spark's variant type. Malformed input returns null and never raises."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelindex.functions.columns import bind

# JSON number and string tokens. Possessive quantifiers prevent stack overflows on long input.
NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_CONTENT}"'
_NEXT_BARE_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({NUMBER})(?!\s*:)'
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAG = "s"


def parse_strict_json(text: Column, as_type: str = "variant") -> Column:
    """Parse ``text`` as exactly one standard JSON value, or return null. Duplicate keys are invalid.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash as a sentinel, which is parsed as the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return bind(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", as_type),
        ),
    )


def quote_numbers(text: Column) -> Column:
    """Quote every number in JSON text so that parsing preserves its original format (``1.50``)."""
    return F.regexp_replace(text, _NEXT_BARE_NUMBER, '$1"$2"')


def is_number_at(text: Column, key: str) -> Column:
    """Check whether ``key`` in the JSON object ``text`` holds a number. Numeric strings don't count."""
    zeroed = parse_strict_json(
        F.regexp_replace(text, _NEXT_BARE_NUMBER, "$1 0"), "map<string,variant>"
    )
    return F.to_json(zeroed[key]) == "0"


def members(value: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map of variants, or null for any other JSON type."""
    return F.try_variant_get(value, path, "map<string,variant>")


def is_null_or_missing(value: Column) -> Column:
    """Check whether the value is missing or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_scalar(value: Column) -> Column:
    """Check whether the value is neither an object nor an array."""
    return (
        members(value).isNull()
        & F.try_variant_get(value, "$", "array<variant>").isNull()
    )


def as_list(value: Column) -> Column:
    """Return the value as an array, wrapping non-array values. Null or missing values return null."""
    elements = F.try_variant_get(value, "$", "array<variant>")
    return F.when(~is_null_or_missing(value), F.coalesce(elements, F.array(value)))


def string_at(value: Column, path: str) -> Column:
    """Return the string at ``path``. Other JSON types are not coerced and return null."""
    value_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(value_type == "STRING", F.try_variant_get(value, path, "string"))


def to_json_with_nulls(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


@dataclass(frozen=True)
class Tolerant:
    """A JSON value that, unlike a variant, allows duplicate object keys. The last occurrence takes precedence.

    The value is stored as text and parsed one level at a time. Every string is prefixed with a tag so that, once
    unquoted, it can't be mistaken for a number, array or object. Accessors return null on a type mismatch.
    """

    text: Column

    @classmethod
    def parse(cls, text: Column) -> "Tolerant":
        """Parse like ``parse_strict_json``, but allow duplicate keys."""
        sentinel = F.xxhash64(text).cast("string")
        tagged = F.regexp_replace(text, f'"({_STRING_CONTENT})"', f'"{_STRING_TAG}$1"')
        wrapped = cls(
            F.concat(F.lit("["), tagged, F.lit(',"'), sentinel, F.lit('"]'))
        ).elements()
        return cls(
            bind(
                wrapped, lambda pair: F.when(F.get(pair, 1) == sentinel, F.get(pair, 0))
            )
        )

    def is_object(self) -> Column:
        return self.text.startswith("{").eqNullSafe(True)

    def members(self, *keys: str) -> Column:
        """Return a struct with the raw ``text`` of the object's value for each key."""
        tagged, untagged = (
            ", ".join(f"`{tag}{key}`: string" for key in keys)
            for tag in (_STRING_TAG, "")
        )
        return F.from_json(
            F.when(self.is_object(), self.text), f"struct<{tagged}>"
        ).cast(f"struct<{untagged}>")

    def elements(self) -> Column:
        """Return the raw ``text`` of each array element."""
        return F.from_json(
            bind(self.text, lambda x: F.when(x.startswith("["), x)),
            "array<string>",
            STANDARD_JSON,
        )

    def string(self) -> Column:
        return F.when(
            self.text.startswith(_STRING_TAG),
            F.substr(self.text, F.lit(len(_STRING_TAG) + 1)),
        )

    def integer(self) -> Column:
        """Return the value if it is an integer literal that fits in 32 bits, otherwise null."""
        return self.text.try_cast("int")
