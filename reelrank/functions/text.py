"""Column expressions for cleaning and parsing free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.control import evaluate_once

_SPACE = r"\p{IsWhite_Space}"
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _JSON_SPACE
)
_JSON_STRING_ARRAY = (
    rf"^{_JSON_SPACE}\[{_JSON_SPACE}"
    rf"(?:{_JSON_STRING}(?:,{_JSON_SPACE}{_JSON_STRING})*+)?\]{_JSON_SPACE}\z"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_digits(text: Column, max_length: int) -> Column:
    """Check whether the text consists solely of 1 to ``max_length`` ASCII digits."""
    return text.rlike(rf"^[0-9]{{1,{max_length}}}\z")


def digits_to_number(text: Column, max_length: int) -> Column:
    """Parse 1 to ``max_length`` ASCII digits as a long; null for any other text."""
    return F.when(is_digits(text, max_length), text.try_cast("long"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, keeping duplicates; empty for null."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{N}]+"), 0)


def json_string_array(text: Column) -> Column:
    """Parse a JSON array containing only strings; null for any other input."""
    return F.when(text.rlike(_JSON_STRING_ARRAY), F.from_json(text, "array<string>"))


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse the DDL ``fields`` from exactly one well-formed JSON object; null for any other input.

    ``from_json`` alone ignores content after the first value and cannot distinguish malformed JSON
    from ``{}``. To detect both, the text is parsed as the first element of an array whose second
    element is a sentinel, which is only reached if the object has no trailing content.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_end":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, f"array<struct<{fields}, _end string>>", _STRICT_JSON)
    return evaluate_once(
        parsed,
        lambda values: F.when(F.get(values, 1)["_end"] == sentinel, F.get(values, 0)),
    )
