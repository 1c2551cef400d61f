"""Strict, typed parsing of the top-level keys of JSON objects.

Plain `from_json` is too permissive for validation: it coerces the number 7 to the string "7" and
the string "NaN" to a number, ignores text after the closing brace, and cannot distinguish a missing
key from a null value. It is therefore applied directly only to input matching a fast-path regex,
which covers nearly all rows. For the rest, each token is first validated and tagged with its type
to preserve these distinctions.
"""

import operator
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDED_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?(?:[eE][+-]?\d{1,3}+)?"
ANY_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|-?Infinity|NaN"
# Q is a placeholder for the quote character.
STRING_PATTERN = r'Q(?:[^Q\\\x00-\x1f]++|\\[Q"\\/bfnrt]|\\u\p{XDigit}{4})*+Q'
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
TYPE_TAGS = {"string": "s", "double": "d"}
# Spark rejects very long keys. No expected key approaches this limit, even when fully escaped.
MAX_KEY_LENGTH = 10_000


def parse_json_object(
    text: Column, field_types: Mapping[str, str], *, single_quotes: bool
) -> Column:
    """Parse the given keys into a struct, or null if the text is not exactly one JSON object.

    `field_types` maps each key to 'string' or 'double'; a value of any other type becomes null. The
    `complete` field indicates whether all keys are present. The result is a single-row generator
    and must be selected as its own column, which prevents the optimizer from inlining the parser
    into each downstream filter.
    """
    options = {"allowSingleQuotes": str(single_quotes).lower()}
    schema = ", ".join(f"`{key}` {dtype}" for key, dtype in field_types.items())
    quotes = "\"'" if single_quotes else '"'
    use_fast_path = text.rlike(_fast_path_pattern(field_types, quotes))
    fast_result = F.from_json(text, f"{schema}, complete boolean", options)
    parsed = F.when(
        use_fast_path,
        F.transform(
            F.array(fast_result), lambda row: row.withField("complete", F.lit(True))
        ),
    )
    return F.explode(parsed.otherwise(_parse_strictly(text, field_types, quotes)))


def first_validation_error(document: Column, checks: Mapping[str, Column]) -> Column:
    """Return 'malformed', 'missing_field', or 'invalid_<key>' for the first false or null check."""
    error = F.when(document.isNull(), "malformed").when(
        ~document["complete"], "missing_field"
    )
    for key, is_valid in checks.items():
        error = error.when(~is_valid.eqNullSafe(True), f"invalid_{key}")
    return error


def _fast_path_pattern(field_types: Mapping[str, str], quotes: str) -> str:
    """Build a regex for objects with exactly these keys in order and simple, well-typed values."""

    def quoted(content: str) -> str:
        return (
            "(?:"
            + "|".join(quote + content.format(quote) + quote for quote in quotes)
            + ")"
        )

    value_patterns = {
        "double": BOUNDED_NUMBER_PATTERN,
        "string": quoted(r"[^{}\\\x00-\x1f]*+"),
    }
    members = (
        f"{quoted(re.escape(key))}: ?{value_patterns[dtype]}"
        for key, dtype in field_types.items()
    )
    return r"\A\{" + ", ?".join(members) + r"\}\z"


def _token_pattern(quotes: str) -> str:
    """Build a regex for a JSON token (group 1) and trailing whitespace, rejecting numeric keys."""
    string_patterns = (STRING_PATTERN.replace("Q", quote) for quote in quotes)
    non_string_pattern = rf"[\[\]{{}}:,]|true|false|null|(?:{ANY_NUMBER_PATTERN})(?!{WHITESPACE_PATTERN}:)"
    return f"({'|'.join(string_patterns)}|{non_string_pattern}){WHITESPACE_PATTERN}"


def _to_tagged_json(tokens: Column) -> Column:
    """Serialize tokens as null-free JSON, encoding strings and numbers as type-tagged strings."""

    def tag_token(token: Column, index: Column) -> Column:
        first_char = F.left(token, F.lit(1))
        is_long_key = (F.octet_length(token) > MAX_KEY_LENGTH) & (
            F.get(tokens, index + 1) == ":"
        )
        return (
            F.when(first_char.isin(*"[]{}:,"), token)
            .when(first_char.isin(*"tfn"), "false")
            .when(is_long_key, '""')
            .when(
                first_char.isin('"', "'"),
                F.overlay(token, F.lit(TYPE_TAGS["string"]), 2, 0),
            )
            .otherwise(F.concat(F.lit('"' + TYPE_TAGS["double"]), token, F.lit('"')))
        )

    return F.array_join(F.transform(tokens, tag_token), " ")


def _parse_strictly(
    text: Column, field_types: Mapping[str, str], quotes: str
) -> Column:
    """Parse token by token, returning the `parse_json_object` result in a single-element array."""
    token_pattern = _token_pattern(quotes)
    fields = ", ".join(f"`{TYPE_TAGS['string']}{key}`: string" for key in field_types)

    def parse_tokens(tokens: Column) -> Column:
        # Append a sentinel whose untagged key cannot come from the input. It is the second
        # element only if the input is a single object.
        json_array = F.concat(
            F.lit("["), _to_tagged_json(tokens), F.lit(', {"end": true}]')
        )
        return F.from_json(json_array, f"array<struct<{fields}, end: boolean>>")

    def extract_fields(items: Column) -> Column:
        tagged = {key: items[0][TYPE_TAGS["string"] + key] for key in field_types}
        values = (
            _cast_tagged_value(tagged[key], dtype).alias(key)
            for key, dtype in field_types.items()
        )
        is_complete = reduce(
            operator.and_, (value.isNotNull() for value in tagged.values())
        )
        return F.when(
            F.get(items, 1)["end"], F.struct(*values, is_complete.alias("complete"))
        )

    has_valid_tokens = text.rlike(
        rf"\A{WHITESPACE_PATTERN}(?=\{{)(?:{token_pattern})++\z"
    )
    tokens = F.when(
        has_valid_tokens, F.regexp_extract_all(text, F.lit(token_pattern), 1)
    )
    return F.transform(F.transform(F.array(tokens), parse_tokens), extract_fields)


def _cast_tagged_value(tagged: Column, dtype: str) -> Column:
    return F.when(
        tagged.startswith(TYPE_TAGS[dtype]), F.substr(tagged, F.lit(2)).try_cast(dtype)
    )
