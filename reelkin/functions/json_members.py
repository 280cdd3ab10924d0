"""Parse JSON object members while preserving each value's type and literal text.

``from_json`` alone cannot validate a document: read as text, ``7``, ``"7"`` and ``true`` look like
strings, long decimals are rounded, and anything after the first object is ignored. So before
parsing, each string is prefixed with a marker and each number is converted to a string with a
trailing marker. A *token* is a member's value in that encoding: ``'seven``, ``7.0'``, ``true``,
``[...]``, ``{...}`` or null.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from reelkin.functions.numbers import finite_number, whole_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TOKEN_MARKER = "'"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.?)*+)(?:"|\z)'
_NUMBER_PATTERN = (
    r"(?<=[:,\[\s])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_json_members(text: Column) -> Column:
    """Return a map of marked keys to tokens, or null unless ``text`` is exactly one JSON object."""
    marked = regexp_replace(
        text, f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}", f'"$2{_TOKEN_MARKER}$1"'
    )
    # Append a sentinel object with the only unmarked key. It is the second element only if the
    # input has no trailing content.
    wrapped = concat(lit("["), marked, lit(',{"end":""}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def get_single_object(objects: Column) -> Column:
        return when(map_contains_key(get(objects, 1), "end"), get(objects, 0))

    # Bind the result to a lambda argument so the JSON is parsed once despite being used twice.
    return get(transform(array(parsed), get_single_object), 0)


def parse_json_object(text: Column, schema: StructType | str) -> Column:
    """Apply ``from_json``, returning null unless ``text`` is exactly one JSON object."""
    return from_json(
        when(parse_json_members(text).isNotNull(), text), schema, _STRICT_JSON_OPTIONS
    )


def get_member_keys(members: Column) -> Column:
    """Return the distinct keys of an object."""
    return array_distinct(transform(map_keys(members), _get_string_content))


def has_unexpected_keys(members: Column, allowed_keys: list[str]) -> Column:
    """Check whether an object has a key that is not in ``allowed_keys`` (case-sensitive)."""
    extra_keys = reduce(
        array_remove, (_TOKEN_MARKER + key for key in allowed_keys), map_keys(members)
    )
    return size(extra_keys) > 0


def get_token(members: Column, key: Column | str) -> Column:
    """Return the token for ``key``, or null if missing. Duplicate keys use the last value."""
    reverse_pos = array_position(
        reverse(map_keys(members)), concat(lit(_TOKEN_MARKER), lit(key))
    )
    return when(
        reverse_pos > 0, element_at(map_values(members), -reverse_pos.cast("int"))
    )


def get_token_type(token: Column) -> Column:
    """Return null, string, integer, float, array, object or boolean. ``10.0`` is a float."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_TOKEN_MARKER), "string")
        .when(_is_integer(token), "integer")
        .when(token.endswith(_TOKEN_MARKER), "float")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .otherwise("boolean")
    )


def as_identifier(token: Column) -> Column:
    """Return the text of a string or integer token, or null for any other type."""
    return when(
        token.startswith(_TOKEN_MARKER) | _is_integer(token), token_to_text(token)
    )


def as_whole_number(token: Column) -> Column:
    """Convert a number or numeric string to a bigint, or null if it does not convert exactly."""
    return whole_number(token_to_text(token))


def token_to_int(token: Column) -> Column:
    """Parse an unquoted 32-bit integer with no fraction or exponent; otherwise return null."""
    return when(_is_integer(token), token_to_text(token).try_cast("int"))


def as_finite_number(token: Column) -> Column:
    """Convert a number or numeric string to a finite double; otherwise return null."""
    return finite_number(token_to_text(token))


def token_to_text(token: Column) -> Column:
    """Return a string's content or a number's literal text, or null for any other type."""
    number_literal = when(
        token.endswith(_TOKEN_MARKER), substring_index(token, _TOKEN_MARKER, 1)
    )
    return when(token.startswith(_TOKEN_MARKER), _get_string_content(token)).otherwise(
        number_literal
    )


def token_to_json(token: Column) -> Column:
    """Serialize a token back to JSON, stripping the markers."""
    marker_pattern = (
        rf'(?s)("){_TOKEN_MARKER}((?:[^"\\]++|\\.)*+")|"([^"]*){_TOKEN_MARKER}"'
    )
    return (
        when(token.isNull(), "null")
        .when(
            token.startswith(_TOKEN_MARKER),
            quote_json_string(_get_string_content(token)),
        )
        .otherwise(
            coalesce(
                token_to_text(token), regexp_replace(token, marker_pattern, "$1$2$3")
            )
        )
    )


def quote_json_string(text: Column) -> Column:
    """Quote and escape text as a JSON string."""
    return regexp_replace(to_json(array(text)), r"\A\[|\]\z", "")


def _is_integer(token: Column) -> Column:
    return token.rlike(rf"\A-?\d++{_TOKEN_MARKER}")


def _get_string_content(token: Column) -> Column:
    return substr(token, lit(2))
