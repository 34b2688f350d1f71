"""Strict parsers for string columns. Invalid input returns null instead of raising."""

import sys
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp and number formats. Spark's casts are more lenient (a bare year, an offset,
# "NaN", surrounding whitespace), so the format is checked first and the cast only rejects
# out-of-range values.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_TIME_PATTERN = r"[T ]\d{1,2}:\d{1,2}:\d{1,2}"
TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\.\d{{1,6}})?)?\z"
WHOLE_SECOND_PATTERN = rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"
ISO_PATTERN = r"\A\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"

# Randomly generated per process so that it cannot collide with input data.
_SENTINEL = f"m{uuid.uuid4().hex}"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NON_STRING_VALUE = r'\s*+:\s*+[^"n]'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_JSON_STRING}")*+)({_JSON_NUMBER})(?=\s*+[,\]}}])'
_NEXT_NON_STRING_MEMBER = (
    rf'\G((?:[^"]++|{_JSON_STRING}"(?!{_NON_STRING_VALUE}))*+{_JSON_STRING})"'
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_time(text: Column) -> Column:
    """Parse `yyyy-M-d` as `timestamp_ntz`, with optional `H:m:s` and up to 6 fractional digits."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(NUMBER_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def matches_iso_format(text: Column) -> Column:
    """Check for the ISO timestamp format. Dates are not validated, so 30 February passes."""
    return text.rlike(ISO_PATTERN)


def normalize_to_iso(text: Column) -> Column:
    """Format a valid whole-second timestamp, zero-padded or not, as `yyyy-MM-ddTHH:mm:ss.000`."""
    # Cast to string because `date_format` would apply the session time zone.
    padded = text.try_cast("timestamp_ntz").cast("string")
    iso = F.concat(F.translate(padded, " ", "T"), F.lit(".000"))
    return F.when(text.rlike(WHOLE_SECOND_PATTERN), iso)


def parse_json(text: Column, schema: str) -> Column:
    """Parse exactly one JSON document matching `schema`, or return null.

    On its own, `from_json` ignores trailing text, coerces an object to a single-element array and
    returns partial results. Wrapping the input in an envelope turns each case into an error. The
    parsed envelope must contain exactly its two sentinel keys, which the input cannot forge.
    """
    prefix = f'{{"envelope":{{"{_SENTINEL}<":['
    suffix = f'],"{_SENTINEL}>":null}}}}'
    wrapped = F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)),
        f"envelope map<string, array<{schema}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        documents = parsed["envelope"][f"{_SENTINEL}<"]
        keys_match = F.map_keys(parsed["envelope"]) == F.lit(
            [f"{_SENTINEL}<", f"{_SENTINEL}>"]
        )
        is_valid = keys_match & parsed["corrupt"].isNull() & (F.size(documents) == 1)
        return F.when(is_valid, documents[0])

    # Bind the envelope to a lambda variable so that repeated references parse the JSON only once.
    return F.transform(F.array(wrapped), unwrap)[0]


def escape_json_members(text: Column) -> Column:
    """Escape JSON so its objects can be parsed as string maps and read by `decode_json_member`.

    Spark would otherwise round-trip numbers through a double and conflate `true` with `"true"`.
    Numbers become sentinel-prefixed strings, and keys of non-string members get a sentinel suffix.
    """
    with_tagged_keys = F.regexp_replace(
        text, _NEXT_NON_STRING_MEMBER, f'$1{_SENTINEL}"'
    )
    escaped = F.regexp_replace(with_tagged_keys, _NEXT_NUMBER, f'$1"{_SENTINEL}=$2"')
    return F.when(text.rlike(f'"{_NON_STRING_VALUE}'), escaped).otherwise(text)


def decode_json_member(name: Column, value: Column) -> Column:
    """Decode a member escaped by `escape_json_members`.

    Returns a struct of its lowercased `name`, `text` and JSON `type`. Non-string values are
    rendered as compact JSON, with numbers and members preserved as in the source.
    """

    def build_member(name: Column, text: Column, json_type: Column) -> Column:
        return F.struct(
            F.lower(name).alias("name"), text.alias("text"), json_type.alias("type")
        )

    json_type = (
        F.when(value.startswith(_SENTINEL), "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )
    unescaped = F.regexp_replace(value, f'"{_SENTINEL}=([^"]++)"|{_SENTINEL}=?', "$1")
    non_string = build_member(
        F.substring_index(name, _SENTINEL, 1), unescaped, json_type
    )
    return F.when(name.endswith(_SENTINEL), non_string).otherwise(
        build_member(name, value, F.lit("string"))
    )
