"""Strictly typed parsing of JSON objects.

``from_json`` coerces types, converts some numbers through doubles and ignores trailing content after
the first value. This module parses known fields as variants to preserve their JSON types, and parses
numbers from their original literals. Unknown fields are only checked for syntax.

Full parsing is slow, so most objects take a fast path. A *compact* object matches ``to_json`` output:
each field appears once and in order, with no whitespace between tokens, nulls or escapes. A single
regex validates such an object, and its values are then extracted by splitting on quotes.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from arqueo.functions.numbers import MONEY, to_decimal
from arqueo.functions.text import concat_parts
from arqueo.operators.projection import evaluate_once


class JsonType(NamedTuple):
    """A JSON field type: its Spark SQL type, whether it is quoted, and the regex for its compact form."""

    sql_type: str
    is_quoted: bool
    compact: str
    has_other_spellings: bool = True
    compact_always_fits: bool = True


class JsonField(NamedTuple):
    """Mapping from a JSON field to its output column."""

    json_name: str
    column: str
    json_type: JsonType


# Printable ASCII except quote and backslash. Java matches an enumerated character class faster than ranges.
_UNESCAPED = "".join(
    re.escape(chr(code)) for code in range(0x20, 0x7F) if chr(code) not in '"\\'
)
# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

TEXT = JsonType("string", True, f"[{_UNESCAPED}]*")
INTEGER = JsonType("bigint", False, r"-?(?:0|[1-9]\d{0,17})")
AMOUNT = JsonType(MONEY, False, r"-?(?:0|[1-9]\d{0,15})(?:\.\d\d?)?")
LOCAL_TIME = JsonType(
    "timestamp_ntz",
    True,
    r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?",
    has_other_spellings=False,
    compact_always_fits=False,
)


def with_json_fields(
    df: DataFrame, text: Column, fields: Sequence[JsonField]
) -> DataFrame:
    """Parse JSON text into one column per field, plus a ``readable`` flag.

    ``readable`` is true when the text is a single object whose fields match their declared types.
    Missing fields are null and unknown fields are ignored.
    """
    is_compact = col("_is_compact")
    parsed = col("_parsed")
    columns = {
        field.column: when(is_compact, compact_value).otherwise(parsed[field.column])
        for field, compact_value in zip(fields, _extract_compact_values(text, fields))
    }
    # The lambda ensures the text is parsed only once and keeps the generated fast-path code small.
    fallback = transform(
        array(_parse_with_sentinels(text, fields)),
        lambda document: _read(text, document, fields),
    )[0]
    flagged_df = df.withColumn(
        "_is_compact", text.rlike(_build_compact_pattern(fields)).eqNullSafe(True)
    )
    typed_df = evaluate_once(
        flagged_df, _parsed=when(~is_compact, fallback)
    ).withColumns(columns)
    # Check only the fields the regex cannot fully validate, so the rest are extracted only if selected.
    cast_checks = (
        isnotnull(field.column)
        for field in fields
        if not field.json_type.compact_always_fits
    )
    is_valid = when(is_compact, reduce(and_, cast_checks, lit(True))).otherwise(
        parsed["readable"]
    )
    return evaluate_once(typed_df, readable=is_valid).drop("_is_compact", "_parsed")


def _build_compact_pattern(fields: Sequence[JsonField]) -> str:
    field_patterns = (
        f'"{re.escape(name)}":'
        + (f'"{json_type.compact}"' if json_type.is_quoted else json_type.compact)
        for name, _, json_type in fields
    )
    return rf"^\{{{','.join(field_patterns)}\}}\z"


def _extract_compact_values(text: Column, fields: Sequence[JsonField]) -> list[Column]:
    """Extract typed values by quote position, stripping the colon and trailing delimiter from numbers."""
    values = []
    quote_count = 0
    total_quotes = sum(4 if field.json_type.is_quoted else 2 for field in fields)
    for field in fields:
        if field.json_type.is_quoted:
            quote_count += 4
            literal = _extract_after_quote(text, quote_count - 1, total_quotes)
        else:
            quote_count += 2
            after_colon = substring_index(
                _extract_after_quote(text, quote_count, total_quotes), ":", -1
            )
            literal = substring_index(
                after_colon, "}" if field is fields[-1] else ",", 1
            )
        values.append(literal.try_cast(field.json_type.sql_type))
    return values


def _extract_after_quote(text: Column, quote_index: int, total_quotes: int) -> Column:
    """Return the substring between the given quote (1-based) and the next, scanning from the nearer end."""
    if 2 * quote_index <= total_quotes:
        return substring_index(substring_index(text, '"', quote_index + 1), '"', -1)
    return substring_index(
        substring_index(text, '"', quote_index - total_quotes - 1), '"', 1
    )


def _parse_with_sentinels(text: Column, fields: Sequence[JsonField]) -> Column:
    """Parse the text between two hash sentinels in a ``values`` array, setting ``broken`` on invalid JSON.

    Spark's parser stops after one value, so finding both sentinels confirms that the text held
    exactly one. Each number is first rewritten as ``[0, "<literal>"]``. The input cannot forge
    this encoding, because its own 0 would be rewritten too.
    """
    encoded = regexp_replace(text, _NEXT_NUMBER, '$1[0,"$2"]')
    sentinel = concat_parts('{"_proof":', xxhash64(text), "}")
    wrapped = concat_parts('{"values":[', sentinel, ",", encoded, ",", sentinel, "]}")
    fields_ddl = ", ".join(f"`{field.json_name}` variant" for field in fields)
    schema = f"values array<struct<{fields_ddl}, _proof bigint>>, broken string"
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _read(text: Column, document: Column, fields: Sequence[JsonField]) -> Column:
    """Build a struct of the typed field values and the ``readable`` flag."""
    values = []
    is_valid = _is_single_object(text, document)
    for field in fields:
        variant = get(document["values"], 1)[field.json_name]
        value = _cast_variant(variant, field.json_type)
        values.append(value.alias(field.column))
        is_valid &= isnull(variant) | is_variant_null(variant) | isnotnull(value)
    return struct(*values, is_valid.eqNullSafe(True).alias("readable"))


def _is_single_object(text: Column, document: Column) -> Column:
    start_matches, end_matches = (
        get(document["values"], index)["_proof"].eqNullSafe(xxhash64(text))
        for index in (0, 2)
    )
    return (
        start_matches
        & end_matches
        & document["broken"].isNull()
        & text.rlike(r"^\s*+\{")
    )


def _cast_variant(variant: Column, json_type: JsonType) -> Column:
    """Cast a variant to ``json_type``, or return null if it is not valid for that type."""
    if not json_type.is_quoted:
        is_number = (
            schema_of_variant(try_variant_get(variant, "$[0]", "variant")) == "BIGINT"
        )
        literal = try_variant_get(variant, "$[1]", "string")
        return when(
            is_number,
            (
                to_decimal(literal, MONEY)
                if json_type is AMOUNT
                else literal.try_cast("bigint")
            ),
        )
    is_valid = schema_of_variant(variant) == "STRING"
    if not json_type.has_other_spellings:
        is_valid &= variant.cast("string").rlike(rf"^{json_type.compact}\z")
    return when(is_valid, variant.try_cast(json_type.sql_type))
