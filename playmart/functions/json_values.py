"""Strict JSON Lines parsing using only built-in expressions.

Spark's JSON functions are too permissive for a warehouse load: they ignore trailing content
after the first value, convert numbers through a double, turn quoted numbers into null and
round fractions. These expressions work around those behaviors without leaving the JVM.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    rpad,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_BARE_NUMBER = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
# Each match is anchored to the end of the previous one and consumes whole strings, so it never starts inside a string.
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:{_STRING}|(?>[^"0-9-]+))*+)({_BARE_NUMBER})(?=[ \t\r\n]*[,}}\]])'
)

_INTEGER = r"\A-?[0-9]+\z"
_PLAIN_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_SCIENTIFIC_NUMBER = r"\A(-?)([0-9]+)(?:\.([0-9]+))?[eE]([+-]?[0-9]+)\z"

# Randomized so that input data cannot spoof the sentinel.
_SENTINEL_KEY = f"k{secrets.token_hex(6)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# The parser can skip a value of any depth, but cannot return one nested 1,000 levels deep.
_MAX_NESTING_DEPTH = 500
_UP_TO_NEXT_BRACKET = rf'(?:{_STRING}|(?>[^"\[\]{{}}]+))*+[\[\]{{}}]'


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces, tabs and line breaks."""
    return line.rlike(r"\A[ \t\r\n]*\z")


def quote_numbers(line: Column) -> Column:
    """Quote every numeric value so that parsing preserves its exact text. Malformed JSON remains malformed."""
    return regexp_replace(line, _UP_TO_NEXT_NUMBER, '$1"$2"')


def parse_with_sentinel(
    line: Column, field_types: Mapping[str, DataType] | None = None
) -> Column:
    """Parse a line as the first element of an array whose second element is a sentinel.

    The sentinel ends up second only if the line is exactly one JSON value. The line's top-level
    values become a struct defined by `field_types`, or a map of strings if it is None.
    Read the result with `extract_single_object`.
    """
    if field_types is None:
        record_type = MapType(StringType(), StringType())
    else:
        record_type = StructType(
            [StructField(*field) for field in field_types.items()]
        ).add(_SENTINEL_KEY, StringType())
    schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(record_type))
        .add("corrupt", StringType())
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), line, lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def extract_single_object(parsed: Column) -> Column:
    """Return the record from a `parse_with_sentinel` result, or null unless the line was exactly one object."""
    records = parsed[_SENTINEL_KEY]
    has_sentinel = get(records, 1)[_SENTINEL_KEY].isNotNull()
    return when(has_sentinel & parsed["corrupt"].isNull(), get(records, 0))


def parse_leniently(line: Column, schema: StructType) -> Column:
    """Parse the `schema` fields from a JSON object. Type mismatches become null and extra fields are ignored."""
    return from_json(
        line,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _SENTINEL_KEY},
    )


def truncate_deep_nesting(line: Column) -> Column:
    """Empty any arrays and objects nested `_MAX_NESTING_DEPTH` levels deep. Malformed JSON remains malformed."""

    def append_chunk(acc: Column, chunk: Column) -> Column:
        depth = acc["depth"] + when(
            chunk.endswith("[") | chunk.endswith("{"), 1
        ).otherwise(-1)
        retained_text = when(acc["depth"] < _MAX_NESTING_DEPTH, chunk).when(
            depth < _MAX_NESTING_DEPTH, right(chunk, lit(1))
        )
        return struct(
            depth.alias("depth"),
            concat_ws("", acc["text"], retained_text).alias("text"),
        )

    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    truncated = aggregate(
        regexp_extract_all(line, lit(_UP_TO_NEXT_BRACKET), 0),
        initial_state,
        append_chunk,
    )["text"]
    may_exceed_depth = (octet_length(line) > 2 * _MAX_NESTING_DEPTH) & (
        regexp_count(line, lit(r"[\[{]")) > _MAX_NESTING_DEPTH
    )
    return when(~may_exceed_depth, line).when(
        extract_single_object(parse_with_sentinel(line, {})).isNotNull(), truncated
    )


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown past an expensive expression, so that each filter does not re-evaluate it."""
    return explode(array(value))


def cast_or_null(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null if it is invalid. Fractions are truncated toward zero."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DecimalType) and data_type.scale == 0:
        integer_text = when(text.rlike(_PLAIN_NUMBER), substring_index(text, ".", 1))
        return integer_text.when(
            text.rlike(_SCIENTIFIC_NUMBER), _integer_part(text)
        ).try_cast(data_type)
    raise ValueError(f"a feed cannot fill a column of type {data_type.simpleString()}")


def _integer_part(text: Column) -> Column:
    """Extract the integer part from scientific notation using string operations, since a cast would round."""
    sign, integer, fraction, exponent = (
        regexp_extract(text, _SCIENTIFIC_NUMBER, group) for group in range(1, 5)
    )
    # Beyond this many digits, any nonzero value overflows the maximum decimal precision.
    max_digits = length(text) + 39
    num_digits = greatest(
        least(length(integer) + exponent.try_cast("double"), max_digits), lit(0)
    )
    return concat(
        sign, lit("0"), rpad(concat(integer, fraction), num_digits.cast("int"), "0")
    )
