"""Mappings from JSON paths to columns, and parsing of JSON lines using those mappings."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from playmart.functions.json_values import (
    is_blank,
    pushdown_barrier,
    parse_with_sentinel,
    parse_leniently,
    quote_numbers,
    extract_single_object,
    cast_or_null,
    truncate_deep_nesting,
)
from playmart.schemas import MAX_COLUMN_LENGTHS, TEXT
from playmart.sources.storage import Folder

ACCEPTED = "accepted"
BLANK = "blank"
REJECTED = "rejected"

_KEY_STEP_REGEX = r"""\.([^.\[\]*]+)|\['([^'?]+)'\]|\["([^"?]+)"\]"""
_KEY_STEP_PATTERN = re.compile(_KEY_STEP_REGEX)
_INDEX_STEP_PATTERN = re.compile(r"\[([0-9]{1,9})\]")
_JSON_PATH_PATTERN = re.compile(
    rf"\$(?:{_KEY_STEP_REGEX})(?:{_KEY_STEP_REGEX}|\[[0-9]+\])*"
)


@dataclass(frozen=True)
class PathMapping:
    """Maps JSON paths to columns by position. A path is `$` followed by steps like `.key`, `['key']` or `[0]`."""

    schema: StructType
    paths: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.schema):
            raise ValueError(
                f"the mapping has {len(self.paths)} paths for {len(self.schema)} columns"
            )
        for path in self.paths:
            if not isinstance(path, str) or not _JSON_PATH_PATTERN.fullmatch(path):
                raise ValueError(f"{path!r} is not a path to a single JSON value")

    @property
    def top_level_keys(self) -> list[str]:
        """The distinct top-level JSON keys referenced by the paths."""
        return list(
            dict.fromkeys(_split_leading_keys(path)[0][0] for path in self.paths)
        )

    @classmethod
    def by_name(cls, schema: StructType) -> PathMapping:
        """Map each column to the top-level JSON key of the same name."""
        return cls(schema, tuple(f"$['{name}']" for name in schema.fieldNames()))

    @classmethod
    def from_file(
        cls, spark: SparkSession, schema: StructType, path: str
    ) -> PathMapping:
        """Read a mapping file, `{"jsonpaths": [...]}`, from any file system accessible to Spark."""
        return cls._from_json(schema, Folder(spark, path).read_text())

    @classmethod
    def packaged(cls, schema: StructType, name: str) -> PathMapping:
        """Read a mapping file bundled with the library."""
        file = resources.files("playmart.sources") / "mappings" / f"{name}.json"
        return cls._from_json(schema, file.read_text(encoding="utf-8"))

    @classmethod
    def _from_json(cls, schema: StructType, text: str) -> PathMapping:
        document = json.loads(text)
        if not isinstance(document, dict) or not isinstance(
            document.get("jsonpaths"), list
        ):
            raise ValueError('a mapping file must be of the form {"jsonpaths": [...]}')
        return cls(schema, tuple(document["jsonpaths"]))


def parse_lines(lines: DataFrame, mapping: PathMapping) -> DataFrame:
    """Parse each `line` into the mapped columns and validate it. Works on batches and streams, without a shuffle.

    `verdict` is 'blank', 'accepted' (exactly one JSON object with valid values) or 'rejected'.
    A rejected line has a `reason`: 'not_an_object', or 'bad_value' with the first invalid column
    in `column_name`. The mapped columns are only meaningful for accepted lines.
    """
    input_columns = lines.columns
    raw_df = _with_raw_values(lines, mapping)
    typed_columns = [
        cast_or_null(col(f"_text_{f.name}"), f.dataType).alias(f.name)
        for f in mapping.schema
    ]
    invalid_names = [
        when(is_invalid, f.name)
        for f in mapping.schema
        if (is_invalid := _invalid_value_condition(f)) is not None
    ]
    validated_df = raw_df.select("*", *typed_columns).withColumn(
        "column_name", coalesce(*invalid_names, lit(None).cast(TEXT))
    )

    is_object = col("_is_object")
    has_invalid_value = col("column_name").isNotNull()
    verdict = (
        when(is_object & ~has_invalid_value, ACCEPTED)
        .when(is_blank(col("line")), BLANK)
        .otherwise(REJECTED)
    )
    reason = when(~is_object, "not_an_object").when(has_invalid_value, "bad_value")
    return validated_df.select(
        *input_columns,
        verdict.alias("verdict"),
        reason.alias("reason"),
        when(is_object, col("column_name")).alias("column_name"),
        *mapping.schema.fieldNames(),
    )


def _with_raw_values(lines: DataFrame, mapping: PathMapping) -> DataFrame:
    """Add `_is_object` and the raw string value at each path as `_text_<column>`.

    A single streaming JSON parse validates the line and extracts its top-level values. Each nested path
    needs one more parse. Unmapped values are skipped, so they cannot cause a line to be rejected.
    """
    split_paths = {
        name: _split_leading_keys(path)
        for name, path in zip(mapping.schema.fieldNames(), mapping.paths)
    }
    top_level_keys = {
        name: keys[0]
        for name, (keys, suffix) in split_paths.items()
        if len(keys) == 1 and not suffix
    }
    field_types = dict.fromkeys(top_level_keys.values(), TEXT)
    line = quote_numbers(col("line"))
    parsed_df = lines.withColumn(
        "_framed", pushdown_barrier(parse_with_sentinel(line, field_types))
    )

    # Rename fields by position: keys that differ only in case would be ambiguous to Spark.
    positional_schema = StructType(
        [StructField(f"_{i}", TEXT) for i in range(len(field_types) + 1)]
    )
    parsed_df = parsed_df.withColumn(
        "_record", extract_single_object(col("_framed")).cast(positional_schema)
    )
    raw_values = {
        name: col(f"_record._{list(field_types).index(key)}")
        for name, key in top_level_keys.items()
    }
    if nested_paths := {
        name: split_path
        for name, split_path in split_paths.items()
        if name not in top_level_keys
    }:
        parsed_df = parsed_df.withColumn(
            "_line", pushdown_barrier(quote_numbers(truncate_deep_nesting(col("line"))))
        )
        nested_values = [
            _extract_nested_text(col("_line"), *split_path).alias(name)
            for name, split_path in nested_paths.items()
        ]
        parsed_df = parsed_df.withColumn(
            "_nested", pushdown_barrier(struct(*nested_values))
        )
        raw_values |= {name: col("_nested")[name] for name in nested_paths}
    raw_columns = [value.alias(f"_text_{name}") for name, value in raw_values.items()]
    return parsed_df.select(
        *lines.columns, col("_record").isNotNull().alias("_is_object"), *raw_columns
    )


def _extract_nested_text(line: Column, keys: Sequence[str], suffix: str) -> Column:
    """Extract the string at a path using a schema of only its keys. Steps beyond an array index use a variant."""
    index_match = _INDEX_STEP_PATTERN.fullmatch(suffix)
    schema = ArrayType(TEXT) if index_match else VariantType() if suffix else TEXT
    for key in reversed(keys):
        schema = StructType().add(key, schema)
    value = parse_leniently(line, schema)
    for key in keys:
        value = value[key]
    if index_match:
        return get(value, int(index_match[1]))
    return try_variant_get(value, f"${suffix}", "string") if suffix else value


def _split_leading_keys(path: str) -> tuple[list[str], str]:
    """Split a JSON path into its leading keys and the suffix starting at the first array index."""
    keys, suffix = [], path.removeprefix("$")
    while key_match := _KEY_STEP_PATTERN.match(suffix):
        keys = [*keys, key_match[key_match.lastindex]]
        suffix = suffix[key_match.end() :]
    return keys, suffix


def _invalid_value_condition(field: StructField) -> Column | None:
    """Return a condition matching invalid raw values for a field, or None if it accepts any string."""
    raw_value = col(f"_text_{field.name}")
    if field.dataType != TEXT:
        return (raw_value != "") & col(field.name).isNull()
    if field.name in MAX_COLUMN_LENGTHS:
        return length(raw_value) > MAX_COLUMN_LENGTHS[field.name]
    return None
