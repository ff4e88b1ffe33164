"""Test parsing JSON lines with a path mapping. Inputs are synthetic, and many are intentionally malformed."""

import json
import random
import re
from decimal import Decimal

import pytest

from playmart.schemas import BIGINT, INT, TEXT, WHOLE_NUMBER, columns
from playmart.sources.mapping import PathMapping, parse_lines
from tests.support.rows import make_df

FLAT_MAPPING = PathMapping.by_name(
    columns(text=TEXT, gender=TEXT, small=INT, large=BIGINT, whole=WHOLE_NUMBER)
)
DEEPLY_NESTED_JSON = '[{"k": ' * 550 + '"]}"' + "}]" * 550


def read(spark, lines, mapping=FLAT_MAPPING):
    """Map each line to its non-null parsed values, its first invalid column, 'not_an_object' or 'blank'."""
    rows = (
        parse_lines(make_df(spark, "place int, line string", enumerate(lines)), mapping)
        .orderBy("place")
        .collect()
    )
    extractors = {
        "accepted": lambda row: {
            name: row[name] for name in mapping.schema.names if row[name] is not None
        },
        "rejected": lambda row: row.column_name or row.reason,
        "blank": lambda row: "blank",
    }
    return {line: extractors[row.verdict](row) for line, row in zip(lines, rows)}


def test_casts_values_without_rounding(spark):
    cases = {
        '{"small": "39", "large": 9223372036854775807}': {
            "small": 39,
            "large": 2**63 - 1,
        },
        '{"small": "", "large": null, "whole": "", "text": ""}': {"text": ""},
        '{"small": "-007", "large": -0}': {"small": -7, "large": 0},
        '{"whole": 218.93}': {"whole": 218},
        '{"whole": "-90.54"}': {"whole": -90},
        '{"whole": -0.9}': {"whole": 0},
        '{"whole": 999999999999999999.99999999999999999999999999}': {
            "whole": 10**18 - 1
        },
        '{"whole": 1.7295730192039E12}': {"whole": 1729573019203},
        '{"whole": 25e-1}': {"whole": 2},
        '{"whole": 0e999999999999}': {"whole": 0},
        '{"text": 1.50}': {"text": "1.50"},
        '{"text" : -1E+3 }': {"text": "-1E+3"},
        r'{"text": "a\": 1.50, é\\"}': {"text": 'a": 1.50, é\\'},
        r'{"gender": "🎵"}': {"gender": "\U0001f3b5"},
        r'{"text": "escaped key"}': {"text": "escaped key"},
        '{"Text": "a", "SMALL": "b", "other": {"small": "c"}}': {},
        " {} \r": {},
    }
    assert read(spark, list(cases)) == cases


def test_rejected_line_reports_first_invalid_column(spark):
    cases = {
        '{"small": 2147483648}': "small",
        '{"large": "9223372036854775808"}': "large",
        '{"small": 1.0}': "small",
        '{"small": " 1"}': "small",
        '{"small": "+1"}': "small",
        '{"small": true}': "small",
        '{"small": [1]}': "small",
        '{"whole": 1000000000000000000}': "whole",
        '{"whole": 1e400}': "whole",
        '{"whole": "NaN"}': "whole",
        '{"whole": "x", "gender": "FF"}': "gender",
    }
    assert read(spark, list(cases)) == cases


def test_requires_exactly_one_valid_json_object_per_line(spark):
    lines = [
        "{",
        "[]",
        "[{}]",
        "null",
        "7",
        '"a"',
        "{} x",
        "{}{}",
        "{},{}",
        "{},",
        "{}]}",
        " ",
        "{} // note",
    ]
    lines += [
        "{'text': 'a'}",
        '{"other": NaN}',
        '{"other": 01}',
        '{"other": 1.}',
        '{"text": "a\tb"}',
        "{1: 2}",
    ]
    assert read(spark, lines) == dict.fromkeys(lines, "not_an_object")
    assert set(read(spark, ["", " \t\r\n"]).values()) == {"blank"}


def test_parses_multi_megabyte_line_without_truncation(spark):
    text = 'x"\\ 1.0,' * 200_000
    line = json.dumps(
        {
            "numbers": [1.5] * 200_000,
            "words": ["a"] * 200_000,
            "text": text,
            "whole": 1.9,
        }
    )
    assert list(read(spark, [line, line[:-30]]).values()) == [
        {"text": text, "whole": 1},
        "not_an_object",
    ]


def test_ignores_valid_unmapped_values_of_any_depth_or_length(spark):
    lines = [
        f'{{"other": {value}, "small": 1}}'
        for value in (
            DEEPLY_NESTED_JSON,
            "9" * 1200,
            DEEPLY_NESTED_JSON.replace('"]}"', "x"),
            DEEPLY_NESTED_JSON[:-1],
        )
    ]
    assert list(read(spark, lines).values()) == [
        {"small": 1},
        {"small": 1},
        "not_an_object",
        "not_an_object",
    ]


def test_path_supports_nested_fields_after_array_index(spark):
    line = '{"a": [0, {"b": ["x", "y"]}]}'
    assert read(spark, [line], PathMapping(columns(last=TEXT), ("$.a[1].b[1]",))) == {
        line: {"last": "y"}
    }


def test_fuzzed_lines_match_python_reference_parser(spark):
    rng = random.Random(0)
    valid_line = '{"text": "a\\"b: 1,", "gender":"F", "small": 12, "large":"-34", "whole": 5.75e1, "x": [1.5, {"y": -2}]}'
    lines = set()
    while len(lines) < 6000:
        characters = list(valid_line)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'"\\{}[],:.-+e019 ']
            )
        lines.add("".join(characters))
    expected = {line: _parse_in_python(line) for line in sorted(lines)}
    assert sum(isinstance(outcome, dict) for outcome in expected.values()) > 500
    assert read(spark, list(expected)) == expected


def _parse_in_python(line):
    try:
        values = json.loads(line, parse_int=str, parse_float=str)
    except ValueError:
        return "not_an_object"
    if not isinstance(values, dict):
        return "not_an_object"
    row = {name: values[name] for name in ("text", "gender") if name in values}
    if len(row.get("gender", "")) > 1:
        return "gender"
    int_pattern = r"-?\d+"
    number_pattern = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
    for name, pattern, limit in (
        ("small", int_pattern, 2**31),
        ("large", int_pattern, 2**63),
        ("whole", number_pattern, 10**18),
    ):
        if text := values.get(name, ""):
            if (
                not isinstance(text, str)
                or not re.fullmatch(pattern, text)
                or abs(Decimal(text)) >= limit
            ):
                return name
            row[name] = int(Decimal(text))
    return row


def test_nested_paths_return_null_on_structure_mismatch(spark):
    mapping = PathMapping(
        columns(build=INT, first=TEXT), ("$.ctx['device'].build", "$.ctx.tests[0]")
    )
    cases = {
        '{"ctx": {"device": {"build": "7"}, "tests": [1.50, "b"]}}': {
            "build": 7,
            "first": "1.50",
        },
        '{"ctx": {"device": [{"build": 7}], "tests": {"0": "a"}}}': {},
        '{"ctx": {"Device": {"build": 7}, "tests": [null]}}': {},
        r'{"ctx": "{\"tests\": [\"a\"]}"}': {},
        '{"ctx": {"tests": []}}': {},
        '{"ctx": {"tests": ["null"]}}': {"first": "null"},
        '{"ctx": {"device": {"build": "beta"}}}': "build",
        '{"other": {"k": 1, "k": 2}, "ctx": {"tests": ["a"]}}': {"first": "a"},
        '{"ctx": {"other": {"k": 1, "k": 2}, "device": {"k": 1, "k": 2, "build": 7}}}': {
            "build": 7
        },
        '{"ctx": {"tests": ["a", {"k": 1, "k": 2}]}}': {"first": "a"},
        f'{{"ctx": {{"other": {DEEPLY_NESTED_JSON}, "tests": ["a", {DEEPLY_NESTED_JSON}, {"9" * 1200}]}}}}': {
            "first": "a"
        },
        '{"ctx": null}': {},
        '{"ctx": ""}': {},
    }
    assert read(spark, list(cases), mapping) == cases


def test_key_mapping_is_case_sensitive(spark):
    mapping = PathMapping(columns(lower=TEXT, upper=TEXT), ("$.id", "$.ID"))
    line = '{"ID": "b", "id": "a"}'
    assert read(spark, [line], mapping) == {line: {"lower": "a", "upper": "b"}}


@pytest.mark.parametrize(
    "paths", [["$.a"], ["$.a", "$.b", "$.c"], ["$.a", "b"], ["$.a", "$.b[*]"], "$.a"]
)
def test_rejects_invalid_mapping_file(spark, tmp_path, paths):
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": paths}))
    with pytest.raises(ValueError):
        PathMapping.from_file(
            spark, columns(a=TEXT, b=TEXT), str(tmp_path / "paths.json")
        )
