"""Test that column expressions match plain Python across their input ranges."""

import html
import json
import unicodedata
from datetime import datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions import clock, text, units
from skyledger.functions.strict_json import is_json, parse_object, unquote
from skyledger.schemas import DOUBLE, INT, LONG, STRING, build_struct
from tests.builders import settings


def evaluate(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def test_to_celsius_rounds_half_to_even(spark):
    kelvins = [hundredths / 100 for hundredths in range(18000, 34001)]

    assert evaluate(spark, units.to_celsius, kelvins) == [
        round(kelvin - 273.15) for kelvin in kelvins
    ]
    assert evaluate(spark, units.to_celsius, [295.65, 296.65, 255.65, None]) == [
        22,
        24,
        -17,
        None,
    ]


def test_to_percent_rounds_instead_of_truncating(spark):
    assert evaluate(
        spark, units.to_percent, [percent / 100 for percent in range(101)]
    ) == list(range(101))


def test_to_kilometres_rounds_half_to_even(spark):
    assert evaluate(spark, units.to_kilometres, [500, 2500, 3500, -1, None]) == [
        0,
        2,
        4,
        0,
        None,
    ]


def test_title_case_treats_uncased_characters_as_word_boundaries(spark):
    phrases = [
        "sand/dust whirls",
        "it's 3h",
        "a  B ",
        "éclair",
        "a雲b",
        "ΟΔΟΣ ΑΣΑ",
        "ßß ǆǆ ﬁn",
        "İİ",
        "",
    ]

    assert evaluate(spark, text.title_case, [*phrases, None]) == [
        *map(str.title, phrases),
        None,
    ]


def test_title_case_matches_python_across_unicode_scripts(spark):
    """Compare Unicode 3.2 characters, except where Spark's uppercase form is newer than Python's Unicode data."""
    characters = [chr(code_point) for code_point in range(0x20, 0x3100)]
    phrases = [
        f"{c}x{c}X{c}" for c in characters if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]

    titles = evaluate(spark, text.title_case, phrases)

    mismatches = [
        title for title, phrase in zip(titles, phrases) if title != phrase.title()
    ]
    assert all(
        unicodedata.category(title[0]) == "Cn" for title in mismatches
    ), mismatches


def test_html_escape_matches_python(spark):
    markup = ["<b a='1'>\"x\" &amp; y</b>"]

    assert evaluate(spark, text.html_escape, markup) == [html.escape(markup[0])]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_time_ignores_session_time_zone_and_dst(spark, zone):
    epochs = [1705741200, 1710012600, -25201]
    expected = [
        datetime(2024, 1, 20, 16),
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
    ]

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(
                spark, lambda epoch: clock.epoch_to_local_time(epoch, 25200), epochs
            )
            == expected
        )
        assert (
            evaluate(
                spark,
                lambda epoch: clock.epoch_seconds(clock.epoch_to_local_time(epoch)),
                epochs,
            )
            == epochs
        )


def test_json_parsing_requires_exactly_one_complete_value(spark):
    objects = ["{}", ' \n{"a": [1]}\t', '{"a": 1, "a": 2}']
    non_objects = ["null", '"text"', "7", "[{}]"]
    incomplete = [None, "", " ", "[{}", '{"a": 1']
    trailing_content = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "{},{}]}",
        '{}],"x":[1',
    ]
    invalid_syntax = [
        "{'a': 1}",
        '{"b": NaN}',
        '{"b": 01}',
        '{"b": [1,]}',
        '{"b": "\t"}',
        '{"b": "\\x"}',
    ]
    texts = objects + non_objects + incomplete + trailing_content + invalid_syntax

    valid = evaluate(spark, lambda _: is_json("value"), texts)
    parsed = evaluate(
        spark, lambda _: parse_object("value", build_struct(a=INT)), texts
    )

    assert valid == [value in objects + non_objects for value in texts]
    assert parsed == [{"a": None}, {"a": None}, {"a": 2}] + [None] * (len(texts) - 3)


def test_unquote_decodes_json_strings(spark):
    texts = ["", '{"a": "\\n"}', "é\n\U0001f326"]

    assert evaluate(
        spark, lambda _: unquote("value"), [*map(json.dumps, texts), '"a" x']
    ) == [*texts, None]


def expected_parsed_value(value: object, data_type) -> object:
    """Return the expected `parse_object` result for a JSON value decoded by Python."""
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: expected_parsed_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [expected_parsed_value(item, data_type.elementType) for item in value]
    if data_type in (INT, LONG) and type(value) is int:
        limit = 2**31 if data_type == INT else 2**63
        return value if -limit <= value < limit else None
    if data_type == DOUBLE and type(value) in (int, float):
        return float(value)
    return value if data_type == STRING and isinstance(value, str) else None


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    flat_schema = build_struct(i=INT, l=LONG, d=DOUBLE, s=STRING)
    schema = build_struct(
        build_struct(items=ArrayType(build_struct(flat_schema, inner=flat_schema))),
        flat_schema,
    )
    edge_cases = [
        60,
        60.0,
        1e21,
        2**31,
        2**63,
        "60",
        "",
        "NaN",
        "Infinity",
        True,
        None,
        [],
        [60],
        {},
        {"I": 1},
    ]
    rng = Random(1)

    def generate_value(data_type) -> object:
        if rng.random() < 0.04:
            return rng.choice(edge_cases)
        if isinstance(data_type, StructType):
            return {field.name: generate_value(field.dataType) for field in data_type}
        if isinstance(data_type, ArrayType):
            return [generate_value(data_type.elementType) for _ in range(2)]
        return {DOUBLE: rng.random(), STRING: "é"}.get(data_type, -7)

    documents = [generate_value(schema) for _ in range(3000)]

    parsed = evaluate(
        spark, lambda _: parse_object("value", schema), [*map(json.dumps, documents)]
    )

    assert parsed == [expected_parsed_value(document, schema) for document in documents]


def test_json_parsing_matches_python_on_fuzzed_input(spark):
    """Fuzz the parser by mutating a few characters of a valid JSON document."""
    schema = build_struct(items=ArrayType(build_struct(i=INT, d=DOUBLE, s=STRING)))
    valid_json = '{"items": [{"i": 10, "d": -1.5, "s": "a\\n"}, {"i": 2}], "other": {"x": [true, null, "y", 3e1]}}'
    rng = Random(2)
    texts = []
    for _ in range(10_000):
        start = rng.randrange(len(valid_json) + 1)
        replacement = rng.choices('{}[],:"\\ 0.-e', k=rng.randrange(3))
        texts.append(
            valid_json[:start]
            + "".join(replacement)
            + valid_json[start + rng.randrange(3) :]
        )

    def parse_with_python(value: str) -> dict:
        try:
            return {
                "valid": True,
                "parsed": expected_parsed_value(json.loads(value), schema),
            }
        except ValueError:
            return {"valid": False, "parsed": None}

    result_col = struct(
        is_json("value").alias("valid"), parse_object("value", schema).alias("parsed")
    )
    assert evaluate(spark, lambda _: result_col, texts) == [
        *map(parse_with_python, texts)
    ]
