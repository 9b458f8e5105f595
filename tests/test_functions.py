"""Edge case tests for column expressions. All malformed JSON is synthetic."""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, expr, lit, struct

from hoplake.functions import dates, json_text, sphere, text
from hoplake.plans.queries import build_silver
from hoplake.quality.queries import layer_reconciliation
from tests.support import evaluate_expression
from tests.tables import make_bronze_line, record, write_tables

TEXT_CASES = {
    text.title_case: {
        "  PORT alder ": "Port Alder",
        "ELM-HAVEN": "Elm-haven",
        "o'dale  of MÜHLBACH": "O'dale  Of Mühlbach",
        "\ta\xa0B": "\ta\xa0b",
        "007 ЗОРЕНМОР": "007 Зоренмор",
        "  ": "",
    },
    text.ascii_digits: {"+1 (555) 01": "155501", "Z0Q 4D1": "041", "５５５": ""},
    text.letters_and_digits: {
        "Zoë's No. 5½, 초솔": "zoësno5초솔",
        "e\N{COMBINING ACUTE ACCENT}": "e",
    },
    text.code_shape: {"z0Q 4É１": "A9A 9É１"},
    text.whole_number: {"007": 7, "999999999": 999999999}
    | dict.fromkeys(["1234567890", "1\n", "-1", " 1", "１", ""]),
    text.url_host: {
        "HTTPS://www.A.example:80/x": "a.example",
        "www.www.a?b": "www.a",
        "soon/x.y": None,
    },
    text.url_site: {
        "http://www.a.example/Tap//": "a.example/tap",
        "www.a/": None,
        "a.b/\n": "a.b/\n",
    },
    text.usable_phone: {"5550100": "5550100", "555010": None, "0000000000": None},
    text.is_blank_line: {"": True, " \t": True, "\xa0": False},
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_functions(spark, function):
    cases = TEXT_CASES[function] | {None: None}
    assert evaluate_expression(spark, function(col("value")), list(cases)) == list(
        cases.values()
    )


def test_date_partition_values_are_zero_padded(spark):
    partition_values = array(*dates.date_partition_columns("value").values())
    assert evaluate_expression(
        spark, partition_values, [date(2024, 8, 4), date(987, 12, 31)], "date"
    ) == [
        ["2024", "08", "04"],
        ["0987", "12", "31"],
    ]


def test_time_functions_ignore_daylight_saving(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    evening = expr("TIMESTAMP_NTZ '2025-03-09 20:30:00.0001'")
    expression = struct(
        dates.hour_start("value"),
        dates.week_start("value"),
        dates.milliseconds_between(evening, col("value")),
    )
    [actual] = evaluate_expression(
        spark, expression, [dst_gap_timestamp], "timestamp_ntz"
    )
    assert actual == (datetime(2025, 3, 9, 2), date(2025, 3, 3), -18 * 3_600_000 - 1)


def test_generate_synthetic_date_rejects_reversed_year_range(spark):
    with pytest.raises(ValueError, match="after end year"):
        dates.generate_synthetic_date(["value"], 2025, 2023)


def test_distance_km_handles_antimeridian_and_antipode(spark):
    distance = sphere.distance_km(
        sphere.position(lit(0.0), lit(179.5)), sphere.position(lit(0.0), "value")
    )
    km_per_degree = math.radians(sphere.EARTH_RADIUS_KM)
    assert evaluate_expression(
        spark, distance, [179.5, -179.5, -0.5], "double"
    ) == pytest.approx([0, km_per_degree, 180 * km_per_degree])


@pytest.fixture(scope="module")
def json_texts():
    """Return edge case JSON documents plus variants fuzzed by truncation or by deleting or inserting a character."""
    valid_documents = [
        '{"id": "1", "n": 1, "id": -2.5e3, "": null, "o": {"id": [true]}, "a": ["x"], "\'q\\"": false}',
        '[{"id": 1, "x": null}, null, "null", "{\\"id\\": 2}", "[é]\\\\", 3, [], true, ""]',
        '["\\u007b}", {"t": "🍺\\n"}]',
        " [ ] ",
        '[1e999, {"n": [12345678901234567890.5, -0, 0.10], "s": "1.50 \\"2.0", "phone": 5551234567.0}, 1E+2]',
        '{"id": 1.50, "name": "n", "country": "c", "state": "s", "latitude": "1", "phone": {"a": [1.0]}}',
        '{"s": "{", "t": "true", "u": "\\\\"}',
    ]
    edge_cases = [
        "",
        " ",
        "null",
        '""',
        "NaN",
        "[NaN]",
        "{'a': 1}",
        "[1],[2]",
        "[1]] x",
        "{} {}",
        "1,2",
        '[1],["1"]] x',
    ]
    rng = random.Random(1)
    for document in valid_documents * 150:
        pos = rng.randrange(len(document))
        suffixes = [
            document[pos + 1 :],
            rng.choice('"\\,:]}{[ x1') + document[pos:],
            "",
        ]
        edge_cases.append(document[:pos] + rng.choice(suffixes))
    return valid_documents + edge_cases


def parse_strictly(document):
    try:
        return json.loads(
            document,
            parse_constant=int,
            parse_float=lambda number: Decimal(number).as_tuple(),
        )
    except ValueError as error:
        return error


def test_is_json_matches_strict_parser(spark, json_texts):
    actual = dict(
        zip(
            json_texts,
            evaluate_expression(spark, json_text.is_json(col("value")), json_texts),
        )
    )
    assert actual == {
        document: not isinstance(parse_strictly(document), ValueError)
        for document in json_texts
    }


def test_array_elements_match_strict_parser(spark, json_texts):
    expression = struct(
        json_text.array_elements(col("value")), json_text.array_length(col("value"))
    )
    for document, (elements, length) in zip(
        json_texts, evaluate_expression(spark, expression, json_texts)
    ):
        expected = parse_strictly(document)
        if isinstance(expected, list):
            assert (list(map(parse_strictly, elements)), length) == (
                expected,
                len(expected),
            ), document
        else:
            assert (elements, length) == (None, None), document


def test_field_types_match_strict_parser(spark, json_texts):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    for document, fields in zip(
        json_texts,
        evaluate_expression(spark, json_text.field_types(col("value")), json_texts),
    ):
        expected = parse_strictly(document)
        if isinstance(expected, dict):
            expected_types = [
                (name, type_names.get(type(value), "number"))
                for name, value in expected.items()
            ]
            assert sorted(fields) == sorted(expected_types), document
        else:
            assert fields is None, document


def test_reconciliation_counts_match_silver_with_malformed_lines(
    spark, json_texts, tmp_path
):
    contents = [
        *json_texts,
        record(1.5),
        record("1.5"),
        json.dumps([record("a"), record("b")]),
        "\ufeff",
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_lines=[
            make_bronze_line(i, content, i % 40) for i, content in enumerate(contents)
        ],
    )
    daily_stats = layer_reconciliation(spark, data_dir).collect()
    assert all(
        min(counts) >= 0 and sum(counts) == line_count
        for _, line_count, *counts in daily_stats
    )
    silver_ids = [row.id for row in build_silver(spark, data_dir).collect()]
    assert sum(day.in_silver for day in daily_stats) == len(silver_ids) and {
        "1.5",
        "1.50",
    } <= set(silver_ids)
