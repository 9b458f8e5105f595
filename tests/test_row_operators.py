"""Tests for the generic row operators, using a schema unrelated to listings."""

import json
from decimal import Decimal

import pytest

from hoplake.operators import cleaning
from hoplake.operators.counting import count_by
from hoplake.operators.dedup import keep_greatest
from hoplake.operators.landing import explode_batches, serialise_rows
from tests.support import assert_rows

OTHER_COLUMN_VALUES = (Decimal("1.50"), [""], False)


@pytest.fixture
def parts(spark):
    rows = [
        ("", "x", *OTHER_COLUMN_VALUES),
        (" ", None, *OTHER_COLUMN_VALUES),
        (None, "No. 07", *OTHER_COLUMN_VALUES),
        (None, None, *OTHER_COLUMN_VALUES),
    ]
    return spark.createDataFrame(
        rows,
        "code string, alias string, price decimal(4, 2), tags array<string>, ok boolean",
    )


def test_null_conversion_only_affects_string_columns(parts):
    assert_rows(
        cleaning.empty_to_null(parts).drop("alias").distinct(),
        [(None, *OTHER_COLUMN_VALUES), (" ", *OTHER_COLUMN_VALUES)],
    )
    assert_rows(
        cleaning.blank_to_null(parts).drop("alias").distinct(),
        [(None, *OTHER_COLUMN_VALUES)],
    )


def test_empty_string_is_not_treated_as_null(parts):
    assert_rows(
        cleaning.fill_from(parts, {"code": "alias"}).select("code"),
        [("",), (" ",), ("No. 07",), (None,)],
    )
    assert_rows(
        cleaning.drop_null_rows(parts, ["code", "alias"]).select("alias"), [("x",)]
    )
    flagged_df = cleaning.flag_present(parts, {"has_both": ["code", "alias"]})
    assert_rows(count_by(flagged_df, ["has_both"], "parts"), [(True, 1), (False, 3)])


def test_text_transforms_chain_and_digit_extraction_preserves_source_column(parts):
    cleaned_df = parts.transform(cleaning.lower_case, ["alias"]).transform(
        cleaning.keep_digits, {"number": "alias"}
    )
    assert_rows(
        cleaned_df.select("alias", "number").distinct(),
        [("x", ""), ("no. 07", "07"), (None, None)],
    )


def test_deduplication_groups_null_keys_and_ranks_nulls_lowest(parts):
    for df in (parts, parts.union(parts).repartition(3)):
        deduplicated_df = keep_greatest(df, ["code"], ["alias"]).select("code", "alias")
        assert_rows(deduplicated_df, [("", "x"), (" ", None), (None, "No. 07")])


def test_serialise_and_explode_round_trip(parts):
    batches_df = serialise_rows(parts, ["code", "tags"]).selectExpr(
        "concat('[null,', record_json, ']') AS body"
    )
    records = explode_batches(batches_df, "body").filter("element_no = 1").collect()
    expected = [{"code": code, "tags": [""]} for code in ("", " ", None, None)]
    assert [json.loads(row.record_json) for row in records] == expected
