"""Tests for reading declared sources and parsing JSON Lines."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from chronomart import Source
from chronomart.sources.declared import MissingColumnsError
from chronomart.sources.json_lines import parse_lines
from chronomart.sources.local import local_rows
from tests.helpers import collect_sorted

# Synthetic input lines with their expected (status, id, name). Most are deliberately invalid.
LINES = [
    ('{"id": 1, "name": "old"}', ("superseded", 1, "old")),
    (
        ' {"name": " Z\\u00f6\\n\\ud83d\\ude00", "more": {"id": [2]}, "id": 1}\r',
        ("loaded", 1, " Zö\n😀"),
    ),
    ('{"id": 1, "name": 5}', ("bad_value", None, None)),
    ('{"id": 9223372036854775807, "name": null}', ("loaded", 2**63 - 1, None)),
    ('{"id": -9223372036854775808, "Name": "x"}', ("loaded", -(2**63), None)),
    *(
        (f'{{"id": {value}}}', ("bad_id", None, None))
        for value in (2**63, "1.0", "1e2", '"3"', "null", "true", "[1]")
    ),
    ('{"ID": 4, "name": false}', ("bad_id", None, None)),
    ("{}", ("bad_id", None, None)),
    *(
        (f'{{"id": 5, "name": {value}}}', ("bad_value", None, None))
        for value in ('["a"]', "{}", "false", "1.5")
    ),
    *(
        (text, ("malformed", None, None))
        for text in (
            "",
            " ",
            "null",
            "[]",
            '"a"',
            '[{"id": 6}]',
            '{"id": 6',
            "{'id': 6}",
            '{"id": 06}',
            '{"id": NaN}',
        )
    ),
    *(
        (f'{{"id": 7}}{suffix}', ("malformed", None, None))
        for suffix in (" x", "}", "]", ",", ', {"id": 8}', ', "a": 1')
    ),
]


def parse_texts(spark, texts, schema):
    lines_df = local_rows(spark, enumerate(texts), "line int, text string")
    return parse_lines(lines_df, "text", "line", StructType.fromDDL(schema), ["id"])


def test_parse_lines_assigns_first_matching_status(spark):
    parsed_df = parse_texts(
        spark, [text for text, _ in LINES], "id bigint, name string"
    )
    assert [
        (text, tuple(fields))
        for _, text, *fields in collect_sorted(
            parsed_df, "line", "text", "status", "id", "name"
        )
    ] == LINES


def test_parse_lines_casts_values_to_schema_types(spark):
    valid_line = '{"id": 1, "price": 2.5, "since": "2024-01-31", "sold": true}'
    texts = [valid_line, '{"id": 2, "since": "soon"}', '{"id": 300}']
    parsed_df = parse_texts(
        spark, texts, "id tinyint, price decimal(4,2), since date, sold boolean"
    )
    assert collect_sorted(parsed_df, "line", "status", "price", "since", "sold") == [
        (0, "loaded", Decimal("2.50"), date(2024, 1, 31), True),
        (1, "bad_value", None, None, None),
        (2, "bad_id", None, None, None),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_source_is_read_with_declared_schema(spark, tmp_path, file_format):
    source = Source("shops", "id bigint, name string", file_format, {"header": "true"})
    input_df = local_rows(spark, [(1, "a"), (2, None)], "id int, name string")
    input_df.write.save(
        str(tmp_path / f"shops.{file_format}"), file_format, header=True
    )
    result_df = source.read(spark, str(tmp_path))
    assert result_df.dtypes == [("id", "bigint"), ("name", "string")]
    assert collect_sorted(result_df, "id", "name") == [(1, "a"), (2, None)]


def test_missing_column_raises_only_when_requested(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "shops.parquet"))
    source = Source("shops", "id bigint, name string")
    assert source.read(spark, str(tmp_path), ["id"]).count() == 1
    with pytest.raises(MissingColumnsError, match="name"):
        source.read(spark, str(tmp_path))
