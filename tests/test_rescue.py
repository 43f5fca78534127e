"""Test that values that do not match the table schema are rescued without data loss."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from bestiary.jobs.rescue import load_losslessly, reconstruct_documents
from bestiary.session import create_small_df
from bestiary.sources.table import Table
from tests.builders import rows

TEXTS_SCHEMA = "source string, content string"
ARROW_TO_PYTHON_TYPES = {pa.int64(): int, pa.string(): str, pa.bool_(): bool}


def parse_json_lossless(text: str | None) -> object:
    """Parse JSON without losing numeric precision. Return None if the text is invalid."""
    try:
        return json.loads(text or "", parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None


def find_schema_mismatches(
    value: object, data_type: pa.DataType | None, path: str = ""
) -> Iterator[tuple]:
    if value is None:
        return
    if data_type is None:
        yield path, "unknown_field", value
    elif pa.types.is_struct(data_type) and isinstance(value, dict):
        for key, child in value.items():
            escaped_key = key.replace("~", "~0").replace("/", "~1")
            yield from find_schema_mismatches(
                child,
                {field.name: field.type for field in data_type}.get(key),
                f"{path}/{escaped_key}",
            )
    elif pa.types.is_list(data_type) and isinstance(value, list):
        for index, child in enumerate(value):
            yield from find_schema_mismatches(
                child, data_type.value_type, f"{path}/{index}"
            )
    elif type(value) is not ARROW_TO_PYTHON_TYPES.get(data_type) or (
        type(value) is int and not -(2**63) <= value < 2**63
    ):
        yield path, "mistyped", value


def drop_null_fields(value: object) -> object:
    if isinstance(value, dict):
        return {
            key: drop_null_fields(child)
            for key, child in value.items()
            if child is not None
        }
    return (
        [drop_null_fields(child) for child in value]
        if isinstance(value, list)
        else value
    )


def test_documents_round_trip_with_arbitrary_schema(spark, tmp_path):
    schema = StructType.fromDDL(
        "id long, name string, small tinyint, ratio double, price decimal(5, 2), day date, _source boolean, "
        "`a/b` struct<list: array<struct<n: int>>>, counts map<string, int>"
    )
    valid_json = [
        '{"id":1,"name":"1.5, \\"2e3\\"]","small":7,"ratio":0.25,"price":1.50,"day":"2024-02-29","_source":true,'
        '"a/b":{"list":[{"n":1},null]},"counts":{"x":1},"unknown":null}',
        '{"id":1.0,"name":2.50,"small":300,"ratio":1e400,"price":1.234,"day":"soon","_source":"true","Name":{"k":1E-2},'
        '"a/b":{"list":[{"n":"1","~":[]},4]},"counts":{"x":1,"y/":true}}',
        '{"id":9223372036854775808,"small":1,"small":"last","a/b":[],"counts":'
        + "1234567890" * 5
        + "}",
    ]
    # Intentionally malformed.
    invalid_json = ["{1.5:2}", "[01.5]", '{"id":1.5', "", None]
    input_rows = [
        ("list", f"[{valid_json[0]}, 0.5, {valid_json[1]}]"),
        ("lone", valid_json[2]),
        *(("bad", text) for text in invalid_json),
    ]
    for _ in range(2):
        loaded_df = load_losslessly(
            create_small_df(spark, input_rows, TEXTS_SCHEMA),
            schema,
            str(tmp_path),
            "first",
        ).read()

    expected_values = (
        1,
        '1.5, "2e3"]',
        7,
        0.25,
        Decimal("1.5"),
        date(2024, 2, 29),
        True,
        ([(1,), None],),
        {"x": 1},
        [],
    )
    assert loaded_df.where("id = 1").collect() == [("list", 1, *expected_values)]
    assert {
        path: value
        for path, _, value in rows(
            loaded_df.where("_position = 3"), F.inline("_rescued")
        )
    } == {
        "/id": "1.0",
        "/name": "2.50",
        "/small": "300",
        "/ratio": "1e400",
        "/price": "1.234",
        "/day": '"soon"',
        "/_source": '"true"',
        "/Name": '{"k":1E-2}',
        "/a~1b/list/0/n": '"1"',
        "/a~1b/list/0/~0": "[]",
        "/a~1b/list/1": "4",
        "/counts/y~1": "true",
    }
    reconstructed = [
        drop_null_fields(parse_json_lossless(text))
        for _, _, text in rows(reconstruct_documents(loaded_df))
    ]
    assert reconstructed == [
        drop_null_fields(parse_json_lossless(text)) for text in valid_json
    ]
    assert Counter(
        text for _, text in rows(Table(spark, tmp_path / "quarantine").read())
    ) == Counter(invalid_json)
