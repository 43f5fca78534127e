"""Tests that all documents and fields are preserved regardless of file size, field names or session config."""

import json

import pytest
from bestiary.model import escape_json_key, json_key
from bestiary.operators import responses
from bestiary.streaming.ingest import LandingIngest
from tests.builders import document, rows

COLLIDING_DOCUMENT = {
    "id": 1,
    "Name": "UP",
    "name": "a",
    "hash": "abc",
    "fetched_at": "x",
    "record_id": 7,
}
COLLIDING_DOCUMENT["e"] = [{"K": 1, "k": 2}]
ESCAPED_COLUMNS = (
    "name",
    "`~%4eame`",
    "`~hash`",
    "`~fetched_at`",
    "`~record_id`",
    "e.K",
    "e.`~k`",
)
EXPECTED_VALUES = ("a", "UP", "abc", "x", 7, [1], [2])


@pytest.mark.parametrize("key", ["hash", "Name", "~hash", "a b.É%41"])
def test_json_key_escaping_round_trips(key):
    assert (
        json_key(escape_json_key(key)) == key
        and escape_json_key(key) == escape_json_key(key).lower()
    )
