import json

import pytest
from bestiary.jobs.maintenance import compact_history, validate_records
from bestiary.operators import feed
from bestiary.operators.history import collect_harvest_epochs
from bestiary.sources.table import Table
from tests.builders import documents, make_record, records, rows, stored


def test_recompacting_history_preserves_documents(spark, tmp_path):
    history_df = records(
        spark,
        make_record(1, 10, 1, second=5),
        make_record(2, 10, 1),
        make_record(3, 20, 1),
        *[make_record(4, 20, None)] * 2
    )
    table = compact_history(history_df, tmp_path / "history")
    assert rows(table.read(), "record_id", "replaced") == [(1, 1), (3, 0)]
    assert rows(
        compact_history(table.read(), tmp_path / "history").read(), "record_id"
    ) == [(1,), (3,)]
    assert rows(
        Table(spark, tmp_path / "history" / "without_id").read(), "record_id"
    ) == [(4,)]


def test_validation_separates_valid_and_invalid_records(spark, tmp_path):
    harvest_df = records(
        spark,
        make_record(1, 10, 1),
        *[make_record(2, 10, 1)] * 2,
        make_record(3, 10, 2, "", height=0)
    )
    assert rows(validate_records(harvest_df, tmp_path).read()) == [
        (1, "superseded", 1),
        (3, "bad_size", 2),
        (3, "missing_name", 2),
    ]
    assert rows(
        Table(spark, tmp_path / "records").read().where("sound"), "record_id", "name"
    ) == [(2, "mossling")]
