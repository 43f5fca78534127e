"""Test that patch-encoded history captures changes and restores every record."""

import json
from collections.abc import Iterator
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from bestiary.jobs.patched_history import PatchedHistory
from bestiary.operators.patches import encode_as_patches, restored
from bestiary.plans.history import history_to_patches
from bestiary.sources.dataset import read_input
from tests.builders import at, make_dataframe, rows

SCALARS = st.none() | st.integers(0, 1)
ENTRIES = st.none() | st.fixed_dictionaries(
    {"n": SCALARS, "inner": st.none() | st.lists(SCALARS, max_size=3)}
)
DOCUMENTS = st.fixed_dictionaries(
    {"list": st.none() | st.lists(ENTRIES, max_size=4), "one": ENTRIES}
)


def reference_diff(old: object, new: object, path: str = "") -> Iterator[tuple]:
    if isinstance(old, dict) and isinstance(new, dict):
        for key in new:
            yield from reference_diff(old[key], new[key], f"{path}/{key}")
    elif isinstance(old, list) and isinstance(new, list):
        for index in range(max(len(old), len(new))):
            if index >= len(new):
                yield f"{path}/{index}", "remove", None
            elif index >= len(old):
                yield f"{path}/{index}", "add", json.dumps(new[index])
            else:
                yield from reference_diff(old[index], new[index], f"{path}/{index}")
    elif old != new:
        yield path, "replace", json.dumps(new)


def collect_sorted_records(df) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda record: record["record_id"])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_patch_report_matches_python_reference(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    records = pq.read_table(f"{data_dir}/harvest_docs.parquet")
    records = records.drop_columns(["snapshot_epoch", "landed_at"]).to_pylist()
    docs_by_key = {
        tuple(map(row.pop, ("id", "fetched_at", "record_id"))): row
        for row in records
        if row["id"] is not None
    }
    expected = [
        (new_key[0], new_key[2], *patch)
        for old_key, new_key in pairwise(sorted(docs_by_key))
        if old_key[0] == new_key[0]
        for patch in reference_diff(docs_by_key[old_key], docs_by_key[new_key])
    ]
    report = rows(history_to_patches(spark, data_dir))
    actual = [(*key, value and json.dumps(json.loads(value))) for *key, value in report]
    assert actual == sorted(expected) and (expected or folder == "empty_dir")


def test_patched_history_round_trips_all_records(spark, odd_dir, tmp_path):
    records_df = read_input(spark, odd_dir, "harvest_docs")
    PatchedHistory(spark, tmp_path / "patched").create(records_df, chunks=7)
    history = PatchedHistory(spark, tmp_path / "patched")
    expected = collect_sorted_records(records_df.dropDuplicates(["record_id"]))
    assert collect_sorted_records(history.restore()) == expected
    record_ids_df = records_df.where("record_id % 50 = 0").select("record_id")
    assert collect_sorted_records(history.restore(record_ids_df)) == [
        record for record in expected if record["record_id"] % 50 == 0
    ]
    restored_df = restored(
        spark.read.parquet(f"{tmp_path}/patched/firsts"), history.patches(), chunks=20
    )
    assert collect_sorted_records(restored_df) == [
        record for record in expected if record["id"] is not None
    ]
    with pytest.raises(FileExistsError):
        history.create(records_df)


def test_patches_support_added_columns_of_any_name_and_type(spark):
    schema = "record_id long, fetched_at timestamp, id long, "
    schema += "`a/b.~` decimal(30, 5), seen timestamp, m map<string, double>"
    values = [
        {},
        {"a/b.~": Decimal("1234567890123456789012.34567"), "m": {"x": 0.1}},
        {"seen": at(0.000_001), "m": {}},
    ]
    records = [
        {"record_id": n, "fetched_at": at(0), "id": 1, **fields}
        for n, fields in enumerate(values)
    ]
    records_df = make_dataframe(spark, records, schema)
    base_df, patches_df = encode_as_patches(records_df)
    assert rows(patches_df, "record_id", "patches.path") == [
        (1, ["/a~1b.~0", "/m"]),
        (2, ["/a~1b.~0", "/seen", "/m"]),
    ]
    assert collect_sorted_records(
        restored(base_df, patches_df)
    ) == collect_sorted_records(records_df)
