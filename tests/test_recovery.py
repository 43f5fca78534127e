"""Test truncated file recovery, change feed repair and version backfills. All data corruption here is synthetic."""

import json
import re
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from bestiary.jobs.recovery import backfill_versions, repair_feed, salvage_files
from bestiary.model import DELETE, INSERT, POSTIMAGE, PREIMAGE
from bestiary.operators import backfill, feed, history, repair
from bestiary.operators.salvage import find_last_complete_element_end
from bestiary.plans.landing import salvage_cut_files
from bestiary.sources.dataset import read_input
from bestiary.sources.table import Table
from bestiary.streaming.clean import mirror_feed
from tests.builders import (
    at,
    change,
    changes,
    document,
    make_record,
    records,
    rows,
    stored,
)

JSON_ARRAY_TEXT = ' [ {"id":1,"name":"a\\"],\\\\"} ,\n-12.5e3,"é\\u00e9,",[{"id":9},[]],true,{"id":2,"moves":[{},null]} ] '


def try_parse_json(text: str | bytes) -> list | None:
    """Return the parsed value in a single-element list, or None if the JSON is invalid."""
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return None


def brute_force_recover(content: bytes) -> list:
    """Recover array elements by closing and parsing each prefix, longest first."""
    attempts = (
        try_parse_json(content[:end].decode(errors="replace") + "]")
        for end in range(len(content), 0, -1)
    )
    return next(filter(None, attempts), [[]])[0]


def recover_with_parser(content: bytes) -> list:
    return (
        json.loads(content[:end] + b"]")
        if (end := find_last_complete_element_end(content))
        else []
    )


def test_recovery_matches_brute_force_at_every_truncation_offset():
    content = JSON_ARRAY_TEXT.encode()
    for end in range(len(content) + 1):
        assert recover_with_parser(content[:end]) == brute_force_recover(content[:end])


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from(
            [*'[]{},,,:"\\ \n\t01.-ex', "{}", '"a"', "null", "NaN", '{"a":[1]}']
        ),
        max_size=10,
    )
)
def test_recovery_matches_brute_force_on_malformed_json(tokens):
    content = f"[{''.join(tokens)}".encode()
    assert recover_with_parser(content) == brute_force_recover(content)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_salvage_report_matches_python_reference(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    existing_keys = set()
    corrupt_files = []

    def get_typed(doc: dict, field: str, expected_type: type) -> object:
        return doc[field] if type(doc.get(field)) is expected_type else None

    for file in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist():
        if name_match := re.fullmatch(r"([0-9]+)_[0-9]+\.json", file["file_name"]):
            for value in (
                try_parse_json(file["content"])
                or corrupt_files.append((int(name_match[1]), file))
                or ()
            ):
                docs = value if isinstance(value, list) else [value]
                existing_keys |= {
                    (int(name_match[1]), get_typed(doc, "id", int))
                    for doc in docs
                    if isinstance(doc, dict)
                }
    expected = []
    for epoch, file in corrupt_files:
        recovered = [
            (
                position,
                id,
                get_typed(doc, "name", str),
                get_typed(doc, "weight", int),
                None if moves is None else len(moves),
            )
            for position, doc in enumerate(
                recover_with_parser(file["content"].encode()), 1
            )
            if isinstance(doc, dict)
            for id, moves in [
                (get_typed(doc, "id", int), get_typed(doc, "moves", list))
            ]
        ]
        for position, id, *values in recovered or [(0, None, None, None, None)]:
            expected.append(
                (
                    file["file_name"],
                    position,
                    id,
                    *values,
                    id is not None and (epoch, id) not in existing_keys,
                )
            )
    assert Counter(rows(salvage_cut_files(spark, data_dir))) == Counter(expected)
    assert expected or folder == "empty_dir"


def test_repair_feed_fixes_each_violation_type(spark, tmp_path):
    base_df = stored(spark, *(document(id, "a") for id in (1, 2, 3, 4)))
    changes_df = changes(
        spark,
        *[change(1, POSTIMAGE, 1, "b")] * 2,
        *(
            change(1, PREIMAGE, 2, "a"),
            change(3, PREIMAGE, 2, "b"),
            change(3, POSTIMAGE, 2, "c"),
        ),
        *(
            change(2, DELETE, 3, "stale"),
            change(3, DELETE, 3, "a"),
            change(4, POSTIMAGE, 3, "back"),
        ),
        *(change(2, INSERT, 4, "a"), change(5, PREIMAGE, 4, "a")),
    )
    result = repair_feed(base_df, changes_df, str(tmp_path))
    columns = ("id", "_commit_version", "_change_type", "name", "_repair")
    assert rows(result.changes, *columns) == [
        (1, 1, POSTIMAGE, "b", "kept"),
        (1, 1, PREIMAGE, "a", "added"),
        (2, 1, POSTIMAGE, "b", "added"),
        (2, 1, PREIMAGE, "a", "kept"),
        (2, 3, POSTIMAGE, "c", "kept"),
        (2, 3, PREIMAGE, "b", "kept"),
        (3, 2, DELETE, "a", "corrected"),
        (3, 4, INSERT, "back", "added"),
        (4, 2, POSTIMAGE, "a", "added"),
        (4, 2, PREIMAGE, "a", "added"),
    ]
    assert rows(result.quarantine.read(), *columns) == [
        (3, 2, DELETE, "stale", "corrected"),
        (3, 3, DELETE, "a", "dropped"),
        (3, 4, POSTIMAGE, "back", "dropped"),
        (4, 2, INSERT, "a", "dropped"),
        (4, 5, PREIMAGE, "a", "dropped"),
    ]
    commit_df = result.feed.read(2, 2)
    assert rows(commit_df, "id", F.unix_seconds("_commit_timestamp")) == [
        (id, at(2).timestamp()) for id in (3, 4, 4)
    ]
    assert (
        "PartitionFilters: [isnotnull(_commit_version"
        in commit_df._jdf.queryExecution().executedPlan().toString()
    )
    mirror_feed(result.feed.stream(), f"{tmp_path}/clean")
    assert rows(Table(spark, f"{tmp_path}/clean").read(), "id", "name") == [
        (1, "B"),
        (2, "C"),
        (3, "Back"),
        (4, "A"),
    ]
    with pytest.raises(FileExistsError):
        repair_feed(base_df, changes_df, str(tmp_path))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_repaired_feed_is_valid_and_repair_is_idempotent(
    request, spark, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    base_df, changes_df = (
        read_input(spark, data_dir, name) for name in ("creatures", "creature_changes")
    )
    repaired_df = repair_feed(base_df, changes_df, str(tmp_path)).feed.read()
    assert (
        feed.find_integrity_violations(base_df, repaired_df).isEmpty()
        and not feed.find_integrity_violations(base_df, changes_df).isEmpty()
    )
    assert rows(repair.reconcile(base_df, repaired_df).groupBy("repair").count()) == [
        ("kept", repaired_df.count())
    ]


def collect_as_json(df) -> list[tuple]:
    return rows(df, F.to_json(F.struct(*sorted(df.columns))))


def write_versions_and_log(spark, directory: Path, on_time_df) -> tuple[Table, Table]:
    versions = Table(spark, directory / "versions")
    log = Table(spark, directory / "history")
    versions.replace(history.versions(on_time_df))
    log.append(on_time_df)
    return versions, log


def test_late_records_split_backdate_and_close_versions(spark, tmp_path):
    def make_history(id: int, *fetches: tuple[int, str]) -> list[dict]:
        return [
            make_record(100 * id + second, 1, id, name, second)
            for second, name in fetches
        ]

    on_time = [
        *make_history(1, (1, "z"), (2, "a"), (6, "a")),
        *make_history(2, (1, "a"), (6, "b")),
        *make_history(3, (1, "a")),
    ]
    late_df = records(
        spark,
        *make_history(1, (4, "b")),
        *make_history(2, (4, "b")),
        *make_history(4, (4, "n")),
        make_record(9, 1, None),
    )
    versions, log = write_versions_and_log(spark, tmp_path, records(spark, *on_time))
    resume_points_df = backfill.resumptions(versions.read(), late_df)
    assert rows(
        backfill.select_rows_to_backfill(log.read(), resume_points_df), "record_id"
    ) == [(102,), (106,), (201,), (206,)]

    report_df = backfill_versions(versions.folder.path, log.folder.path, late_df)
    valid_to_cols = (F.second(name) for name in ("old_valid_to", "new_valid_to"))
    assert rows(report_df, "record_id", "action", *valid_to_cols) == [
        (102, "retimed", None, 4),
        (104, "added", None, 6),
        (106, "added", None, None),
        (201, "retimed", 6, 4),
        (204, "added", None, None),
        (206, "removed", None, None),
        (404, "added", None, None),
    ]
    writes = versions.writes(), log.writes()
    assert [id for (id,) in rows(versions.rows_of(writes[0][-1:]), "record_id")] == [
        102,
        104,
        106,
        201,
        204,
        404,
    ]
    assert backfill_versions(versions.folder.path, log.folder.path, late_df).isEmpty()
    assert (versions.writes(), log.writes()) == writes


def test_backfill_matches_full_rebuild_with_skewed_key_and_after_crash(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    all_records = [
        make_record(
            record_id,
            1,
            rng.choice([7, 7, rng.randrange(30)]),
            rng.choice("aab"),
            rng.randrange(40),
        )
        for record_id in range(400)
    ]
    all_records += rng.choices(all_records, k=30)
    versions, log = write_versions_and_log(
        spark, tmp_path, records(spark, *all_records[:330])
    )
    backfill_versions(
        versions.folder.path,
        log.folder.path,
        records(spark, *all_records[330:345]),
        chunks=5,
    )
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Table, "upsert", lambda *_: 1 / 0)
        backfill_versions(
            versions.folder.path, log.folder.path, records(spark, *all_records[345:])
        )
    backfill_versions(
        versions.folder.path,
        log.folder.path,
        records(spark, *all_records[345:]),
        chunks=5,
    )
    assert collect_as_json(versions.read()) == collect_as_json(
        history.versions(records(spark, *all_records))
    )
    assert log.read().count() == 400
