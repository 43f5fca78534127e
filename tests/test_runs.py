"""Test progress reporting and partition pruning for streaming runs."""

from collections import Counter
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bestiary.model import DELETE, DOCUMENT_SCHEMA, INSERT, POSTIMAGE
from bestiary.plans.streams import refresh_progress_report
from bestiary.session import setting
from bestiary.sources.table import ID_RANGE_BITS, Table
from bestiary.streaming import clean, ingest
from tests.builders import (
    StreamInputFolder,
    change,
    changes,
    document,
    documents,
    write_landing_file,
    records,
    rows,
    stored,
)

IDS_IN_DISTINCT_RANGES = [range_index << ID_RANGE_BITS for range_index in range(4)]


def test_reports_all_batches_with_small_progress_buffer(spark, tmp_path):
    def run_ingest():
        paths = (f"{tmp_path}/{name}" for name in ("history", "checkpoint"))
        return ingest.ingest_json(
            spark,
            f"{tmp_path}/in",
            DOCUMENT_SCHEMA,
            *paths,
            name="named",
            files_per_batch=1,
        )

    for id in range(8):
        write_landing_file(tmp_path / "in", f"{id}.json", [document(id)] * 2)
    with setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "3"):
        first_run, idle_run = run_ingest(), run_ingest()
        write_landing_file(tmp_path / "in", "late.json", document(9))
        last_run = run_ingest()
    assert (
        first_run.name,
        first_run.batches,
        first_run.input_rows,
        first_run.start_offset,
    ) == ("named", 8, 16, None)
    assert [progress["batchId"] for progress in first_run.progress] == [
        *range(8)
    ] and first_run.rows_per_second > 0
    assert (
        idle_run.batches,
        idle_run.input_rows,
        idle_run.rows_per_second,
        idle_run.progress,
    ) == (0, 0, 0, [])
    assert (
        first_run.end_offset
        == idle_run.start_offset
        == idle_run.end_offset
        == last_run.start_offset
        != last_run.end_offset
    )


def test_replayed_batch_reports_complete_metrics(spark, tmp_path, monkeypatch):
    stream = StreamInputFolder(tmp_path / "in").deliver(
        changes(spark, change(3, INSERT, 1), change(5, DELETE, 2))
    )
    original_upsert = Table.upsert
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(Table, "upsert", lambda *args: original_upsert(*args) and 1 / 0)
        clean.follow_feed(stream, f"{tmp_path}/clean")
    report = clean.follow_feed(stream, f"{tmp_path}/clean")
    observed = [
        report.observed(clean.FEED_READ, name)
        for name in ("new_value_rows", "first_version", "last_version")
    ]
    assert (report.input_rows, observed) == (2, [[1], [3], [5]])
    assert Table(spark, tmp_path / "clean").next_version() == 1


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_runs_neither_skip_nor_reread_commits(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    feed = pq.read_table(f"{data_dir}/creature_changes.parquet").to_pydict()
    row_counts = Counter(feed["_commit_version"])
    version_type_pairs = zip(feed["_commit_version"], feed["_change_type"])
    new_value_counts = Counter(
        version
        for version, change_type in version_type_pairs
        if change_type in (INSERT, POSTIMAGE)
    )
    version_groups = [
        sorted(row_counts)[start : start + 10]
        for start in range(0, len(row_counts), 10)
    ]
    expected = [
        (
            sum(map(row_counts.get, group)),
            sum(new_value_counts[version] for version in group),
            group[0],
            group[-1],
        )
        for group in version_groups
    ]

    *non_empty_runs, idle_run = runs = (
        refresh_progress_report(spark, data_dir).orderBy("run").collect()
    )
    assert [run[:5] for run in runs] == [
        (n, *row) for n, row in enumerate([*expected, (0, 0, None, None)], 1)
    ]
    assert runs[0].start_offset is None and all(
        previous.end_offset == current.start_offset
        for previous, current in pairwise(runs)
    )
    assert all(
        run.start_offset != run.end_offset and run.rows_per_second > 0
        for run in non_empty_runs
    )
    assert (
        idle_run.start_offset == idle_run.end_offset and idle_run.rows_per_second == 0
    )


@contextmanager
def only_range_readable(folder: Path, number: int):
    """Temporarily corrupt the files of all other id range partitions, including footers, so opening one fails."""
    files = [
        path
        for path in folder.rglob("_id_range=*/*.parquet")
        if path.parent.name != f"_id_range={number}"
    ]
    originals = {path: path.read_bytes() for path in files}
    assert originals
    for path in files:
        path.write_text("not to be opened")
    yield
    for path, content in originals.items():
        path.write_bytes(content)


@pytest.mark.parametrize(
    "job, table",
    [(clean.follow_feed, ""), (clean.mirror_feed, ""), (clean.count_games, "members")],
)
def test_change_batch_reads_only_affected_id_range_partitions(
    spark, tmp_path, job, table
):
    inbox = StreamInputFolder(tmp_path / "in")
    output_dir = tmp_path / "out"
    job(
        inbox.deliver(
            changes(
                spark,
                *(
                    change(2, INSERT, id + offset)
                    for id in IDS_IN_DISTINCT_RANGES
                    for offset in (0, 1)
                ),
            )
        ),
        str(output_dir),
    )
    with only_range_readable(output_dir, 2):
        out_of_order_changes = change(3, POSTIMAGE, IDS_IN_DISTINCT_RANGES[2]), change(
            1, INSERT, IDS_IN_DISTINCT_RANGES[2] + 1
        )
        job(inbox.deliver(changes(spark, *out_of_order_changes)), str(output_dir))
    versions = [
        version
        for _, version in rows(
            Table(spark, output_dir / table).read(), "id", "_commit_version"
        )
    ]
    assert versions == [2, 2, 2, 2, 3, 2, 2, 2]


def test_compaction_partitions_existing_rows_by_id_range(spark, tmp_path):
    Table(spark, tmp_path).upsert(
        documents(spark, *map(document, [-1, *IDS_IN_DISTINCT_RANGES])), ["id"]
    )
    Table(spark, tmp_path, by_id_range=True).upsert(
        documents(spark, document(1, "new")), ["id"]
    )
    table = Table(spark, tmp_path)
    batch_df = documents(spark, document(0))
    table.upsert(batch_df.limit(0), ["id"])
    assert table.read(near=batch_df).count() == 6
    table.compact()
    with only_range_readable(tmp_path, 0):
        assert rows(table.read(near=batch_df), "id", "name") == [
            (0, "mossling"),
            (1, "new"),
        ]
    assert table.read().count() == 6 and table.read().columns == DOCUMENT_SCHEMA.names
