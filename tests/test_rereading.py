"""Test how often jobs scan their input and that scan optimizations preserve edge-case rows. All data is synthetic."""

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from bestiary.jobs.recovery import backfill_versions
from bestiary.operators import history, sieve
from bestiary.sources.table import Table
from bestiary.streaming import ingest
from tests.builders import StreamInputFolder, make_record, records, rows


@contextmanager
def reading(spark):
    """Yield a metrics object whose `rows` is set on exit to the number of rows scanned inside the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    scan_metrics = SimpleNamespace(rows=0)
    first_job_id = context.dagScheduler().numTotalJobs()
    yield scan_metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    scan_metrics.rows = sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.fixture(params=["fine", "passing everything"])
def any_sieve(request, monkeypatch):
    """Run with a normal Bloom filter and a saturated one that passes every row; results must be the same."""
    if request.param != "fine":
        monkeypatch.setattr(sieve, "WORDS", 1)
        monkeypatch.setattr(sieve, "_BITS_PER_KEY", 0)


def test_upsert_scans_batch_only_for_caching_keys_and_documents(spark, tmp_path):
    records_df = records(
        spark,
        *(
            make_record(n, 7, n % 5 if n % 100 else None, second=n)
            for n in range(1_000)
        ),
    )
    inbox = StreamInputFolder(tmp_path / "in")
    for batch_df in (
        records_df,
        records_df.withColumn("record_id", F.col("record_id") + 1_000),
    ):
        stream = inbox.deliver(batch_df)
        with reading(spark) as scan_metrics:
            assert (
                ingest.upsert_documents(stream, f"{tmp_path}/stored").input_rows
                == 1_000
            )
        assert 1_000 <= scan_metrics.rows < 3_200


def test_backfill_scans_late_record_source_and_versions_once(spark, tmp_path):
    history_table = Table(spark, tmp_path / "history")
    versions_table = Table(spark, tmp_path / "versions")
    on_time_df = records(spark, *(make_record(n, 1, n) for n in range(1_000)))
    history_table.append(on_time_df)
    versions_table.replace(history.versions(history_table.read()))
    on_time_df.union(records(spark, make_record(1_000, 1, 7, "late", 5))).write.parquet(
        f"{tmp_path}/landed"
    )
    late_df = spark.read.parquet(f"{tmp_path}/landed").where(
        F.second("fetched_at") == 5
    )
    with reading(spark) as scan_metrics:
        report = rows(
            backfill_versions(
                versions_table.folder.path, history_table.folder.path, late_df
            ),
            "record_id",
            "action",
        )
    assert report == [(7, "retimed"), (1_000, "added")]
    # The history table is scanned twice: once for its record ids and once for the documents to reprocess.
    assert 3_000 <= scan_metrics.rows < 4_200


def test_backfill_handles_nulls_duplicates_and_empty_input(spark, tmp_path, any_sieve):
    history_table = Table(spark, tmp_path / "history")
    versions_table = Table(spark, tmp_path / "versions")
    history_table.append(
        records(
            spark,
            make_record(1, 1, 1, "a", 1),
            make_record(2, 1, 2, "a", 1),
            make_record(3, 1, 3, "a", 1),
        )
    )
    versions_table.replace(history.versions(history_table.read()))
    edge_cases = [
        make_record(4, 1, None),
        make_record(5, 1, 1, None, 2),
        make_record(6, 1, 2, "a", fetched_at=None),
        make_record(1, 1, 1, "a", 1),
    ]
    late_df = records(spark, *edge_cases, *edge_cases)
    assert rows(
        backfill_versions(
            versions_table.folder.path, history_table.folder.path, late_df
        ),
        "record_id",
        "action",
        "name",
    ) == [
        (1, "retimed", "a"),
        (2, "removed", "a"),
        (5, "added", None),
        (6, "added", "a"),
    ]
    assert backfill_versions(
        versions_table.folder.path, history_table.folder.path, records(spark)
    ).isEmpty()
    assert rows(versions_table.read(), "record_id", "version", "observations") == [
        (1, 1, 1),
        (3, 1, 1),
        (5, 2, 1),
        (6, 1, 2),
    ]
    assert rows(history_table.read(), "record_id") == [(n,) for n in range(1, 7)]
    assert versions_table.next_version() == history_table.next_version() == 2


def test_ingest_scans_batch_keys_once(spark, tmp_path):
    stream = StreamInputFolder(tmp_path / "in").deliver(
        records(spark, *(make_record(n, 7, n) for n in [*range(999), 3]))
    )
    with reading(spark) as scan_metrics:
        assert ingest.ingest_once(stream, f"{tmp_path}/history").input_rows == 1_000
    # The batch is cached, then scanned for keys, duplicates and the remaining records; the new keys are read back.
    assert 1_000 <= scan_metrics.rows < 5_200
    assert Table(spark, tmp_path / "history").read().count() == 999


def test_ingest_handles_nulls_duplicates_and_empty_batches(spark, tmp_path, any_sieve):
    first_batch = [
        make_record(1, 20, 1),
        make_record(2, 10, None, None),
        make_record(None, 10, 5),
    ]
    # Some duplicates have a different snapshot epoch than their first occurrence.
    second_batch = [
        make_record(1, 10, 1),
        make_record(1, 20, 1),
        make_record(3, 10, 1),
        make_record(3, 30, 1),
        make_record(4, 10, 1),
        first_batch[2],
    ]
    inbox = StreamInputFolder(tmp_path / "in")
    table = Table(spark, tmp_path / "history")
    for batch in (first_batch * 2, second_batch, first_batch, []):
        ingest.ingest_once(inbox.deliver(records(spark, *batch)), table.folder.path)
    assert rows(table.read(), "record_id", "id") == [(1, 1), (2, None), (3, 1), (4, 1)]
    assert table.next_version() == 4 and table.schema().names == records(spark).columns
