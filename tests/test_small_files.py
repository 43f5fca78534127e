"""Test that landing folders with many small files do not cause excessive filesystem calls or Spark tasks."""

import pytest
from bestiary.jobs.recovery import salvage_files
from bestiary.session import setting
from bestiary.sources.filesystem import Folder
from bestiary.streaming import ingest
from tests.builders import write_landing_file, rows, stored

FILES = 600


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """Create a landing folder with two snapshots and remove `Folder.files` to prevent per-file lookups."""
    for part in range(FILES):
        write_landing_file(
            tmp_path / "landing", f"{1 + part % 2}_{part}.json", [{"id": part}]
        )
    monkeypatch.delattr(Folder, "files")
    return tmp_path / "landing"


def test_schema_widening_reads_pending_files_by_directory(spark, folder, tmp_path):
    job = ingest.LandingIngest(spark, folder, f"{tmp_path}/tables")
    job.run_widening()
    assert rows(job.history.read(), "id") == [(part,) for part in range(FILES)]


def test_salvage_reads_valid_and_truncated_files_by_directory(spark, folder, tmp_path):
    # Intentionally truncated.
    write_landing_file(folder, "1_9999.json", '[{"id": 0}, {"id": 1}, {"id"')
    salvaged = salvage_files(spark, str(folder), f"{tmp_path}/salvaged")
    assert rows(salvaged.documents, "id", "needed") == [(0, False), (1, True)]


def test_small_files_are_packed_into_few_partitions(
    spark, folder, tmp_path, monkeypatch
):
    partition_counts = []
    original_json_files = ingest.JsonFiles

    def record_partition_count(files_df):
        partition_counts.append(files_df.rdd.getNumPartitions())
        return original_json_files(files_df)

    monkeypatch.setattr(ingest, "JsonFiles", record_partition_count)
    with setting(spark, "spark.sql.files.openCostInBytes", "4m"):
        ingest.LandingIngest(spark, folder, f"{tmp_path}/tables").run()
    assert partition_counts and max(partition_counts) <= 2 * (
        spark.sparkContext.defaultParallelism + 1
    )


def test_streaming_ingest_starts_no_parallel_listing_jobs(spark, folder, tmp_path):
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    listing_jobs = metrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
    job = ingest.LandingIngest(spark, folder, f"{tmp_path}/tables")
    initial_count = listing_jobs.getCount()
    job.run()
    write_landing_file(folder, "3_0.json", [{"id": FILES}])
    job.run()
    assert rows(job.history.read(), "id") == [(part,) for part in range(FILES + 1)]
    assert listing_jobs.getCount() == initial_count
