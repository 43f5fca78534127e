"""Recovery jobs for upstream failures: truncated files, gaps in the change feed, and late-arriving records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators import backfill, landing, repair, salvage
from bestiary.operators.history import collect_harvest_epochs
from bestiary.operators.sieve import KeyPrefilter
from bestiary.session import tune_for_small_files, run_concurrently
from bestiary.sources.feed_folder import FeedFolder
from bestiary.sources.landing import LandingFolder
from bestiary.sources.replay import land_files
from bestiary.sources.table import Table, read_table
from bestiary.sources.workspace import materialize


class SalvageResult(NamedTuple):
    """The result of `salvage_files`."""

    folder: str
    quarantine: Table
    documents: DataFrame


class RepairResult(NamedTuple):
    """The result of `repair_feed`."""

    feed: FeedFolder
    quarantine: Table
    changes: DataFrame


def salvage_files(
    spark: SparkSession, landing_folder: str, destination: str
) -> SalvageResult:
    """Recover the complete documents from snapshot files with malformed JSON, without modifying the source files.

    Recovered arrays are written to `<destination>/landing` under their original file names, ready for any loader.
    Later splits of a large file have their offset appended to the file number. Unrecoverable bytes are written to
    `<destination>/quarantine` with their `start` offset. Fails if the destination already exists.

    `documents` holds the recovered `landing.entries`, flagged `needed` if their id is in no valid file of the
    same snapshot.
    """
    Table(spark, destination).require_absent()
    folder = LandingFolder(spark, landing_folder)
    quarantine = Table(spark, f"{destination}/quarantine")
    with tune_for_small_files(spark):
        splits = materialize(
            landing.snapshot_files(salvage.recover(folder.open().damaged())), "salvaged"
        )
    recovered_df = splits.where(F.col("content").isNotNull())
    suffix = F.when(
        F.col("start") > 0, F.format_string("%016d.json", "start")
    ).otherwise(".json")
    renamed_df = recovered_df.withColumn(
        "file_name", F.replace("file_name", F.lit(".json"), suffix)
    )
    # Quarantine lists every corrupt file, even one that is only missing its closing bracket.
    corrupt_df = splits.where(
        (F.length("rest") > 0) | (F.col("rest_start") == F.col("size"))
    )
    recovered_folder, _, epochs = run_concurrently(
        spark,
        lambda: land_files(renamed_df, f"{destination}/landing"),
        lambda: quarantine.replace(
            corrupt_df.select("file_name", "rest_start", "rest").toDF(
                "file_name", "start", "bytes"
            )
        ),
        lambda: collect_harvest_epochs(recovered_df),
    )
    entries = landing.entries(
        recovered_df.select("snapshot_epoch", "file_name", "first_position", "content")
    )
    valid_df = landing.entries(landing.snapshot_files(folder.read(epochs)))
    with tune_for_small_files(spark):
        valid_df = materialize(valid_df.select("snapshot_epoch", "id"), "sound-ids")
    return SalvageResult(
        recovered_folder,
        quarantine,
        salvage.with_needed_flag(entries.where(landing.is_document()), valid_df),
    )


def repair_feed(base: DataFrame, export: DataFrame, destination: str) -> RepairResult:
    """Rebuild a consistent change feed from a table's initial rows and a faulty export of its changes.

    The feed is written to `<destination>/feed`, and dropped or corrected export rows to `<destination>/quarantine`.
    Fails if the feed already exists. `changes` holds the feed with an additional `_repair` column.
    """
    spark = export.sparkSession
    feed = FeedFolder(spark, f"{destination}/feed")
    quarantine = Table(spark, f"{destination}/quarantine")
    if feed.folder.exists():
        raise FileExistsError(f"{feed.folder.path} exists already")
    reconciled = materialize(repair.reconcile(base, export), "reconciled")
    quarantine.replace(repair.get_rejected_rows(reconciled))
    feed.create(repair.repaired(reconciled).drop("_repair"))
    return RepairResult(feed, quarantine, repair.repaired(reconciled))


def backfill_versions(
    versions_path: str, history_path: str, late_df: DataFrame, chunks: int | None = None
) -> DataFrame:
    """Merge late records into the versions table built from the history, and return the `find_restatements` report.

    The table ends up equal to a full rebuild, but only changed rows are written. Late records that are not yet in
    the history are appended to it first, unless it is plain Parquet written by another job. The backfill is
    idempotent and safe to retry after a failure.
    """
    spark = late_df.sparkSession
    versions_table = Table(spark, versions_path)
    history_table = Table(spark, history_path)
    records, versions_df = read_table(spark, history_path), versions_table.read()
    # Several steps reuse the late records and their ids' versions. Materialize both to avoid rescanning larger tables.
    late_df = materialize(late_df, "late-records")
    prefilter = KeyPrefilter(late_df, ["id"])
    versions_df = materialize(
        prefilter.passed(versions_df).select(*backfill.VERSION_SUMMARY_COLUMNS),
        "held-versions",
    )

    def append_late_records() -> None:
        if history_table.exists():
            existing_ids = records.select("record_id").distinct()
            new_df = materialize(
                late_df.dropDuplicates(["record_id"]).join(
                    existing_ids, "record_id", "anti"
                ),
                "unseen-records",
            )
            if not new_df.isEmpty():
                history_table.append(new_df)

    resume_points, _ = run_concurrently(
        spark, lambda: backfill.resumptions(versions_df, late_df), append_late_records
    )
    before = materialize(
        backfill.select_rows_to_backfill(versions_df, resume_points, prefilter),
        "reopened-versions",
    )
    after = backfill.restated(
        records.unionByName(late_df, allowMissingColumns=True),
        resume_points,
        chunks,
        prefilter,
    )
    after = materialize(after, "restated")
    if not (changed := backfill.get_changed_rows(before, after)).isEmpty():
        versions_table.upsert(changed, backfill.VERSION_KEY)
    return backfill.find_restatements(before, after)
