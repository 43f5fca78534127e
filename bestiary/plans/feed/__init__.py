"""Time travel and audits over the recorded change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.jobs import recovery
from bestiary.operators import feed
from bestiary.plans.common import REPORT_COLUMNS, game_entries
from bestiary.sources.dataset import read_input
from bestiary.sources.table import Table
from bestiary.sources.workspace import new_workspace_path


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each commit's changes and the resulting table size, to help identify a bad load."""
    return feed.summarize_commits(
        feed.build_full_feed(*_read_base_and_changes(spark, data_dir))
    )


def table_as_of_version(
    spark: SparkSession, data_dir: str, version: int = 30
) -> DataFrame:
    """Restore the stored table as of a commit version and return its rows."""
    restored_table = Table(spark, new_workspace_path(spark, "restored"))
    restored_table.create(
        feed.as_of_version(*_read_base_and_changes(spark, data_dir), version)
    )
    row_version = F.col("_commit_version").alias("version")
    return restored_table.read().select(
        "id", row_version, *REPORT_COLUMNS, "commit_dt", game_entries()
    )


def net_changes(
    spark: SparkSession, data_dir: str, from_version: int = 20, to_version: int = 40
) -> DataFrame:
    """Return the net change per creature between two versions."""
    return feed.compute_net_changes(
        *_read_base_and_changes(spark, data_dir), from_version, to_version
    )


def field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that each update changed, and whether the clean table is affected."""
    return feed.find_field_changes(read_input(spark, data_dir, "creature_changes"))


def change_feed_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits where the change feed is incomplete or inconsistent with the table."""
    return feed.find_integrity_violations(*_read_base_and_changes(spark, data_dir))


def repair_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the exported change feed and report whether each change was kept, added or corrected."""
    changes = recovery.repair_feed(
        *_read_base_and_changes(spark, data_dir), new_workspace_path(spark, "repaired")
    ).changes
    repair_action = F.col("_repair").alias("repair")
    return changes.select(
        "id",
        "_commit_version",
        "_change_type",
        "name",
        "weight",
        "commit_dt",
        repair_action,
    )


def game_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the games that each creature was added to or removed from, per commit."""
    return feed.find_game_membership_changes(
        read_input(spark, data_dir, "creature_changes")
    )


def clean_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creatures that differ between the incremental clean table and a full rebuild, with the reason."""
    return feed.find_incremental_drift(*_read_base_and_changes(spark, data_dir))


def _read_base_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "creatures"), read_input(
        spark, data_dir, "creature_changes"
    )
